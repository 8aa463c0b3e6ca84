"""Finding benchmark passages in documents, by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words, and a document is
contaminated where a whole window occurs in it.  Comparing every window with
every position is out of the question, so windows are searched by their
*prefix*: a window can only occur where its rarest shingle does.  Shingles are
ordered by how often they occur in the documents, each window is joined on its
rarest one, positions where the window would not fit are left out, and the
words themselves decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgraph.llm.text import join_document, lower_ascii, split_words, version
from flowgraph.llm.workspace import Workspace

#: Everything but letters and digits of ASCII and all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a shingle; windows of fewer words are one shingle.
SHINGLE = 3


def _words(text: Column) -> Column:
    return split_words(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS)


def _shingles(words: str, width: int) -> Column:
    """Hashes of the ``width`` words from each position on; the last ones have fewer words."""
    return F.transform(
        words, lambda word, at: F.xxhash64(F.lit(width), word, *[F.get(words, at + i) for i in range(1, width)])
    )


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id``, ``window`` (its words, joined by spaces) and ``size`` for every window of every item."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return items.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id",
        F.array_join(F.slice("words", F.col("start"), F.lit(window)), " ").alias("window"),
        F.least(F.size("words"), F.lit(window)).alias("size"),
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find the windows of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased.  A window is ``window`` consecutive words of an item; an
    item of fewer words is one window, and an item without words is ignored.

    Returns one row per input row: ``doc_id``, ``version`` (a hash of the text,
    for rows that share an id), ``n_words``, ``n_hit`` (words inside any
    occurrence of a window) and ``item_ids`` (sorted, null left out, empty when
    nothing was found).  A null text has no words.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    windows = work.keep(benchmark_windows(benchmark, window).distinct(), "windows")
    shingles = windows.select("window", "size").distinct().withColumn("words", F.split("window", " "))
    shingles = shingles.withColumn("width", F.least("size", F.lit(SHINGLE)))
    widths = sorted(row["width"] for row in shingles.select("width").distinct().collect()) or [SHINGLE]
    shingles = reduce(
        DataFrame.unionByName,
        [
            shingles.where(F.col("width") == width)
            .select("window", "size", "width", F.posexplode(_shingles("words", width)).alias("offset", "shingle"))
            .where(F.col("offset") <= F.col("size") - width)
            for width in widths
        ],
    )
    shingles = work.keep(shingles, "shingles")
    # Written, so that both sides of the join below come straight from a shuffle (or this one is
    # broadcast): adaptive execution can then split the rows of a very frequent shingle.
    known = work.keep(shingles.select("shingle").distinct(), "known")

    # Every place in a document that holds a shingle of the benchmark.  The first place of
    # each document stays in any case, to carry its number of words.
    words = docs.select("doc_id", version(F.col("text")).alias("version"), _words(F.col("text")).alias("words"))
    hashes = F.concat(*[_shingles("words", width) for width in widths])
    places = (
        words.select("doc_id", "version", F.size("words").alias("n_words"), F.posexplode_outer(hashes))
        .join(known, F.col("col") == F.col("shingle"), "left")
        .where(F.col("shingle").isNotNull() | F.coalesce("pos", F.lit(0)).eqNullSafe(0))
        .select("doc_id", "version", "n_words", "shingle", "pos", (F.col("pos") % F.col("n_words")).alias("place"))
    )
    places = work.keep(places, "places")

    # The prefix: the rarest shingle of each window.  A window with a shingle that no document
    # holds cannot occur.
    counts = places.where("shingle IS NOT NULL").groupBy("shingle").agg(F.count("*").alias("times"))
    prefix = (
        shingles.join(counts, "shingle", "left")
        .groupBy("window", "size")
        .agg(
            F.min(F.coalesce("times", F.lit(0))).alias("least"),
            F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("times", F.lit(0)), "offset")).alias("rarest"),
        )
        .where("least > 0")
        .select("window", "size", "rarest.shingle", "rarest.offset")
    )
    start = F.col("place") - F.col("offset")
    candidates = (
        places.where("shingle IS NOT NULL")
        .join(prefix, "shingle")
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct(start.alias("start"), "size", "window")).alias("candidates"))
    )

    # The words decide.  ``words`` is selected as a column of its own, so that a text is split once.
    checked = docs.select("doc_id", version(F.col("text")).alias("version"), "text")
    checked = join_document(checked, candidates, "inner").select(
        "doc_id", "version", "candidates", _words(F.col("text")).alias("words")
    )
    found = checked.select(
        "doc_id",
        "version",
        F.size("words").alias("n_words"),
        F.filter(
            "candidates", lambda c: F.array_join(F.slice("words", c["start"] + 1, c["size"]), " ") == c["window"]
        ).alias("found"),
    )
    found = work.keep(found, "found").where(F.size("found") > 0).distinct()

    covered = F.flatten(F.transform("found", lambda c: F.sequence(c["start"], c["start"] + c["size"] - 1)))
    hits = found.select("doc_id", "version", F.size(F.array_distinct(covered)).alias("n_hit"))
    items = (
        found.select("doc_id", "version", F.explode(F.array_distinct("found.window")).alias("window"))
        .join(windows.where("item_id IS NOT NULL"), "window")
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    rows = places.where(F.coalesce("pos", F.lit(0)) == 0).select("doc_id", "version", "n_words")
    none = F.array().cast(items.schema["item_ids"].dataType)
    return join_document(join_document(rows, hits), items).select(
        "doc_id",
        "version",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the rows in which a window of ``benchmark`` occurs; columns stay."""
    found = find_contamination(docs, benchmark, window).where("n_hit > 0").select("doc_id", "version").distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", version(F.col("text")).alias("version"))
    return join_document(rows, found, "left_anti").select("row.*")
