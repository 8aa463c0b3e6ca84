"""Quality rules for documents, with boilerplate found by line frequency across a host.

Menus, notices and footers repeat on many pages of one host.  Lines are
normalised and hashed, the different texts that hold a line are counted for
each host, and lines above the host's limit are removed.  A document that
loses nearly all of its words that way is depleted and rejected, as are
documents that fail the rules on their own words.

Copies of one text count once, so that a popular text is left to deduplication
instead of vanishing with all its copies.  The limit is a share of the host's
texts: what the versions of one article share stays below it on a host with
many others, and what most pages of a host share is above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgraph.llm.text import BLANK_RUN, BLANKS, join_document, lower_ascii, split_words, wide_hash
from flowgraph.llm.workspace import Workspace

HASH = ["hash_a", "hash_b"]


def _repeated_words(hashes: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    ``hashes`` has one hash for each window.  Equal windows are neighbours once
    sorted, which takes n log n steps however repetitive the text is.
    """
    placed = F.array_sort(F.transform(hashes, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))

    def repeated(pairs: Column) -> Column:
        def has_twin(pair: Column, index: Column) -> Column:
            before, after = F.get(pairs, index - 1)["value"], F.get(pairs, index + 1)["value"]
            return before.eqNullSafe(pair["value"]) | after.eqNullSafe(pair["value"])

        starts = F.transform(F.filter(pairs, has_twin), lambda pair: pair["at"])
        words = F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))
        return F.size(F.array_distinct(words))

    # A one-element transform binds the sorted array to a name, so it is sorted once.
    counted = F.get(F.transform(F.array(placed), repeated), F.lit(0))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(counted)


def text_measures(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text``, and counts of ``text`` in a struct column ``measures``.

    * ``n_words``: runs of characters other than ASCII white space;
    * ``word_chars``: characters in words;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words inside three-word windows found twice or more.

    A null text has no words and no lines.
    """
    others = [name for name in docs.columns if name != "text"]
    text = F.coalesce(F.col("text"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    prepared = docs.select(
        *others,
        F.length(F.regexp_replace(text, BLANK_RUN, "")).alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        split_words(text, BLANK_RUN).alias("words"),
        filled.alias("lines"),
    )
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, at: F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2)),
    )
    prepared = prepared.select(
        *others, "word_chars", "n_symbols", "lines", F.size("words").alias("n_words"), windows.alias("windows")
    )
    measures = {
        "n_words": F.col("n_words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("windows")),
    }
    columns = [value.cast("long").alias(name) for name, value in measures.items()]
    return prepared.select(*others, F.struct(*columns).alias("measures"))


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_line_docs: int = 20,
    line_share: float = 0.02,
    max_removed_percent: int = 80,
) -> DataFrame:
    """Judge every document by its own words and by the boilerplate lines of its host.

    ``docs`` needs ``doc_id``, ``text`` and the ``host`` column.  A line is
    boilerplate where more than ``line_share`` of the host's different texts
    hold it, and more than ``min_line_docs``, however long it is.  Lines are
    compared without ASCII white space at their ends and with A-Z lower-cased;
    rows without a host form one host.

    Returns one row per input row, without its text: ``doc_id``, ``version`` (a
    hash of text and host, for rows that share an id), ``measures`` (see
    :func:`text_measures`), ``removed`` (positions of boilerplate lines, from 0),
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` % of them in repeated windows), ``depleted``
    (boilerplate held more than ``max_removed_percent`` % of the characters in
    words) and ``kept``.  A null text has no words, so it fails.
    """
    work = Workspace(docs.sparkSession, "quality-rules")
    docs = docs.select("doc_id", _version(host).alias("version"), _host(host).alias("host"), "text")

    lines = (
        docs.select("doc_id", "version", "host", F.posexplode(F.split(lower_ascii(F.col("text")), "\n")))
        .select("doc_id", "version", "host", "pos", F.btrim("col", F.lit(BLANKS)).alias("line"))
        .where(F.col("line") != "")
    )
    chars = F.length(F.regexp_replace("line", BLANK_RUN, "")).alias("chars")
    lines = work.keep(lines.select("doc_id", "version", "host", "pos", chars, *wide_hash(F.col("line"))), "lines")

    texts = docs.groupBy("host").agg(F.countDistinct("version").alias("texts"))
    frequent = (
        lines.groupBy("host", *HASH)
        .agg(F.countDistinct("version").alias("holders"))
        .where(F.col("holders") > min_line_docs)
        .join(texts, "host")
        .where(F.col("holders") > F.col("texts") * line_share)
    )
    # Written first, so that adaptive execution can split the join where one line fills a partition.
    frequent = work.keep(frequent.select("host", *HASH), "frequent")
    boilerplate = (
        lines.join(frequent, ["host", *HASH], "left_semi")
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("pos", "chars")).alias("boilerplate"))
    )

    judged = join_document(text_measures(docs.select("doc_id", "version", "text")), boilerplate)
    removed_chars = F.aggregate(
        F.coalesce("boilerplate.chars", F.array().cast("array<int>")), F.lit(0), lambda total, chars: total + chars
    )
    words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    base_failed = (words < min_words) | (100 * repeated > max_repeat_percent * words)
    depleted = 100 * removed_chars > max_removed_percent * F.col("measures.word_chars")
    return judged.select(
        "doc_id",
        "version",
        "measures",
        F.coalesce("boilerplate.pos", F.array().cast("array<int>")).alias("removed"),
        base_failed.alias("base_failed"),
        depleted.alias("depleted"),
        (~base_failed & ~depleted).alias("kept"),
    )


def _host(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _version(host: str) -> Column:
    return F.xxhash64("text", _host(host))


def apply_quality_rules(docs: DataFrame, host: str = "source", **options: object) -> DataFrame:
    """The documents that pass, with their columns, and without boilerplate lines in ``text``."""
    work = Workspace(docs.sparkSession, "quality-verdicts")
    # Written before the filter, which would else be moved below the measures and compute them again.
    verdicts = work.keep(judge_documents(docs, host, **options).select("doc_id", "version", "removed", "kept"), "verdicts")
    kept = verdicts.where("kept").select("doc_id", "version", "removed").distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _version(host).alias("version"))
    lines = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    clean = F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")
    text = F.when(F.size("removed") == 0, F.col("row.text")).otherwise(clean).alias("text")
    return join_document(rows, kept, "inner").select(
        *[text if name == "text" else F.col(f"row.`{name}`") for name in docs.columns]
    )
