"""Grouping spelling variants: words one edit apart, found in tries of letter counts.

An edit changes the letter counts of a word by at most one surplus and one
deficit.  Words are arranged in a trie by how often they hold each group of
letters, one group after the other.  A depth-first search for a word then
follows only counts that its budget, one surplus and one deficit, can pay for,
and the words at the leaves it reaches are compared letter by letter.

The upper levels of the trie are three coarse groups of letters.  Each subtree
below them is searched in a task of its own, and large ones are cut into parts,
so that no task holds more than a bounded number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgraph.llm.text import lower_ascii
from flowgraph.llm.workspace import Workspace

#: Latin letters, with and without marks.
LETTERS = r"A-Za-zÀ-ÿ"
ALPHABET = "".join(map(chr, [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(ord("À"), ord("ÿ") + 1)]))
#: The upper levels of the trie have one coarse group for each of these numbers.
STEPS = (1, 100, 10_000)
#: Letters whose code points agree modulo this number form a group below.
FINE = 32
#: Words of a subtree, and words that search it, that one task holds at a time.
PART_WORDS = 20_000
#: Below this number of comparisons, the rest of a subtree is compared at once.
SMALL_SEARCH = 4096
#: Pairs that a search gathers before it hands them on.
PAIRS_AT_ONCE = 20_000


def count_letters(words: pd.Series, groups: int) -> np.ndarray:
    """How many letters of each group every word has: one row per word."""
    lengths = words.str.len().to_numpy(dtype=np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4") % groups
    owner = np.repeat(np.arange(len(words)), lengths)
    return np.bincount(owner * groups + letters, minlength=len(words) * groups).reshape(-1, groups).astype(np.int32)


def search_trie(leaves: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row of ``leaves`` and a row of ``wanted`` that differ by at most one surplus and one deficit.

    Sorted by their counts, the rows of ``leaves`` are a trie: rows that agree
    in the first counts lie together.  Pairs come in small batches, as there
    may be many more of them than words.
    """
    order = np.lexsort(leaves.T[::-1])
    leaves = leaves[order]
    levels = leaves.shape[1]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    one = np.ones(len(wanted), dtype=np.int8)
    stack = [(0, 0, len(leaves), np.arange(len(wanted), dtype=np.int32), one, one)]
    while stack:
        level, start, stop, searching, surplus, deficit = stack.pop()
        if (stop - start) * len(searching) <= SMALL_SEARCH or level == levels:
            # Many words may have equal counts, so their pairs are made a few searches at a time.
            at_once = max(1, PAIRS_AT_ONCE // (stop - start))
            for first in range(0, len(searching), at_once):
                some = slice(first, first + at_once)
                more = leaves[start:stop, None, level:] - wanted[None, searching[some], level:]
                fits = (np.maximum(more, 0).sum(2) <= surplus[some]) & (np.maximum(-more, 0).sum(2) <= deficit[some])
                leaf, word = np.nonzero(fits)
                found.append((order[start + leaf], searching[some][word]))
                held += len(leaf)
                if held >= PAIRS_AT_ONCE:
                    yield tuple(map(np.concatenate, zip(*found)))
                    found, held = [], 0
            continue
        counts = leaves[start:stop, level]
        cuts = [0, *(np.flatnonzero(np.diff(counts)) + 1), len(counts)]
        for first, last in zip(cuts, cuts[1:]):
            more = counts[first] - wanted[searching, level]
            surplus_left, deficit_left = surplus - np.maximum(more, 0), deficit - np.maximum(-more, 0)
            alive = (surplus_left >= 0) & (deficit_left >= 0)
            if alive.any():
                budgets = surplus_left[alive].astype(np.int8), deficit_left[alive].astype(np.int8)
                stack.append((level + 1, start + first, start + last, searching[alive], *budgets))
    if held:
        yield tuple(map(np.concatenate, zip(*found)))


def _subtree(word: Column) -> Column:
    """A number for the counts of the coarse groups: one letter more in a group adds the group's ``STEPS``.

    Different counts may share a number where a word has a hundred letters of a
    group; they then share a subtree too.
    """
    total = F.lit(0).cast("long")
    for group, step in enumerate(STEPS):
        letters = "".join(letter for letter in ALPHABET if ord(letter) % len(STEPS) == group)
        total = total + (F.length(word) - F.length(F.translate(word, letters, ""))) * F.lit(step).cast("long")
    return total


def _search_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat(batches, ignore_index=True)
    searches = rows["step"].notna().to_numpy()
    leaves, wanted = rows[~searches], rows[searches]
    if leaves.empty or wanted.empty:
        return
    for leaf, word in search_trie(count_letters(leaves["word"], FINE), count_letters(wanted["word"], FINE)):
        near, found = leaves.iloc[leaf].reset_index(drop=True), wanted.iloc[word].reset_index(drop=True)
        found = found[["word", "n", "step"]].assign(near=near["word"], near_n=near["n"])
        yield found[["word", "n", "near", "near_n", "step"]]


def near_words(words: DataFrame, work: Workspace, part_words: int = PART_WORDS) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for all pairs of ``words`` (unique ``word``, ``n``) one edit apart.

    Both words of a pair have a row.
    """
    # Of two words in different subtrees, only one searches for the other.
    steps = [0, *STEPS, *[more - less for more, less in combinations(STEPS, 2)]]
    keyed = work.keep(words.select("word", "n", _subtree(F.col("word")).alias("own")), "keyed")
    held = keyed.select("word", "n", F.col("own").alias("subtree"), F.lit(None).cast("long").alias("step"))
    searching = keyed.select("word", "n", "own", F.explode(F.array(*[F.lit(step).cast("long") for step in steps])).alias("step"))
    rows = held.unionByName(searching.select("word", "n", (F.col("own") + F.col("step")).alias("subtree"), "step"))

    # A large subtree is cut into parts, and so are its searches; each part meets each.
    sizes = keyed.groupBy(F.col("own").alias("subtree")).agg(F.count("*").alias("words"))
    wanted = reduce(DataFrame.unionByName, [
        sizes.select((F.col("subtree") + F.lit(step)).alias("subtree"), F.col("words").alias("wanted")) for step in steps
    ]).groupBy("subtree").agg(F.sum("wanted").alias("wanted"))
    parts = [F.ceil(F.col(name) / part_words).cast("int").alias(f"{name}_parts") for name in ("words", "wanted")]
    sizes = work.keep(sizes.join(wanted, "subtree").select("subtree", *parts), "subtrees")
    searches = F.col("step").isNotNull()
    mine = F.pmod(F.xxhash64("word"), F.when(searches, F.col("wanted_parts")).otherwise(F.col("words_parts")))
    theirs = F.when(searches, F.col("words_parts")).otherwise(F.col("wanted_parts"))
    dealt = rows.join(sizes, "subtree").select("word", "n", "subtree", "step", mine.alias("mine"), F.explode(F.sequence(F.lit(0), theirs - 1)).alias("other"))
    held_part = F.when(F.col("step").isNull(), F.col("mine")).otherwise(F.col("other")).alias("held_part")
    wanted_part = F.when(F.col("step").isNull(), F.col("other")).otherwise(F.col("mine")).alias("wanted_part")
    found = dealt.groupBy("subtree", held_part, wanted_part).applyInPandas(
        _search_part, "word string, n long, near string, near_n long, step long"
    )
    once = found.where("step <> 0 OR word < near").where(F.levenshtein("word", "near", 1) == 1)
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return once.select(F.inline(F.array(there, back)))


def text_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the whole texts, A-Z lower-cased; a null text has none."""
    runs = F.split(lower_ascii(F.col(text)), f"[^{LETTERS}]+")
    return docs.select("doc_id", F.explode(runs).alias("word")).where("word <> ''")


def group_spellings(words: DataFrame, min_chars: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """The common form of every word that ``words`` (``word``, one row per occurrence) holds often enough.

    Returns ``word``, ``n`` (its occurrences), ``n_near`` (words one inserted,
    deleted or replaced letter away), ``form`` (the most frequent of those, ties
    to the smallest in code-point order, if it is at least ``times`` as frequent;
    else null), ``form_n`` (its occurrences) and ``root`` (where following forms
    ends).  Null words don't count, and no words give no rows.
    """
    if times < 2:
        raise ValueError("times must be at least 2, so that following forms ends")
    work = Workspace(words.sparkSession, "spelling")
    counted = words.where("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("n"))
    counted = work.keep(counted.where((F.col("n") >= min_count) & (F.length("word") >= min_chars)), "words")

    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted, work).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = counted.join(near, "word", "left")
    has_form = -F.col("best.rank") >= times * F.col("n")
    judged = judged.select(
        "word", "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.rank")).alias("form_n"),
    )
    judged = work.keep(judged, "judged")

    # Each round doubles the steps that a pointer has followed.
    pointers = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    pointers, moved, round_ = work.keep(pointers, "roots-0"), True, 0
    while moved:
        round_ += 1
        further = pointers.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = pointers.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        )
        stepped = work.keep(stepped, f"roots-{round_}")
        pointers, moved = stepped.select("word", "root"), not stepped.where("moved").isEmpty()
    return judged.join(pointers, "word", "left").withColumn("root", F.coalesce("root", "word"))
