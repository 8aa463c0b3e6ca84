"""Removing lines that many documents repeat, with one owner for each line.

A repeated line stays in one document, its owner: the one with the largest id.
Owners are kept in *runs*: Parquet tables of line hashes sorted by hash.  A
batch of documents is anti-joined with the runs, so lines that an earlier
batch owns are recognised, and the lines it is the first to hold become a new
run.  When a level has ``fanout`` runs they are compacted into one run of the
next level, so a lookup reads a number of runs that grows with the logarithm
of the number of batches.

Batches are taken from the largest ids down, so the first batch that holds a
line also holds its owner.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.llm.text import BLANKS, join_document, lower_ascii, version, wide_hash
from flowgraph.llm.workspace import Workspace, delete_folder, finished_folders

HASH = ["hash_a", "hash_b"]


class LineRuns:
    """The levelled runs below ``path``; a later job continues with what it finds there.

    A run is called ``first-last-...`` after the batches it covers.  A run
    counts once it is completely written, and a compacted run replaces those
    whose batches it covers, so a stop at any point loses nothing.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 4) -> None:
        if fanout < 2:
            raise ValueError("fanout must be 2 or more")
        self.spark, self.path, self.fanout = spark, path, fanout
        self._made: set[str] = set()
        found = {name: self._covers(name) for name in finished_folders(spark, path)}
        self.runs = [
            name
            for name, (first, last) in found.items()
            if not any(a <= first and last <= b and b - a > last - first for a, b in found.values())
        ]

    @staticmethod
    def _covers(name: str) -> tuple[int, int]:
        first, last, _ = name.split("-")
        return int(first), int(last)

    def owners(self) -> DataFrame | None:
        """All owned lines (``hash_a``, ``hash_b``, ``doc_id``), or None before the first batch."""
        if not self.runs:
            return None
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{self.path}/{name}") for name in self.runs])

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (``hash_a``, ``hash_b``, ``doc_id``): new ones get their largest id as owner."""
        owners = lines.groupBy(*HASH).agg(F.max("doc_id").alias("doc_id"))
        known = self.owners()
        if known is not None:
            owners = owners.join(known.select(*HASH), HASH, "left_anti")
        number = 1 + max((self._covers(name)[1] for name in self.runs), default=-1)
        self._write(owners, number, number)
        self._compact()

    def _write(self, run: DataFrame, first: int, last: int) -> None:
        name = f"{first:09d}-{last:09d}-{uuid.uuid4().hex}"
        run.sortWithinPartitions(*HASH).write.parquet(f"{self.path}/{name}")
        self._made.add(name)
        self.runs.append(name)

    def _compact(self) -> None:
        while True:
            levels: dict[int, list[str]] = defaultdict(list)
            for name in self.runs:
                first, last = self._covers(name)
                levels[last - first].append(name)
            full = next((sorted(names) for names in levels.values() if len(names) >= self.fanout), None)
            if full is None:
                return
            merged = reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{self.path}/{name}") for name in full])
            self._write(merged.repartition(*HASH), self._covers(full[0])[0], self._covers(full[-1])[1])
            for name in full:
                self.runs.remove(name)
                if name in self._made:
                    delete_folder(self.spark, f"{self.path}/{name}")
                    self._made.discard(name)


def mark_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 4,
    fanout: int = 2,
) -> DataFrame:
    """Split every text at line feeds and find the lines to remove.

    ``docs`` needs ``doc_id`` (integer) and ``text``.  Lines are compared
    without ASCII white space at their ends and with A-Z lower-cased.  A line
    of at least ``min_chars`` characters that at least ``min_docs`` documents
    hold is removed from all of them but the owner, which keeps every
    occurrence.

    Returns one row per input row: ``row`` (the input row as a struct, so its
    columns may have any name), ``lines`` and ``removed`` (positions in
    ``lines``, from 0, in any order).  A null text counts as one empty line.
    Rows that share an id count as one document; rows without an id keep all
    their lines and count for no other document.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "line-runs")
    text = F.coalesce(F.col("text"), F.lit(""))

    lines = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", version(F.col("text")).alias("version"), F.posexplode(F.split(lower_ascii(text), "\n")))
        .select("doc_id", "version", "pos", F.btrim("col", F.lit(BLANKS)).alias("line"))
        .where(F.length("line") >= min_chars)
        .select("doc_id", "version", "pos", *wide_hash(F.col("line")))
    )
    lines = work.keep(lines, "lines")

    # Written first, so that adaptive execution can split the join where one line fills a partition.
    repeated = lines.groupBy(*HASH).agg(F.countDistinct("doc_id").alias("docs")).where(F.col("docs") >= min_docs)
    lines = lines.join(work.keep(repeated.select(*HASH), "repeated-hashes"), HASH, "left_semi")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = 1 if low is None else (high - low) // batches + 1
    batch = F.floor((F.lit(high) - F.col("doc_id")) / width).cast("int")
    lines = work.keep(lines.withColumn("batch", batch), "repeated", partition_by="batch")
    work.drop("lines")

    runs = LineRuns(spark, work.path("runs"), fanout)
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number).select(*HASH, "doc_id"))

    removed = (
        lines.join(runs.owners(), [*HASH, "doc_id"], "left_anti")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("pos").alias("removed"))
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", version(F.col("text")).alias("version"))
    return join_document(rows, removed).select(
        "row",
        F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )


def kept_text() -> F.Column:
    """The text that remains of ``lines`` without the positions in ``removed``."""
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(every, "removed"), lambda at: F.get("lines", at))
    return F.when(F.size("removed") == 0, F.array_join("lines", "\n")).otherwise(F.array_join(kept, "\n"))


def dedup_lines(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` without its repeated lines (see :func:`mark_repeated_lines`).

    Columns and rows stay; a text that loses no line stays as it is, null
    included.
    """
    marked = mark_repeated_lines(docs, **options)
    text = F.when(F.size("removed") == 0, F.col("row.text")).otherwise(kept_text())
    return marked.select(*[text.alias(name) if name == "text" else F.col(f"row.`{name}`") for name in docs.columns])
