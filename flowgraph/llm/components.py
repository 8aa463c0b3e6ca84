"""Connected components of a large graph, with every step distributed.

Alternates two steps that hang each node's neighbours on its smallest
neighbour until only stars remain (large-star and small-star, Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).  The number of rounds
grows with the logarithm of the graph's size, also for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgraph.llm.workspace import Workspace


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).where("a <> b").distinct()


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Smallest nodes themselves are left out, as are nodes without links.
    """

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = work.keep(links.where("a <> b").distinct(), "links-0")
    before, round_ = None, 0
    while (now := state(links)) != before:
        before, round_ = now, round_ + 1
        links = work.keep(_small_star(_large_star(links)), f"links-{round_}")
        work.drop(f"links-{round_ - 1}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
