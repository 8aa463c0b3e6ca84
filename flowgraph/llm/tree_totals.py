"""Totals over all subtrees of a large forest, by parallel tree contraction.

Each round rakes the leaves, which hand their totals to their parents, and
compresses chains: a node with a single child is taken out, and the child keeps
what the node would have added.  A bushy or a long tree alike is gone after a
number of rounds that grows with the logarithm of its size.  Then the rounds
are gone through backwards, and every node that was taken out gets its total
from the child below it (Miller and Reif, "Parallel Tree Contraction and Its
Application", 1985).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgraph.llm.workspace import Workspace


def _coin(node: Column, round_: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(round_), node), F.lit(2)) == 1


def subtree_totals(forest: DataFrame, values: Sequence[str], work: Workspace) -> DataFrame:
    """``node`` and the sums of ``values`` over the node and everything below it.

    ``forest`` has unique ids ``node``, the id ``parent`` (null for roots) and
    the columns ``values``, none of them null.
    """

    def passed(name: str) -> str:
        """Sums of the nodes taken out between a node and its parent."""
        return f"passed_{name}"

    left = forest.select("node", "parent", *values, *[F.lit(0).cast("long").alias(passed(v)) for v in values])
    left = work.keep(left, "contraction-0")
    finished, rounds = [], []
    while not left.isEmpty():
        round_ = len(rounds) + 1
        children = left.where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("children"), F.min("node").alias("child"))
        state = left.join(children.withColumnRenamed("parent", "node"), "node", "left")
        single = (F.col("children") == 1) & F.col("parent").isNotNull()
        above = state.where(single & _coin(F.col("node"), round_)).select(
            F.col("child").alias("node"),
            F.struct("node", "parent", *values, *map(passed, values)).alias("above"),
        )
        # A node is taken out from above its child, if the child itself stays in this round.
        stays = F.col("children").isNotNull() & ~(single & _coin(F.col("node"), round_))
        state = state.join(above, "node", "left").withColumn("above", F.when(stays, F.col("above")))
        state = work.keep(state, f"round-{round_}")

        leaves = state.where("children IS NULL")
        finished.append(leaves.select("node", *values))
        merged = state.where("above IS NOT NULL")
        rounds.append(
            merged.select(
                F.col("above.node").alias("node"),
                F.col("node").alias("below"),
                *[(F.col(f"above.{v}") + F.col(passed(v))).alias(v) for v in values],
            )
        )
        raked = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            *[F.sum(F.col(v) + F.col(passed(v))).alias(f"raked_{v}") for v in values]
        )
        out = merged.select(F.col("above.node").alias("node"))
        rest = state.where("children IS NOT NULL").join(out, "node", "left_anti").join(raked, "node", "left")
        moved = F.col("above").isNotNull()
        left = rest.select(
            "node",
            F.when(moved, F.col("above.parent")).otherwise(F.col("parent")).alias("parent"),
            *[(F.col(v) + F.coalesce(f"raked_{v}", F.lit(0))).alias(v) for v in values],
            *[
                (F.col(passed(v)) + F.when(moved, F.col(f"above.{v}") + F.col(f"above.{passed(v)}")).otherwise(0)).alias(passed(v))
                for v in values
            ],
        )
        left = work.keep(left, f"contraction-{round_}")

    totals = left.select("node", *values)
    for round_ in reversed(range(len(rounds))):
        totals = totals.unionByName(finished[round_])
        below = totals.withColumnsRenamed({"node": "below", **{v: f"below_{v}" for v in values}})
        expanded = rounds[round_].join(below, "below").select("node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values])
        totals = totals.unionByName(work.keep(expanded, f"expanded-{round_ + 1}"))
    return totals
