"""Distributed dense ranking of distinct values.

Numbering a vocabulary (payload texts, subnets) in sorted order with a
window function would move every value into one task.  Here the values are
range-partitioned and sorted, each partition numbers its own rows, and the
per-partition counts (a table of partitions x groups) give the offsets.  The
sorted table is checkpointed first so that partition contents are fixed
before ids are derived from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_sorted(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in ``order_cols`` order.

    Rows should be distinct in (group, order) for a dense, tie-free rank.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _as_cols(list(group_cols)) + _as_cols(order_cols)
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ordered = ordered.withColumns(
        {"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    counts = ordered.groupBy("_pid", *group_cols).agg(
        F.count("*").alias("_cnt"), F.min("_mono").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    offsets = offsets.select("_pid", *group_cols, "_offset", "_first")
    ranked = ordered.join(offsets, ["_pid", *group_cols])
    return ranked.withColumn(out, F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1).drop(
        "_pid", "_mono", "_offset", "_first"
    )


def top_rows(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], keep: int) -> DataFrame:
    """The first ``keep`` rows of each group in ``order_cols`` order.

    Spark applies the limit in every task before it shuffles, so a very large
    group sends only ``keep`` rows from each.
    """
    place = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("_place", place).where(F.col("_place") <= keep).drop("_place")
