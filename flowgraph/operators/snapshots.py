"""Snapshot-level tables: the non-empty window sequence, class histograms and strata.

Every function reduces flows to one row per (dataset, snapshot) or per
(dataset, snapshot, class) with a partial/final hash aggregate first, so the
later window functions run on tables whose size follows the time span, not
the number of flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_sequence(kept: DataFrame, key: str = "dataset") -> DataFrame:
    """One row per dataset and non-empty snapshot: 0-based ``seq`` in time order and ``flows``."""
    counts = kept.groupBy(key, "snapshot_ts").agg(F.count("*").alias("flows"))
    order = Window.partitionBy(key).orderBy("snapshot_ts")
    return counts.select(key, "snapshot_ts", (F.row_number().over(order) - 1).alias("seq"), "flows")


def class_counts(kept: DataFrame) -> DataFrame:
    """Sparse counts: one row per dataset, snapshot and class present in it."""
    return kept.groupBy("dataset", "snapshot_ts", "label_id").agg(F.count("*").alias("n"))


def class_histogram(kept: DataFrame, codes: DataFrame) -> DataFrame:
    """Dense counts: every non-empty snapshot crossed with every class of its dataset, zero-filled.

    The sparse counts of a snapshot (at most K entries) are gathered into a
    map and expanded over ``0..K-1``, which avoids joining the flows with the
    class list.
    """
    k_rows = codes.groupBy("dataset").agg(F.count("*").alias("k")).collect()
    k_map = F.create_map(*[F.lit(x) for r in sorted(k_rows) for x in (r["dataset"], r["k"])]) if k_rows else None
    sparse = class_counts(kept)
    per_snapshot = sparse.groupBy("dataset", "snapshot_ts").agg(
        F.map_from_entries(F.collect_list(F.struct("label_id", "n"))).alias("counts")
    )
    k = F.element_at(k_map, F.col("dataset")) if k_map is not None else F.lit(0)
    dense = per_snapshot.select(
        "dataset",
        "snapshot_ts",
        "counts",
        F.explode(F.sequence(F.lit(0), k - 1)).alias("label_id"),
    )
    return dense.select(
        "dataset",
        "snapshot_ts",
        F.col("label_id").cast("int").alias("label_id"),
        F.coalesce(F.element_at(F.col("counts"), F.col("label_id")), F.lit(0)).cast("long").alias("n"),
    )


def majority_class(hist: DataFrame, codes: DataFrame) -> DataFrame:
    """Per dataset, the class with the most flows (ties: lower id)."""
    totals = hist.groupBy("dataset", "label_id").agg(F.sum("n").alias("flows"))
    best = totals.groupBy("dataset").agg(
        F.max_by(F.struct("label_id", "flows"), F.struct(F.col("flows"), -F.col("label_id"))).alias("b")
    )
    best = best.select("dataset", "b.label_id", "b.flows")
    return best.join(codes, ["dataset", "label_id"]).select(
        "dataset", "label_id", "label", F.col("flows").cast("long").alias("flows")
    )


def dominant_label(hist: DataFrame, majority: DataFrame) -> DataFrame:
    """Per snapshot, its most frequent non-majority class if any attack flow, else the majority."""
    maj = {r["dataset"]: r["label_id"] for r in majority.select("dataset", "label_id").collect()}
    maj_col = F.element_at(F.create_map(*[F.lit(x) for kv in sorted(maj.items()) for x in kv]), F.col("dataset"))
    h = hist.withColumn("major", maj_col)
    attack = (F.col("label_id") != F.col("major")) & (F.col("n") > 0)
    agg = h.groupBy("dataset", "snapshot_ts").agg(
        F.first("major").alias("major"),
        F.sum(F.when(F.col("label_id") != F.col("major"), F.col("n")).otherwise(F.lit(0))).alias("attack_flows"),
        F.max_by(
            F.when(attack, F.col("label_id")),
            F.when(attack, F.struct(F.col("n"), -F.col("label_id"))),
        ).alias("top_attack"),
    )
    return agg.select(
        "dataset",
        "snapshot_ts",
        F.when(F.col("attack_flows") > 0, F.col("top_attack")).otherwise(F.col("major")).cast("int").alias("label_id"),
        F.col("attack_flows").cast("long").alias("attack_flows"),
    )


def running_class_counts(hist: DataFrame) -> DataFrame:
    """Prefix sums of each class's counts along the snapshot sequence."""
    order = (
        Window.partitionBy("dataset", "label_id")
        .orderBy("snapshot_ts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return hist.withColumn("running_n", F.sum("n").over(order).cast("long"))


def host_turnover(lines: DataFrame, sequence: DataFrame) -> DataFrame:
    """Per snapshot: its hosts, those also in the snapshot before, and those in no earlier one.

    ``lines`` has ``dataset``, ``snapshot_ts``, ``src_ip`` and ``dst_ip``;
    ``sequence`` numbers the snapshots (:func:`snapshot_sequence`).  Every
    aggregate starts from one row per host and snapshot, so a flooding host
    weighs no more than any other.
    """
    ends = F.explode(F.array("src_ip", "dst_ip")).alias("host")
    hosts = lines.select("dataset", "snapshot_ts", ends).distinct()
    seen = hosts.join(sequence.select("dataset", "snapshot_ts", "seq"), ["dataset", "snapshot_ts"])
    first = seen.groupBy("dataset", "host").agg(F.min("seq").alias("seq")).groupBy("dataset", "seq")
    new = first.agg(F.count("*").alias("new_hosts"))
    # A host that returns is counted where it appears both at seq and, moved on by one, from seq - 1.
    moved = seen.select("dataset", "host", F.col("seq") + 1).toDF("dataset", "host", "seq")
    both = seen.select("dataset", "host", "seq").join(moved, ["dataset", "host", "seq"])
    returning = both.groupBy("dataset", "seq").agg(F.count("*").alias("returning_hosts"))
    counts = seen.groupBy("dataset", "snapshot_ts", "seq").agg(F.count("*").alias("hosts"))
    return (
        counts.join(returning, ["dataset", "seq"], "left")
        .join(new, ["dataset", "seq"], "left")
        .select(
            "dataset",
            "snapshot_ts",
            F.col("seq").cast("long").alias("seq"),
            "hosts",
            F.coalesce("returning_hosts", F.lit(0)).alias("returning_hosts"),
            F.coalesce("new_hosts", F.lit(0)).alias("new_hosts"),
        )
    )
