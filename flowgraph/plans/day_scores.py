"""Attack scores for each capture day from the days before it.

The detector adds up evidence: how much more often each of a flow's values
was seen in earlier attacks than in earlier normal traffic.  Values fall into
fixed buckets, so one pass counts them for all days, and running sums over the
days give every day its own model.  The cost does not grow with the square of
the number of days, and no count of a day or a later one can reach its model.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowgraph.functions import is_finite, missing_as_nan
from flowgraph.operators.ingest import IscxIngest
from flowgraph.sources.catalog import FileCatalog
from flowgraph.sources.folders import staged
from flowgraph.sources.manifest import iscx_file_order
from flowgraph.sources.tables import capture_files, iscx_flows

#: Buckets of one feature.
BUCKETS = 256
#: Added to every bucket's counts: without it, a value never seen before would decide alone.
SMOOTHING = 1.0

AMOUNTS = (
    "total_source_bytes", "total_destination_bytes", "total_source_packets", "total_destination_packets",
    "duration_min", "tcp_urg_count", "ttl_mean",
)
TEXTS = ("app_name", "direction", "protocol_name", "source_tcp_flags", "destination_tcp_flags")
PORTS = ("destination_port",)
PAYLOADS = ("source_payload_b64", "destination_payload_b64")


def _magnitude(amount: Column) -> Column:
    """Two buckets for each doubling of an amount; one each for missing and for negative ones."""
    size = F.floor(F.log2(F.greatest(amount, F.lit(0.0)) + 1) * 2) + 2
    known = F.when(amount < 0, F.lit(1)).otherwise(F.least(size, F.lit(BUCKETS - 1)))
    return F.when(is_finite(amount), known).otherwise(F.lit(0)).cast("int")


def _hashed(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BUCKETS)).cast("int")


def value_buckets() -> Column:
    """The bucket of each feature of an ISCX line, in a fixed order."""
    amounts = [_magnitude(F.col(name).cast("double")) for name in AMOUNTS]
    lengths = [_magnitude(F.length(name).cast("double")) for name in PAYLOADS]
    return F.array(*amounts, *lengths, *[_hashed(missing_as_nan(F.col(name))) for name in TEXTS], *[_hashed(F.col(name)) for name in PORTS])


FEATURES = len(AMOUNTS) + len(PAYLOADS) + len(TEXTS) + len(PORTS)


def day_models(lines: DataFrame) -> DataFrame:
    """For each ``file_rank`` in ``lines``, the ``weights`` of all buckets by the files of lower rank.

    ``lines`` has ``file_rank``, ``label_bin`` and ``buckets``.  A weight is the
    logarithm of the bucket's share among attacks over its share among normal flows.
    """
    values = lines.select("file_rank", "label_bin", F.posexplode("buckets").alias("feature", "bucket"))
    slot = (F.col("feature") * BUCKETS + F.col("bucket")).alias("slot")
    counts = values.groupBy("file_rank", slot).agg(
        F.sum("label_bin").alias("attacks"), F.sum(1 - F.col("label_bin")).alias("normal")
    )
    slots = F.explode(F.sequence(F.lit(0), F.lit(FEATURES * BUCKETS - 1))).alias("slot")
    every = lines.select("file_rank").distinct().select("file_rank", slots)
    before = Window.partitionBy("slot").orderBy("file_rank").rowsBetween(Window.unboundedPreceding, -1)
    feature = Window.partitionBy("file_rank", F.floor(F.col("slot") / BUCKETS))

    def share(kind: str) -> Column:
        return (F.col(kind) + SMOOTHING) / (F.sum(kind).over(feature) + SMOOTHING * BUCKETS)

    seen = every.join(counts, ["file_rank", "slot"], "left").select(
        "file_rank", "slot", *[F.coalesce(F.sum(kind).over(before), F.lit(0)).alias(kind) for kind in ("attacks", "normal")]
    )
    weights = seen.select("file_rank", F.struct("slot", F.log(share("attacks") / share("normal")).alias("weight")).alias("w"))
    return weights.groupBy("file_rank").agg(F.sort_array(F.collect_list("w")).alias("w")).select("file_rank", F.col("w.weight").alias("weights"))


def score_by_earlier_days(lines: DataFrame) -> DataFrame:
    """``lines`` from the second ``file_rank`` on with ``attack_score``, higher for likelier attacks.

    The terms are added in a fixed order, so copies of a line get equal scores.
    """
    evidence = [F.get("weights", F.get("buckets", F.lit(i)) + i * BUCKETS) for i in range(FEATURES)]
    later = lines.where("file_rank >= 2").join(day_models(lines), "file_rank")
    return later.withColumn("attack_score", reduce(add, evidence)).drop("weights", "buckets")


def next_day_attack_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ISCX flow from the second capture day on, scored by what the days before it taught."""
    ranks = iscx_file_order(capture_files(spark, data_dir)).select("file_id", "file_rank")
    kept = IscxIngest(iscx_flows(spark, data_dir), FileCatalog.for_dir(spark, data_dir)).kept
    lines = kept.select("file_id", "line_no", "label_bin", value_buckets().alias("buckets")).join(F.broadcast(ranks), "file_id")
    scored = score_by_earlier_days(staged(lines, "day-values"))
    return scored.select("file_id", "line_no", "file_rank", "label_bin", "attack_score")
