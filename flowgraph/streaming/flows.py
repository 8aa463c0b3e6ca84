"""Structured Streaming jobs over arriving CIC flow lines.

``cic_flows`` is read as a file stream.  Cleaning is the same per-row rules as
the batch ingest (class codes need the whole data and are not produced).
Per-snapshot tallies use event-time watermarks on the window's close time
(``snapshot end + allowed lateness``): a line is late when it arrives at or
after that time, and Spark emits a window's row once the watermark passes it.

Every query keeps its progress in a checkpoint folder below the job folder,
so stopping and restarting resumes where it stopped; batch outputs are
written per batch id with overwrite, so a replayed batch replaces its own
files instead of duplicating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.functions import as_instant, lenient_number, privileged, zero_if_null
from flowgraph.functions.times import add_seconds
from flowgraph.operators.graphs import hub_flag, node_table
from flowgraph.operators.ingest import SNAPSHOT_SECONDS, annotate_cic
from flowgraph.session import job_dir
from flowgraph.sources.catalog import FileCatalog
from flowgraph.sources.folders import is_file
from flowgraph.sources.tables import CIC_DATASETS, table_path

ALLOWED_LATENESS_S = 600
CLEAN_COLUMNS = (
    "dataset", "file_id", "line_no", "ts", "snapshot_ts", "src_ip", "dst_ip", "label",
    "ingest_ts", "src_port", "tot_fwd_pkts",
)
KEY = ("dataset", "snapshot_ts", "label")
#: Input of one batch: files are taken together up to this size, so that small ones keep all cores busy.
BATCH_BYTES = 512 * 1024 * 1024


def _width(dataset: Column) -> Column:
    expr = None
    for name in CIC_DATASETS:
        w = F.lit(SNAPSHOT_SECONDS[name])
        expr = F.when(dataset == name, w) if expr is None else expr.when(dataset == name, w)
    return expr


def close_time(lateness_s: int = ALLOWED_LATENESS_S) -> Column:
    """When a line's window stops accepting on-time lines: snapshot end plus the lateness."""
    return add_seconds(F.col("snapshot_ts"), _width(F.col("dataset")) + F.lit(lateness_s))


def is_late(lateness_s: int = ALLOWED_LATENESS_S) -> Column:
    return F.col("ingest_ts") >= close_time(lateness_s)


def _watermark_delay(lateness_s: int) -> str:
    # The close time exceeds an on-time line's arrival by at most one width plus
    # the lateness, so a watermark that far behind the largest close time seen
    # never passes a window that can still receive on-time lines.
    return f"{max(SNAPSHOT_SECONDS.values()) + lateness_s} seconds"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_to_end(writer) -> None:
    """Start a stream over all input that is there, and wait for its end."""
    _run(writer.trigger(availableNow=True).start())


def _per_batch(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def arriving_lines(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The raw CIC lines as a stream of files, up to ``batch_bytes`` (one file at least) in a batch."""
    path = table_path(data_dir, "cic_flows")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_file(spark, path):
        # A single-file table: stream its folder, restricted to that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def judged_stream(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The arriving lines with their verdict, in the columns that the clean table and the quarantine need.

    A batch is computed whole when it is handed to its writer, so other columns have to be left out before.
    """
    lines = annotate_cic(arriving_lines(spark, data_dir, batch_bytes), FileCatalog.for_dir(spark, data_dir))
    return lines.select(*CLEAN_COLUMNS, "reason")


def streaming_clean(spark: SparkSession, data_dir: str, root: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Run the cleaning stream to the end of the available input (clean rows and quarantine)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        df.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(
            f"{root}/clean/batch_id={batch_id}"
        )
        df.filter(F.col("reason").isNotNull()).select("dataset", "file_id", "line_no", "reason").write.mode(
            "overwrite"
        ).parquet(f"{root}/quarantine/batch_id={batch_id}")
        df.unpersist()

    lines = judged_stream(spark, data_dir, batch_bytes)
    run_to_end(lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoints/clean"))


def streaming_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean CIC lines continuously; the final clean table after the whole input has streamed."""
    root = job_dir(spark, data_dir, "streaming")
    streaming_clean(spark, data_dir, root)
    return spark.read.parquet(f"{root}/clean").select(*CLEAN_COLUMNS[:8])


def _clean_stream(spark: SparkSession, root: str) -> DataFrame:
    schema = spark.read.parquet(f"{root}/clean").schema
    return spark.readStream.schema(schema).parquet(f"{root}/clean")


def streaming_window_class_counts(spark: SparkSession, data_dir: str, lateness_s: int = ALLOWED_LATENESS_S) -> DataFrame:
    """On-time and late line counts per snapshot and class, each window emitted once final."""
    root = job_dir(spark, data_dir, "streaming")
    streaming_clean(spark, data_dir, root)
    clean = _clean_stream(spark, root)
    on_time = (
        clean.filter(~is_late(lateness_s))
        .withColumn("close_at", as_instant(close_time(lateness_s)))
        .withWatermark("close_at", _watermark_delay(lateness_s))
        .groupBy(*KEY, "close_at")
        .agg(F.count("*").alias("flows"))
    )
    q1 = (
        on_time.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/window_counts")
        .option("checkpointLocation", f"{root}/_checkpoints/window_counts")
        .trigger(availableNow=True)
        .start()
    )
    _run(q1)

    def write_counts(df: DataFrame, batch_id: int) -> None:
        late = is_late(lateness_s)
        counts = df.groupBy(*KEY).agg(F.count_if(~late).alias("flows"), F.count_if(late).alias("late_flows"))
        counts.write.mode("overwrite").parquet(f"{root}/batch_counts/batch_id={batch_id}")

    q2 = (
        clean.writeStream.foreachBatch(write_counts)
        .option("checkpointLocation", f"{root}/_checkpoints/batch_counts")
        .trigger(availableNow=True)
        .start()
    )
    _run(q2)
    return final_window_counts(spark, root)


def final_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of emitted windows and, at the end of the input, of those still open.

    Open windows are summed from the small counts of each batch, not from the lines.
    """
    emitted = spark.read.parquet(f"{root}/window_counts").select(*KEY, F.col("flows").alias("emitted"))
    counted = spark.read.parquet(f"{root}/batch_counts").groupBy(*KEY).agg(
        F.sum("flows").alias("flows"), F.sum("late_flows").alias("late_flows")
    )
    return counted.join(emitted, list(KEY), "left").select(
        *KEY, F.coalesce("emitted", "flows").alias("flows"), "late_flows"
    )


def _node_rows(clean: DataFrame) -> DataFrame:
    return clean.select(
        "dataset", "snapshot_ts", "close_at", "src_ip", "dst_ip",
        privileged(lenient_number(F.col("src_port"))).alias("privileged"),
        zero_if_null(F.col("tot_fwd_pkts")).alias("pkts"),
    )


def _finish_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.select(
        "dataset", "snapshot_ts", "ip", "in_degree", "out_degree", "priv_ratio", "pkt_sum",
        hub_flag().alias("is_hub"),
    )


def streaming_node_features(spark: SparkSession, data_dir: str, lateness_s: int = ALLOWED_LATENESS_S) -> DataFrame:
    """Per-snapshot host features over on-time lines, each window emitted once final."""
    root = job_dir(spark, data_dir, "streaming")
    streaming_clean(spark, data_dir, root)
    clean = (
        _clean_stream(spark, root)
        .filter(~is_late(lateness_s))
        .withColumn("close_at", as_instant(close_time(lateness_s)))
        .withWatermark("close_at", _watermark_delay(lateness_s))
    )
    rows = _node_rows(clean)
    nodes = node_table(rows, ["dataset", "snapshot_ts", "close_at"], priv=F.col("privileged"), pkts=F.col("pkts"))
    q = (
        nodes.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/node_features")
        .option("checkpointLocation", f"{root}/_checkpoints/node_features")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    emitted = spark.read.parquet(f"{root}/node_features")
    static = spark.read.parquet(f"{root}/clean").filter(~is_late(lateness_s)).withColumn(
        "close_at", as_instant(close_time(lateness_s))
    )
    open_windows = static.select("dataset", "snapshot_ts").distinct().join(
        emitted.select("dataset", "snapshot_ts").distinct(), ["dataset", "snapshot_ts"], "left_anti"
    )
    pending_rows = _node_rows(static.join(open_windows, ["dataset", "snapshot_ts"]))
    pending = node_table(pending_rows, ["dataset", "snapshot_ts", "close_at"], priv=F.col("privileged"), pkts=F.col("pkts"))
    return _finish_nodes(emitted).unionByName(_finish_nodes(pending))
