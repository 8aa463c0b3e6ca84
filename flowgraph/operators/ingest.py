"""Validation and typing of raw flow lines into clean flow tables.

Every rule here is a per-row column expression, so ingest is one narrow,
code-generated projection over the scan.  The only shuffle is the label
dictionary (distinct class texts per dataset), which is written and joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flowgraph.functions import (
    clean_endpoint,
    clean_label,
    floor_time,
    minutes_between,
    strip_space,
)
from flowgraph.functions.times import with_parsed_time
from flowgraph.sources.catalog import FileCatalog
from flowgraph.sources.folders import staged
from flowgraph.sources.tables import CIC_DATASETS

# Snapshot width per dataset profile, in seconds.
SNAPSHOT_SECONDS = {"nb15": 20, "ids2017": 20, "darknet": 60, "iscx": 60}

# Datasets whose label rule also rejects 'nan' and 'none' in any case.
STRICT_LABEL_DATASETS = ("ids2017", "darknet")
# Datasets whose label codes are fitted only on lines with a start time text.
TIMED_LABEL_FIT_DATASETS = ("nb15", "darknet")
# Datasets that reject lines with a null endpoint.
ENDPOINT_CHECK_DATASETS = ("ids2017",)

REJECT_REASONS = ("file_skipped", "label", "time", "endpoint")

# Columns of cic_flows that are never features.
CIC_NON_FEATURES = ("file_id", "line_no", "dst_port")


def cic_feature_columns(schema) -> list[str]:
    """Numeric columns of a CIC flow table in table order, minus identifiers and ports."""
    return [
        f.name
        for f in schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in CIC_NON_FEATURES
    ]


def snapshot_width(dataset_col) -> F.Column:
    expr = None
    for name, seconds in SNAPSHOT_SECONDS.items():
        expr = (F.when(dataset_col == name, F.lit(seconds)) if expr is None else expr.when(dataset_col == name, F.lit(seconds)))
    return expr


def _floor_by_dataset(ts, dataset_col) -> F.Column:
    widths = sorted(set(SNAPSHOT_SECONDS.values()))
    expr = None
    for w in widths:
        names = [d for d, s in SNAPSHOT_SECONDS.items() if s == w]
        cond = dataset_col.isin(*names)
        expr = F.when(cond, floor_time(ts, w)) if expr is None else expr.when(cond, floor_time(ts, w))
    return expr


def annotate_cic(flows: DataFrame, catalog: FileCatalog, datasets: Sequence[str] = CIC_DATASETS) -> DataFrame:
    """All lines of the given CIC datasets with the ingest verdict of each.

    Adds ``dataset``, clean ``label``, parsed ``ts`` and ``snapshot_ts``, clean
    ``src_ip``/``dst_ip`` (raw kept as ``src_ip_raw``/``dst_ip_raw``),
    ``fit_label`` (whether the line takes part in fitting class codes) and
    ``reason`` (null when the line is kept).
    """
    ids = catalog.file_ids(datasets)
    lines = flows.filter(F.col("file_id").isin(ids)) if ids else flows.limit(0)
    ds = catalog.dataset_of(F.col("file_id"))
    readable = catalog.readable(F.col("file_id"))
    lines = lines.withColumns(
        {
            "dataset": ds,
            "label_raw": F.col("label"),
            "src_ip_raw": F.col("src_ip"),
            "dst_ip_raw": F.col("dst_ip"),
        }
    )
    label = clean_label(F.col("label"))
    label_ok = (label != "") & ~(
        F.col("dataset").isin(*STRICT_LABEL_DATASETS) & F.lower(label).isin("nan", "none")
    )
    lines = with_parsed_time(lines, "ts_text", "ts")
    endpoint_ok = ~F.col("dataset").isin(*ENDPOINT_CHECK_DATASETS) | (
        F.col("src_ip_raw").isNotNull() & F.col("dst_ip_raw").isNotNull()
    )
    lines = lines.withColumns(
        {
            "label": label,
            "label_ok": label_ok,
            "readable": readable,
            "src_ip": clean_endpoint(F.col("src_ip_raw")),
            "dst_ip": clean_endpoint(F.col("dst_ip_raw")),
        }
    )
    reason = (
        F.when(~F.col("readable"), F.lit("file_skipped"))
        .when(~F.col("label_ok"), F.lit("label"))
        .when(F.col("ts").isNull(), F.lit("time"))
        .when(~endpoint_ok, F.lit("endpoint"))
    )
    fit = (
        F.col("readable")
        & F.col("label_ok")
        & (~F.col("dataset").isin(*TIMED_LABEL_FIT_DATASETS) | F.col("ts_text").isNotNull())
    )
    lines = lines.withColumns(
        {
            "reason": reason,
            "fit_label": fit,
            "snapshot_ts": _floor_by_dataset(F.col("ts"), F.col("dataset")),
        }
    )
    return _verdict_barrier(lines)


def _verdict_barrier(lines: DataFrame) -> DataFrame:
    """Keep the per-row verdict computed once, below any filter on it.

    Filters on ``reason`` would otherwise be pushed below this projection with
    the whole parse substituted into the condition, evaluated twice per row
    and compiled into a method too large for code generation.  A
    non-deterministic guard on the verdict (the partition id, which is never
    negative) stops that pushdown; filters on raw columns such as
    ``file_id`` are applied before it and still reach the scan.
    """
    return lines.withColumn("reason", F.when(F.spark_partition_id() >= 0, F.col("reason")))


def fit_label_codes(annotated: DataFrame) -> DataFrame:
    """Class dictionary per dataset: sorted distinct labels numbered 0..K-1 (code-point order)."""
    labels = annotated.filter("fit_label").select("dataset", "label").distinct()
    order = Window.partitionBy("dataset").orderBy("label")
    codes = labels.withColumn("label_id", (F.row_number().over(order) - 1).cast("int"))
    return staged(codes, "classes")


def kept_cic(annotated: DataFrame, codes: DataFrame) -> DataFrame:
    """Kept lines with their class id."""
    return annotated.filter(F.col("reason").isNull()).join(codes, ["dataset", "label"], "left")


CIC_CLEAN_COLUMNS = (
    "dataset",
    "file_id",
    "line_no",
    "ts",
    "snapshot_ts",
    "src_ip",
    "dst_ip",
    "label",
    "label_id",
)


class CicIngest:
    """Ingest result for CIC-layout datasets: annotated lines, class codes, kept lines."""

    def __init__(self, flows: DataFrame, catalog: FileCatalog, datasets: Sequence[str] = CIC_DATASETS):
        self.features = cic_feature_columns(flows.schema)
        self.annotated = annotate_cic(flows, catalog, datasets)

    @cached_property
    def codes(self) -> DataFrame:
        return fit_label_codes(self.annotated)

    @property
    def accepted(self) -> DataFrame:
        """Kept lines without class ids, which need no pass over all labels."""
        return self.annotated.filter(F.col("reason").isNull())

    @cached_property
    def kept(self) -> DataFrame:
        return kept_cic(self.annotated, self.codes)

    @property
    def rejected(self) -> DataFrame:
        return self.annotated.filter(F.col("reason").isNotNull())

    def clean(self) -> DataFrame:
        return self.kept.select(*CIC_CLEAN_COLUMNS)

    def write_verdicts(self) -> None:
        """Write the judged lines without their features, so that codes, clean lines and rejects parse none again."""
        columns = [name for name in CIC_CLEAN_COLUMNS if name != "label_id"]
        self.annotated = staged(self.annotated.select(*columns, "reason", "fit_label"), "judged")


def annotate_iscx(flows: DataFrame, catalog: FileCatalog) -> DataFrame:
    """All ISCX lines with binary label, parsed times, duration, snapshot and verdict."""
    ids = catalog.file_ids(["iscx"])
    lines = flows.filter(F.col("file_id").isin(ids)) if ids else flows.limit(0)
    readable = catalog.readable(F.col("file_id"))
    lines = with_parsed_time(lines, "start_text", "start_ts", "iscx")
    lines = with_parsed_time(lines, "stop_text", "stop_ts", "iscx")
    lines = lines.withColumns(
        {
            "readable": readable,
            "source_raw": F.col("source"),
            "destination_raw": F.col("destination"),
        }
    )
    return lines.withColumns(
        {
            "label_bin": F.when(F.lower(strip_space(F.col("label"))) == "normal", F.lit(0))
            .otherwise(F.lit(1))
            .cast("int"),
            "duration_min": minutes_between(F.col("start_ts"), F.col("stop_ts")),
            "snapshot_ts": floor_time(F.col("start_ts"), SNAPSHOT_SECONDS["iscx"]),
            "source": clean_endpoint(F.col("source_raw")),
            "destination": clean_endpoint(F.col("destination_raw")),
            "reason": F.when(~F.col("readable"), F.lit("file_skipped")).when(
                F.col("start_ts").isNull() | F.col("stop_ts").isNull(), F.lit("time")
            ),
        }
    ).transform(_verdict_barrier)


ISCX_CLEAN_COLUMNS = (
    "file_id",
    "line_no",
    "start_ts",
    "stop_ts",
    "duration_min",
    "snapshot_ts",
    "source",
    "destination",
    "label_bin",
)


class IscxIngest:
    """Ingest result for ISCX-layout files."""

    def __init__(self, flows: DataFrame, catalog: FileCatalog):
        self.annotated = annotate_iscx(flows, catalog)
        self.kept = self.annotated.filter(F.col("reason").isNull())

    @property
    def rejected(self) -> DataFrame:
        return self.annotated.filter(F.col("reason").isNotNull())

    def clean(self) -> DataFrame:
        return self.kept.select(*ISCX_CLEAN_COLUMNS)


def label_report(annotated: DataFrame) -> DataFrame:
    """Per dataset and distinct raw label: clean text, whether kept, and line count."""
    return (
        annotated.groupBy("dataset", F.col("label_raw").alias("raw_label"))
        .agg(F.first("label").alias("clean_label"), F.first("label_ok").alias("kept"), F.count("*").alias("n"))
    )
