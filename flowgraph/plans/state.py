"""Applying saved state tables to new flows without refitting anything."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.operators import features as feat
from flowgraph.operators import snapshots as snap
from flowgraph.operators import splits as sp
from flowgraph.operators.ingest import annotate_cic, cic_feature_columns
from flowgraph.sources.catalog import FileCatalog
from flowgraph.sources.folders import staged
from flowgraph.sources.tables import cic_flows
from flowgraph.sources.versions import MissingVersion, VersionedFolder


class MissingState(FileNotFoundError):
    pass


def saved_state_dir(versions: VersionedFolder) -> str:
    """The folder of the state published last."""
    try:
        return os.path.join(versions.latest("state"), "state")
    except MissingVersion as exc:
        raise MissingState(str(exc)) from exc


def load_state(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    path = os.path.join(state_dir, name)
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the reader raises an AnalysisException for a missing path
        raise MissingState(f"saved state table {name!r} not found under {state_dir}") from exc


def transform_with_saved_state(
    spark: SparkSession, data_dir: str, state_dir: str, dataset: str = "nb15", split: str = sp.TEST
) -> DataFrame:
    """Rows of one split transformed with the saved class codes and feature statistics."""
    labels = load_state(spark, state_dir, "labels").filter(F.col("dataset") == dataset)
    scaler = feat.FeatureScaler.from_table(load_state(spark, state_dir, "feature_stats"))
    flows = cic_flows(spark, data_dir)
    names = cic_feature_columns(flows.schema)
    if names != scaler.names:
        raise ValueError(f"saved statistics are for features {scaler.names}, the flows have {names}")
    lines = annotate_cic(flows, FileCatalog.for_dir(spark, data_dir), [dataset])
    kept = lines.filter(F.col("reason").isNull())
    seq = snap.snapshot_sequence(kept.select("dataset", "snapshot_ts"))
    chosen = staged(sp.chronological_split(seq).filter(F.col("split") == split).select("snapshot_ts"), "split")
    rows = kept.join(chosen, "snapshot_ts").join(
        labels.select("dataset", "label", "label_id"), ["dataset", "label"], "left"
    )
    rows = rows.select("file_id", "line_no", "label_id", feat.feature_array(names, "null").alias("features"))
    return scaler.apply(rows)
