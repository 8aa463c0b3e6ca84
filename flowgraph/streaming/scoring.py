"""Scoring flow lines as they arrive, with a model and state that an earlier job saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.operators import features as feat
from flowgraph.operators import splits as sp
from flowgraph.operators.ingest import annotate_cic
from flowgraph.plans import cic as cic_plan
from flowgraph.plans.models import AttackClassifier
from flowgraph.plans.state import load_state
from flowgraph.session import job_dir
from flowgraph.sources.catalog import FileCatalog
from flowgraph.streaming.flows import BATCH_BYTES, arriving_lines, run_to_end


def score_arriving_flows(spark: SparkSession, data_dir: str, version: str, out: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Classify the NB15 lines of test snapshots that have arrived since the last call; all scores so far.

    ``version`` is the folder that the classifier was published in.  Nothing is
    fitted here, and a line's class depends on its own values only.  Progress
    and scores are kept in ``out``: a repeated batch replaces its own rows.
    """
    labels = load_state(spark, f"{version}/state", "labels").select(F.col("label_id").alias("predicted_label_id"), F.col("label").alias("predicted_label"))
    splits = load_state(spark, f"{version}/state", "snapshot_splits").where(F.col("split") == sp.TEST).select("snapshot_ts")
    scaler = feat.FeatureScaler.from_table(load_state(spark, f"{version}/state", "feature_stats"))
    classifier = AttackClassifier.load(spark, f"{version}/models/flow")
    if classifier.names != scaler.names:
        raise ValueError(f"the classifier expects {classifier.names}, the saved state is for {scaler.names}")

    lines = annotate_cic(arriving_lines(spark, data_dir, batch_bytes), FileCatalog.for_dir(spark, data_dir), ["nb15"])
    kept = lines.where("reason IS NULL").join(splits, "snapshot_ts")
    rows = scaler.apply(kept.select("file_id", "line_no", "snapshot_ts", feat.feature_array(scaler.names, "null").alias("features")))

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = classifier.predict(batch).join(labels, "predicted_label_id")
        scored = scored.select("file_id", "line_no", "snapshot_ts", "predicted_label_id", "predicted_label")
        scored.write.mode("overwrite").parquet(f"{out}/scores/batch_id={batch_id}")

    run_to_end(rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/progress"))
    return spark.read.parquet(f"{out}/scores").drop("batch_id")


def streaming_attack_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every arriving NB15 test line; raises ``MissingVersion`` before a classifier was saved."""
    version = cic_plan.build(spark, data_dir, "nb15").versions.latest("flow_classifier")
    # Each saved classifier has scores and progress of its own.
    return score_arriving_flows(spark, data_dir, version, job_dir(spark, data_dir, "streaming_scores", version.rsplit("/", 1)[1]))
