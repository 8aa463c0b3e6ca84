"""Attack classifiers trained on the exported datasets with Spark ML.

Models are fitted on the train split only.  What a later job needs to repeat
their predictions is saved together: the forest, the features it expects, and
how its votes become a class.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.operators import splits as sp
from flowgraph.plans import cic as cic_plan
from flowgraph.plans.common import feature_names_table, write_table

SEED = 42
#: Confidence below which the most frequent class is predicted; above 1 it always is.
THRESHOLDS = (0.0, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 1.01)


def _spread(rows: DataFrame) -> DataFrame:
    """``features`` and ``label_id`` of ``rows``, equally many for each core.

    A forest reads its rows once per level, and a level waits for its largest
    partition.  The order is fixed, so that each run draws the same samples.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.select("features", "label_id").repartition(cores).sortWithinPartitions("features", "label_id")


@dataclass
class AttackClassifier:
    """A forest over the array column ``features``, whose values are named by ``names``."""

    forest: PipelineModel
    names: list[str]
    majority: int
    threshold: float = 0.0

    @classmethod
    def fit(cls, train: DataFrame, val: DataFrame, names: list[str]) -> AttackClassifier:
        """Train on ``features`` and ``label_id``, and choose the confidence threshold on ``val``.

        The threshold has the highest accuracy, ties to the stricter one, so a
        weak forest falls back to the class most frequent in train.
        """
        majority = train.groupBy("label_id").count().orderBy(F.desc("count"), "label_id").first()["label_id"]
        # Remembered node ids save walking every tree from its root again for each level.
        learner = RandomForestClassifier(
            featuresCol="vector", labelCol="label", numTrees=40, maxDepth=12, seed=SEED, cacheNodeIds=True
        )
        rows = _spread(train).select(array_to_vector("features").alias("vector"), F.col("label_id").cast("double").alias("label"))
        found = cls(PipelineModel([learner.fit(rows)]), names, majority)
        voted = found._vote(val)
        rights = [F.avg((found._decide(t) == F.col("label_id")).cast("double")).alias(str(t)) for t in THRESHOLDS]
        shares = voted.agg(*rights).first()
        found.threshold = max(THRESHOLDS, key=lambda t: (shares[str(t)] or 0.0, t))
        return found

    def _vote(self, rows: DataFrame) -> DataFrame:
        return self.forest.transform(rows.withColumn("vector", array_to_vector("features")))

    def _decide(self, threshold: float) -> F.Column:
        sure = F.array_max(vector_to_array("probability")) >= threshold
        return F.when(sure, F.col("prediction").cast("int")).otherwise(F.lit(self.majority))

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``predicted_label_id``, which depends on their ``features`` only."""
        scored = self._vote(rows).withColumn("predicted_label_id", self._decide(self.threshold))
        return scored.drop("vector", "rawPrediction", "probability", "prediction")

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.save(f"{path}/forest")
        write_table(feature_names_table(spark, self.names), f"{path}/features")
        write_table(spark.createDataFrame([(self.majority, self.threshold)], "majority int, threshold double"), f"{path}/decision")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AttackClassifier:
        names = spark.read.parquet(f"{path}/features").orderBy("position").collect()
        decision = spark.read.parquet(f"{path}/decision").first()
        return cls(PipelineModel.load(f"{path}/forest"), [row["feature"] for row in names], decision["majority"], decision["threshold"])


def _fit_and_predict(build: cic_plan.CicBuild, rows: DataFrame, names: list[str], model: str) -> DataFrame:
    """Fit on the train rows, save as ``models/<model>`` and predict the test rows."""
    parts = {split: rows.where(F.col("split") == split) for split in sp.SPLITS}
    classifier = AttackClassifier.fit(parts[sp.TRAIN], parts[sp.VAL], names)
    classifier.save(build.spark, build.path("models", model))
    return classifier.predict(parts[sp.TEST])


def predict_flows(build: cic_plan.CicBuild) -> DataFrame:
    """Test flows classified by their own features; publishes the model with the state it belongs to."""
    predicted = _fit_and_predict(build, build.flat, build.feature_names, "flow")
    build.write_state()
    write_table(build.snapshot_splits, build.path("state", "snapshot_splits"))
    build.versions.publish(build.out, "flow_classifier")
    return predicted


def predict_edges(build: cic_plan.CicBuild) -> DataFrame:
    """Test edges classified by their attributes and the node vectors of both endpoints.

    The node vectors sum up each endpoint's neighbourhood in its snapshot:
    degrees, privileged-port ratio and packets sent.
    """
    nodes = build.nodes.select("split", "snapshot_ts", "node_idx", "x")
    edges = build.edges.select("split", "snapshot_ts", "edge_idx", "src_idx", "dst_idx", "label_id", "edge_attr")
    for end in ("src", "dst"):
        edges = edges.join(nodes.withColumnsRenamed({"node_idx": f"{end}_idx", "x": f"{end}_x"}), ["split", "snapshot_ts", f"{end}_idx"])
    rows = edges.withColumn("features", F.concat("edge_attr", "src_x", "dst_x").cast("array<double>"))
    node_names = ["in_degree", "out_degree", "priv_ratio", "pkt_sum"]
    names = build.feature_names + [f"{end}_{name}" for end in ("src", "dst") for name in node_names]
    return _fit_and_predict(build, rows, names, "edge")


def flow_attack_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the NB15 flat train features; predicted class of every test flow."""
    predicted = predict_flows(cic_plan.build(spark, data_dir, "nb15"))
    return predicted.select("file_id", "line_no", F.col("label_id").cast("int").alias("label_id"), "predicted_label_id")


def snapshot_graph_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the NB15 snapshot graphs; predicted class of every test edge."""
    predicted = predict_edges(cic_plan.build(spark, data_dir, "nb15"))
    return predicted.select("split", "snapshot_ts", "edge_idx", F.col("label_id").cast("int").alias("label_id"), "predicted_label_id")


def scorecard(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """Precision, recall and F1 of every ``model`` for each of the ``classes`` (``label_id``, ``label``).

    ``predictions`` has ``model``, ``label_id`` (the true class) and
    ``predicted_label_id``.  A measure whose divisor is 0 is null.
    """
    right = F.col("label_id") == F.col("predicted_label_id")
    true = predictions.groupBy("model", "label_id").agg(F.count("*").alias("flows"), F.count_if(right).alias("correct"))
    guessed = predictions.groupBy("model", F.col("predicted_label_id").alias("label_id")).agg(F.count("*").alias("predicted"))
    every = predictions.select("model").distinct().join(F.broadcast(classes.select("label_id", "label")))
    counts = every.join(true, ["model", "label_id"], "left").join(guessed, ["model", "label_id"], "left")
    flows, predicted, correct = [F.coalesce(name, F.lit(0)) for name in ("flows", "predicted", "correct")]
    return counts.select(
        "model", F.col("label_id").cast("int").alias("label_id"), "label",
        flows.alias("flows"), predicted.alias("predicted"), correct.alias("correct"),
        (correct / F.nullif(predicted, F.lit(0))).alias("precision"),
        (correct / F.nullif(flows, F.lit(0))).alias("recall"),
        (2 * correct / F.nullif(flows + predicted, F.lit(0))).alias("f1"),
    )


def detector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow classifier against the graph classifier, class by class, on the same NB15 test flows."""
    build = cic_plan.build(spark, data_dir, "nb15")
    found = [
        predicted.select(F.lit(model).alias("model"), "label_id", "predicted_label_id")
        for model, predicted in (("flow", predict_flows(build)), ("graph", predict_edges(build)))
    ]
    return scorecard(found[0].unionByName(found[1]), build.codes)
