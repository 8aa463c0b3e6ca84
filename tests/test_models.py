"""Classifiers: scorecards worked out by hand, saved models and scores of arriving lines."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from flowgraph.plans import cic, models
from flowgraph.sources.versions import MissingVersion
from flowgraph.streaming import scoring


def test_scorecard_counts_by_hand(spark):
    made = [("flow", 0, 0)] * 3 + [("flow", 1, 0), ("flow", 1, 1), ("graph", 0, 1)] + [("graph", 0, 0)] * 2 + [("graph", 1, 1)] * 2
    predictions = spark.createDataFrame(made, "model string, label_id int, predicted_label_id int")
    classes = spark.createDataFrame([(0, "Benign"), (1, "DoS"), (2, "Worms")], "label_id int, label string")
    found = {(row["model"], row["label"]): tuple(row)[3:] for row in models.scorecard(predictions, classes).collect()}
    assert found == {
        ("flow", "Benign"): (3, 4, 3, 0.75, 1.0, pytest.approx(6 / 7)),
        ("flow", "DoS"): (2, 1, 1, 1.0, 0.5, pytest.approx(2 / 3)),
        ("flow", "Worms"): (0, 0, 0, None, None, None),
        ("graph", "Benign"): (3, 2, 2, 1.0, pytest.approx(2 / 3), 0.8),
        ("graph", "DoS"): (2, 3, 2, pytest.approx(2 / 3), 1.0, 0.8),
        ("graph", "Worms"): (0, 0, 0, None, None, None),
    }


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    build = cic.build(spark, small_dir, "nb15", out_dir=str(tmp_path_factory.mktemp("nb15")))
    return build, sorted(models.predict_flows(build).select("file_id", "line_no", "predicted_label_id").collect())


def test_a_saved_classifier_repeats_its_predictions(spark, trained):
    build, predicted = trained
    loaded = models.AttackClassifier.load(spark, build.path("models", "flow"))
    again = loaded.predict(build.flat.where("split = 'test'")).select("file_id", "line_no", "predicted_label_id")
    assert sorted(again.collect()) == predicted and loaded.names == build.feature_names


def test_arriving_lines_get_the_same_classes_once(spark, small_dir, trained, scratch):
    build, predicted = trained
    version = build.versions.latest("flow_classifier")
    for _ in range(2):  # the second call finds nothing new
        scores = scoring.score_arriving_flows(spark, small_dir, version, f"{scratch}/scores")
        assert sorted(scores.select("file_id", "line_no", "predicted_label_id").collect()) == predicted
    labels = {row["label_id"]: row["label"] for row in build.codes.collect()}
    assert all(row["predicted_label"] == labels[row["predicted_label_id"]] for row in scores.collect())


def test_small_files_are_scored_together(spark, small_dir, trained, scratch):
    build, predicted = trained
    for name in ("capture_files", "cic_flows"):
        os.makedirs(f"{scratch}/data/{name}.parquet")
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        for i in range(3):
            step = -(-table.num_rows // 3)
            pq.write_table(table.slice(i * step, step), f"{scratch}/data/{name}.parquet/part-{i}.parquet")
    version = build.versions.latest("flow_classifier")
    scores = scoring.score_arriving_flows(spark, f"{scratch}/data", version, f"{scratch}/out")
    assert sorted(scores.select("file_id", "line_no", "predicted_label_id").collect()) == predicted
    assert [name for name in os.listdir(f"{scratch}/out/scores") if name.startswith("batch_id=")] == ["batch_id=0"]


def test_training_rows_are_spread_evenly_and_alike_each_time(spark):
    # All rows of one partition, as when one large file holds the whole train split.
    rows = spark.range(0, 1000, 1, 1).selectExpr("array(cast(id % 7 as double), cast(id as double)) AS features", "cast(id % 3 as int) AS label_id")
    first, second = [models._spread(rows).rdd.glom().collect() for _ in range(2)]
    sizes = [len(part) for part in first]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) - min(sizes) <= 1
    assert first == second


def test_forests_remember_the_node_of_each_row(spark, trained):
    rows = spark.range(200).selectExpr("array(cast(id as double)) AS features", "cast(id >= 100 as int) AS label_id")
    found = models.AttackClassifier.fit(rows, rows, ["size"])
    assert found.forest.stages[0].getCacheNodeIds()
    assert found.predict(rows).where("label_id != predicted_label_id").count() <= 2


def test_scoring_needs_a_saved_classifier(spark, small_dir, scratch):
    with pytest.raises(MissingVersion):
        cic.build(spark, small_dir, "nb15", out_dir=f"{scratch}/none").versions.latest("flow_classifier")
