"""Properties of the dataset jobs on the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowgraph.operators.features import InfiniteFeatureError
from flowgraph.plans import cic, models
from flowgraph.plans.state import transform_with_saved_state


@pytest.fixture(scope="module")
def nb15_run(spark, small_dir, tmp_path_factory):
    b = cic.build(spark, small_dir, "nb15", out_dir=str(tmp_path_factory.mktemp("nb15")))
    summary = b.run()
    return b, summary


def test_every_kept_flow_is_one_edge(nb15_run):
    b, summary = nb15_run
    kept = b.kept.count()
    assert summary.agg(F.sum("edges")).first()[0] == kept
    assert b.edges.count() == kept
    assert b.edges.select("split", "snapshot_ts", "edge_idx").distinct().count() == kept


def test_degrees_sum_to_edges(nb15_run):
    b, _ = nb15_run
    deg = b.nodes.groupBy("split", "snapshot_ts").agg(F.sum("in_degree").alias("i"), F.sum("out_degree").alias("o"))
    e = b.edges.groupBy("split", "snapshot_ts").agg(F.count("*").alias("e"))
    bad = deg.join(e, ["split", "snapshot_ts"]).filter((F.col("i") != F.col("e")) | (F.col("o") != F.col("e")))
    assert bad.count() == 0


def test_no_snapshot_in_two_splits(nb15_run):
    b, _ = nb15_run
    assert b.flat.groupBy("snapshot_ts").agg(F.countDistinct("split").alias("k")).filter("k > 1").count() == 0


def test_train_features_standardised(nb15_run):
    b, _ = nb15_run
    train = b.flat.filter("split = 'train'")
    k = len(b.feature_names)
    stats = train.agg(
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(k)],
        *[F.stddev_pop(F.col("features")[i]).alias(f"s{i}") for i in range(k)],
    ).first()
    for i in range(k):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert stats[f"s{i}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s{i}"] == pytest.approx(0.0, abs=1e-12)


def test_packed_graph_arrays_line_up(nb15_run):
    b, _ = nb15_run
    g = b.graphs
    bad = g.filter(
        (F.size("n_id") != F.size("x"))
        | (F.size("n_id") != F.size("subnet_id"))
        | (F.size(F.col("edge_index")[0]) != F.size("edge_labels"))
        | (F.size("edge_attr") != F.size("edge_labels"))
    )
    assert bad.count() == 0
    assert g.count() == b.flat.select("split", "snapshot_ts").distinct().count()


def test_saved_state_reproduces_test_rows(spark, small_dir, nb15_run):
    b, _ = nb15_run
    again = transform_with_saved_state(spark, small_dir, b.path("state"))
    want = b.flat.filter("split = 'test'").select("file_id", "line_no", "label_id", "features")
    assert sorted(again.collect()) == sorted(want.collect())


def test_train_subnets_are_known(nb15_run):
    b, _ = nb15_run
    assert b.nodes.filter("split = 'train' and subnet_id = 0").count() == 0


def test_infinity_fails_nb15(spark, small_dir, tmp_path):
    b = cic.build(spark, small_dir, "nb15", out_dir=str(tmp_path))
    # Made-up infinite value injected into the filled features.
    b.__dict__["filled"] = b.filled.withColumn(
        "features", F.when(F.col("line_no") == 1, F.array_prepend(F.slice("features", 2, 100), F.lit(float("inf")))).otherwise(F.col("features"))
    )
    with pytest.raises(InfiniteFeatureError):
        _ = b.scaler


def test_ids2017_split_counts_match_strata(spark, small_dir, tmp_path):
    b = cic.build(spark, small_dir, "ids2017", out_dir=str(tmp_path))
    s = b.snapshot_splits
    n = s.count()
    held = -(-n // 5)
    c = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert c.get("train", 0) == n - held
    assert c.get("test", 0) == (held + 1) // 2


def test_darknet_clamp_is_finite_and_bounded(spark, small_dir, tmp_path):
    b = cic.build(spark, small_dir, "darknet", out_dir=str(tmp_path))
    bad = b.filled.filter(F.exists("features", lambda v: F.isnan(v) | (F.abs(v) == float("inf"))))
    assert bad.count() == 0
    # Replaced infinities take the fitted bounds: the second pair covers 0 and the first pair.
    c = b.clamp
    for i in range(len(c.names)):
        assert c.lo2[i] <= c.lo1[i] and c.hi2[i] >= c.hi1[i]


@pytest.mark.parametrize("job", ["ids2017", "darknet"])
def test_other_jobs_run_end_to_end(spark, small_dir, tmp_path, job):
    b = cic.build(spark, small_dir, job, out_dir=str(tmp_path))
    edges = {row["split"]: 0 for row in b.run().select("split").distinct().collect()}
    assert set(edges) == {"train", "val", "test"}
    assert b.edges.where("src_idx IS NULL OR dst_idx IS NULL").count() == 0
    assert b.graph_parts[1].selectExpr("sum(size(src))").first()[0] == b.flat.count()
    assert b.versions.latest("dataset") == b.out


def test_flow_classifier_beats_majority(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = models.flow_attack_classifier(spark, folder).collect()
    version = cic.build(spark, folder, "nb15").versions.latest("flow_classifier")
    train = spark.read.parquet(f"{version}/flat_features").filter("split = 'train'")
    major = train.groupBy("label_id").count().orderBy(F.desc("count"), "label_id").first()["label_id"]
    n = len(rows)
    acc = sum(r["label_id"] == r["predicted_label_id"] for r in rows) / n
    base = sum(r["label_id"] == major for r in rows) / n
    assert acc >= base
