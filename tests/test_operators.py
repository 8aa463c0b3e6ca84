"""Manifest rules, encoders, fitted transforms and splitters with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from flowgraph.functions import subnet_key
from flowgraph.operators import features as feat
from flowgraph.operators import graphs as gr
from flowgraph.operators import snapshots as snap
from flowgraph.operators.ingest import cic_feature_columns
from flowgraph.sources import manifest as mf

T0 = dt.datetime(2026, 6, 1)
INF = float("inf")


@pytest.fixture(scope="module")
def manifest(spark):
    rows = [
        (1, "darknet", "d/A.CSV", ["Flow ID", " Source IP", "Destination IP ", "Timestamp", "Total Fwd Packet", "Label", "Label"]),
        (2, "ids2017", "i/b.csv", ["Src IP", "Dst IP", "Total Fwd Pkts", "Label"]),
        (3, "nb15", "n/c.csv", ["Src IP", "Timestamp", "Total Fwd Pkts", "Fwd Packets", "Tot Fwd Pkts", "Label"]),
        (4, "iscx", "x/notes.txt", []),
        (5, "iscx", "x/Jun3.csv", ["generated", "source", "destination", "startDateTime", "stopDateTime", "Label"]),
        (6, "iscx", "x/Jun4.csv", ["source", "startDateTime", "stopDateTime"]),
    ]
    return spark.createDataFrame(rows, "file_id long, dataset string, file_name string, header array<string>")


def test_headers_are_normalised(manifest):
    found = {(row["file_id"], row["position"]): (row["name"], row["kept"]) for row in mf.header_names(manifest).collect()}
    assert [found[1, i] for i in range(7)] == [
        ("Flow ID", True), ("Src IP", True), ("Dst IP", True), ("Timestamp", True), ("Total Fwd Packet", True), ("Label", True), ("Label.1", False),
    ]
    assert found[5, 0] == ("generated", False)
    assert not any(file_id == 4 for file_id, _ in found)


def test_files_are_admitted_by_their_columns(manifest):
    assert {row["file_id"]: row["reason"] for row in mf.file_admission(manifest).collect()} == {
        1: None, 2: "no_timestamp", 3: "no_endpoint", 4: "not_csv", 5: None, 6: "no_endpoint",
    }


def test_packet_column_is_the_first_known_spelling(manifest):
    found = {row["file_id"]: row["packet_header"] for row in mf.packet_columns(manifest).collect()}
    assert found == {1: "Total Fwd Packet", 2: "Total Fwd Pkts", 3: "Tot Fwd Pkts"}


def test_subnet_keys_are_all_or_nothing(spark):
    texts = ["10.20.30.40", "1.2.3", "1.2", "a.2.3.4", "99999999999.1.2.3", "fe80::1", None]
    rows = spark.createDataFrame([(text,) for text in texts], "ip string").select(subnet_key(F.col("ip")).alias("k")).collect()
    assert [tuple(row["k"]) for row in rows] == [(10, 20, 30), (1, 2, 3), *[(0, 0, 0)] * 5]


def test_ordinal_codes_follow_the_sorted_train_values(spark):
    train = spark.createDataFrame([("b", "x"), (None, "x"), ("a", "x"), ("B", "x")], "c string, d string")
    vocabulary = feat.ordinal_vocabulary(train, ["c", "d"])
    codes = {(row["column_name"], row["category"]): row["code"] for row in vocabulary.collect()}
    assert codes == {("c", "B"): 1, ("c", "a"): 2, ("c", "b"): 3, ("c", "nan"): 4, ("d", "x"): 1}
    other = spark.createDataFrame([("z", "x"), ("NaN", "y"), ("a", None)], "c string, d string")
    rows = feat.apply_ordinal(other, vocabulary, ["c", "d"]).collect()
    assert sorted((row["c_code"], row["d_code"]) for row in rows) == [(0, 1), (2, 0), (4, 0)]
    assert feat.ordinal_vocabulary(train, []).collect() == []


def test_one_hot_levels_come_from_train(spark):
    train = spark.createDataFrame([("S",), (None,), ("F,S",), ("N/A",)], "flags string")
    levels = feat.one_hot_levels(train, ["flags"])
    assert levels == [("flags", ""), ("flags", "F,S"), ("flags", "S")]
    rows = spark.createDataFrame([("S",), ("new",), (None,)], "flags string").select(*feat.one_hot_columns(levels)).collect()
    assert [tuple(row) for row in rows] == [(0, 0, 1), (0, 0, 0), (1, 0, 0)]


def test_sparse_columns_are_dropped_at_thirty_percent(spark):
    rows = [(str(i) if i < 3 else "nan", float(i) if i < 4 else math.nan, None) for i in range(10)]
    train = spark.createDataFrame(rows, "three string, four double, none string")
    found = {row["column_name"]: (row["filled"], row["dropped"]) for row in feat.sparse_columns(feat.filled_share(train, train.columns)).collect()}
    assert found == {"three": (0.3, True), "four": (0.4, False), "none": (0.0, True)}


def test_infinities_are_clamped_to_train_extremes(spark):
    values = [("train", v) for v in (2.0, 5.0, INF, None)] + [("test", v) for v in (-INF, INF, 9.0, math.nan)]
    rows = spark.createDataFrame([(split, [v]) for split, v in values], "split string, features array<double>")
    bounds = feat.ClampBounds.fit(rows.where("split = 'train'"), ["f"])
    assert (bounds.lo1, bounds.hi1, bounds.lo2, bounds.hi2) == ([2.0], [5.0], [0.0], [5.0])
    found = [row["features"][0] for row in bounds.apply(rows, F.col("split") == "train").collect()]
    assert found == [2.0, 5.0, 5.0, 0.0, 0.0, 5.0, 9.0, 0.0]


def test_log_and_scale_are_fitted_on_train(spark):
    rows = spark.createDataFrame([([0.0, 7.0, 100.0],), ([-(math.e**2 - 1) * 100, 7.0, 0.0],), ([math.e**6, 7.0, 50.0],)], "features array<double>")
    scaler = feat.FeatureScaler.fit(rows, ["heavy", "constant", "small"])
    assert scaler.use_log == [True, False, False]
    assert scaler.mean[1:] == [7.0, 50.0] and scaler.scale[1] == 1.0
    assert math.isclose(scaler.scale[2], math.sqrt(5000 / 3))
    logged = [row["features"][0] for row in scaler.log_only(rows).collect()]
    assert all(math.isclose(a, b) for a, b in zip(logged, [0.0, math.log1p((math.e**2 - 1) * 100), math.log1p(math.e**6)]))


def test_subnets_are_numbered_by_first_appearance(spark):
    rows = [(T0, 1, 2, "9.9.9.1", "5.5.5.1"), (T0, 1, 1, "8.8.8.1", "9.9.9.2"), (T0, 1, 3, "8.8.8.2", "odd")]
    train = spark.createDataFrame(rows, "ts timestamp_ntz, file_id long, line_no long, src_ip string, dst_ip string")
    vocabulary = gr.subnet_vocabulary(train)
    found = {(row["o1"], row["o2"], row["o3"]): row["subnet_id"] for row in vocabulary.collect()}
    assert found == {(8, 8, 8): 1, (9, 9, 9): 2, (5, 5, 5): 3, (0, 0, 0): 4}
    ends = spark.createDataFrame([("8.8.8.77",), ("7.7.7.7",)], "ip string")
    assert [row["subnet_id"] for row in gr.attach_subnet_id(ends, vocabulary).orderBy("ip").collect()] == [0, 1]


def test_iscx_files_follow_the_day_in_their_names(spark):
    names = ["iscx/b_Jun14.csv", "iscx/a_Jun14.CSV", "iscx/Jun9_x.csv", "x/Jun12/none.csv", "iscx/tJun15Jun1.csv", "iscx/Jun13.csv", "iscx/Jun17.csv", "iscx/Jun1.txt"]
    rows = [(number, "iscx", name) for number, name in enumerate(names)]
    order = mf.iscx_file_order(spark.createDataFrame(rows, "file_id long, dataset string, file_name string"))
    found = [(row["file_id"], row["day"], row["split"]) for row in order.orderBy("file_rank").collect()]
    assert found == [
        (2, 9, "train"), (5, 13, "train"), (1, 14, "train"), (0, 14, "train"), (4, 15, "val"), (6, 17, "test"), (3, None, "ignored")
    ]
    with pytest.raises(ValueError):
        mf.iscx_file_order(spark.createDataFrame(rows[:5], "file_id long, dataset string, file_name string"))


def test_features_are_numbers_that_are_no_ids_or_ports(spark):
    flows = spark.createDataFrame([], "file_id long, line_no long, src_ip string, dst_port long, b double, protocol int, a double, label string")
    assert cic_feature_columns(flows.schema) == ["b", "protocol", "a"]


def test_running_counts_add_up_per_class(spark):
    times = [dt.datetime(2026, 1, 1, 0, minute) for minute in range(3)]
    rows = [("d", times[i], label, n) for label, counts in enumerate([(2, 0, 3), (0, 1, 1)]) for i, n in enumerate(counts)]
    hist = spark.createDataFrame(rows, "dataset string, snapshot_ts timestamp_ntz, label_id int, n long")
    found = snap.running_class_counts(hist).orderBy("label_id", "snapshot_ts").collect()
    assert [row["running_n"] for row in found] == [2, 2, 5, 0, 1, 2]
