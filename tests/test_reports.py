"""Host turnover, feature drift and edge numbering against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from flowgraph.functions.numeric import clamped_float, finite_float
from flowgraph.operators import features as feat
from flowgraph.operators import graphs as gr
from flowgraph.operators import snapshots as snap
from pyspark.sql import functions as F

T0 = dt.datetime(2026, 3, 2)


def test_host_turnover(spark):
    draw = random.Random(1)
    times = [T0 + dt.timedelta(minutes=draw.choice([1, 2, 9]) * i) for i in range(12)]
    rows = [(d, draw.choice(times), f"h{draw.randint(0, 9)}", f"h{draw.randint(0, 9)}") for d in "ab" for _ in range(60)]
    lines = spark.createDataFrame(rows, "dataset string, snapshot_ts timestamp_ntz, src_ip string, dst_ip string")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in snap.host_turnover(lines, snap.snapshot_sequence(lines)).collect()}
    expected = {}
    for name in "ab":
        known, before = set(), set()
        for seq, time in enumerate(sorted({row[1] for row in rows if row[0] == name})):
            hosts = {host for row in rows if row[:2] == (name, time) for host in row[2:]}
            expected[name, time] = (seq, len(hosts), len(hosts & before), len(hosts - known))
            known, before = known | hosts, hosts
    assert found == expected


def test_feature_drift(spark):
    draw = random.Random(2)
    odd = [float("inf"), float("-inf"), -0.0, 0.0]
    rows = [("d", f, draw.choice([*odd, *range(-9, 9)]) + 0.0, draw.choice(["train", "test"])) for f in "xy" for _ in range(300)]
    rows += [("d", "same", 1.0, "train"), ("d", "same", 1.0, "test"), ("d", "apart", 1.0, "train"), ("d", "apart", 2.0, "test"), ("d", "alone", 3.0, "train")]
    values = spark.createDataFrame(rows, "dataset string, feature string, value double, split string")
    found = {row["feature"]: row["drift"] for row in feat.feature_drift(values).collect()}
    for name in ("x", "y", "same", "apart"):
        sides = [[row[2] for row in rows if row[1] == name and row[3] == split] for split in ("train", "test")]
        share = lambda side, limit: sum(value <= limit for value in side) / len(side)
        assert abs(found[name] - max(abs(share(sides[0], v) - share(sides[1], v)) for v in sides[0] + sides[1])) < 1e-12
    assert found["same"] == 0 and found["apart"] == 1 and found["alone"] is None


def test_edges_of_a_dense_snapshot_are_numbered_in_order(spark, monkeypatch):
    monkeypatch.setattr(gr, "LINE_BLOCK", 7)
    rows = [("train", T0, T0, 1, n // 2) for n in range(200)] + [("train", T0, T0 - dt.timedelta(seconds=1), 2, 5)]
    flows = spark.createDataFrame(rows, "split string, snapshot_ts timestamp_ntz, ts timestamp_ntz, file_id long, line_no long")
    found = gr.number_edges(flows.repartition(5), ["split", "snapshot_ts"]).orderBy("edge_idx").collect()
    assert [row["edge_idx"] for row in found] == list(range(201))
    assert [row["line_no"] for row in found] == [5, *(n // 2 for n in range(200))]


def test_floats_stay_finite(spark):
    values = [None, float("nan"), float("inf"), float("-inf"), 1e300, -1e300, 0.1]
    rows = spark.createDataFrame([(value,) for value in values], "v double")
    largest = 3.4028234663852886e38
    assert [row[0] for row in rows.select(finite_float(F.col("v"))).collect()][:6] == [0, 0, 0, 0, largest, -largest]
    assert [row[0] for row in rows.select(clamped_float(F.col("v"))).collect()][:6] == [0, 0, largest, -largest, largest, -largest]
