"""Host sequences and latest interactions against plain Python, with timelines cut into short blocks."""

from __future__ import annotations

import datetime as dt
import random

from flowgraph.functions import node_id
from flowgraph.operators import histories
from flowgraph.plans import temporal
from pyspark.sql import functions as F

T0 = dt.datetime(2026, 3, 2)


def test_sequences_cross_blocks_but_no_split(spark, monkeypatch):
    monkeypatch.setattr(histories, "SNAPSHOT_BLOCK", 10)
    draw = random.Random(1)
    places = {(split, node, seq): [float(seq + 1), float(node)] for split in ("train", "val") for node in range(4) for seq in range(45) if draw.random() < 0.2 * (node + 1)}
    rows = [(*key, x) for key, x in places.items()]
    nodes = spark.createDataFrame(rows, "split string, node_id long, seq_idx int, x array<float>")
    found = histories.host_sequences(nodes, steps=8, width=2).collect()
    assert sorted((row["split"], row["node_id"], row["seq_idx"]) for row in found) == sorted(places)
    for row in found:
        positions = [(row["split"], row["node_id"], at) for at in range(row["seq_idx"] - 7, row["seq_idx"] + 1)]
        assert row["history"] == [places.get(at, [0.0, 0.0]) for at in positions]
        assert row["active"] == sum(at in places for at in positions)


def test_latest_interactions(spark, monkeypatch):
    monkeypatch.setattr(histories, "BLOCK_SECONDS", 7)
    draw = random.Random(2)
    # Host h0 takes part in most flows; many share a second, some are repeated and some go to their own source.
    hosts = ["h0"] * 6 + [f"h{n}" for n in range(1, 6)]
    rows = [(draw.choice("ab"), draw.randint(1, 3), n, T0 + dt.timedelta(seconds=draw.choice([1, 1, 5]) * draw.randint(0, 20)), draw.choice(hosts), draw.choice(hosts)) for n in range(300)]
    rows += rows[:40]
    flows = spark.createDataFrame(rows, "dataset string, file_id long, line_no long, ts timestamp_ntz, src_ip string, dst_ip string")
    names = spark.createDataFrame([(host,) for host in set(hosts)], "ip string")
    ids = {row["ip"]: row["id"] for row in names.select("ip", node_id(F.col("ip")).alias("id")).collect()}

    expected = []
    for name, file, line, ts, src, dst in rows:
        for role, ip in (("src", src), ("dst", dst)):
            past = sorted(((r[3], r[1], r[2], ids[r[5] if r[4] == ip else r[4]]) for r in rows if r[0] == name and r[3] < ts and ip in r[4:]), reverse=True)
            last = past[:10]
            lists = [[p[3] for p in last], [p[1] for p in last], [p[2] for p in last], [int((ts - p[0]).total_seconds()) for p in last]]
            expected.append((name, file, line, role, ip, len(past), *lists))
    columns = ["dataset", "file_id", "line_no", "role", "ip", "earlier_flows", "peer_ids", "peer_files", "peer_lines", "seconds_ago"]
    found = histories.recent_interactions(flows.repartition(5)).select(columns)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert histories.recent_interactions(flows.limit(0)).count() == 0


def test_sequence_export_counts_attacks_once_per_flow(spark, small_dir):
    from flowgraph.plans import cic

    found = {(row["split"], row["snapshot_ts"], row["node_id"]): row for row in temporal.host_sequence_export(spark, small_dir).collect()}
    build = cic.build(spark, small_dir, "nb15")
    majority = build.kept.groupBy("label_id").count().orderBy(F.desc("count"), "label_id").first()["label_id"]
    flows = build.flat.select("split", "snapshot_ts", "src_ip", "dst_ip", "label_id").collect()
    nodes = build.nodes.select("split", "snapshot_ts", "node_id", "ip", "x").collect()
    assert len(nodes) == len(found)
    for node in nodes:
        row = found[node["split"], node["snapshot_ts"], node["node_id"]]
        attacks = [f for f in flows if f[:2] == node[:2] and node["ip"] in f[2:4] and f["label_id"] != majority]
        assert row["history"][-1] == node["x"] and row["attack_flows"] == len(attacks)
