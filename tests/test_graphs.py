"""Graph tables of small captures worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from flowgraph.functions import node_id
from flowgraph.operators import graphs as gr

T0 = dt.datetime(2026, 1, 1)
GROUP = ["split", "snapshot_ts"]
FLOWS = "row_id long, split string, snapshot_ts timestamp_ntz, ts timestamp_ntz, file_id long, line_no long, src_ip string, dst_ip string, priv int, pkts double, label_id int, edge_attr array<float>"


@pytest.fixture(scope="module")
def flows(spark):
    # One snapshot with a self-loop and parallel edges, delivered out of order, and one of a single flow.
    made = [(3, 0, 2, "b", "a", 1, 5.0), (0, 0, 1, "a", "b", 1, 2.0), (1, 0, 1, "a", "b", 0, -0.5), (2, 1, 0, "c", "c", 0, 1.0), (4, 60, 9, "a", "d", 1, 7.0)]
    rows = [
        (row, "train", T0 + dt.timedelta(seconds=second // 20 * 20), T0 + dt.timedelta(seconds=second), 1, line, src, dst, priv, pkts, row % 2, [float(row)])
        for row, second, line, src, dst, priv, pkts in made
    ]
    return spark.createDataFrame(rows, FLOWS)


@pytest.fixture(scope="module")
def nodes(flows):
    table = gr.node_table(flows, GROUP, priv=flows["priv"], pkts=flows["pkts"])
    return gr.index_nodes(gr.endpoints_with_ids(table), GROUP, "ip").withColumn("x", gr.node_vector()).cache()


def test_node_vectors_and_indexes(nodes):
    found = {(row["snapshot_ts"], row["ip"]): row for row in nodes.collect()}
    assert {key[1]: row["node_idx"] for key, row in found.items() if key[0] == T0} == {"a": 0, "b": 1, "c": 2}
    a = found[T0, "a"]
    assert (a["in_degree"], a["out_degree"]) == (1, 2)
    assert a["x"] == pytest.approx([math.log(2), math.log(3), 1 / 2.000001, 1.5], rel=1e-6)
    assert found[T0, "c"]["x"] == pytest.approx([math.log(2), math.log(2), 0, 1.0], rel=1e-6)
    later = T0 + dt.timedelta(seconds=60)
    assert {key[1]: row["node_idx"] for key, row in found.items() if key[0] == later} == {"a": 0, "d": 1}


def test_nodes_can_be_ordered_by_id(spark, nodes):
    ids = {row["ip"]: row["id"] for row in nodes.select("ip", node_id(nodes["ip"]).alias("id")).collect()}
    ordered = gr.index_nodes(nodes.drop("node_idx"), GROUP, "node_id").where("snapshot_ts = timestamp_ntz'2026-01-01'")
    assert [row["ip"] for row in ordered.orderBy("node_idx").collect()] == sorted("abc", key=ids.get)


@pytest.fixture(scope="module")
def edges(flows, nodes):
    keyed = flows.withColumns({"_file": flows["file_id"], "_line": flows["line_no"]})
    return gr.edge_table(keyed, nodes, GROUP, ("ts", "_file", "_line"), ["line_no", "label_id", "edge_attr"]).cache()


def test_edges_keep_time_order_and_point_to_their_nodes(edges):
    rows = edges.where("snapshot_ts = timestamp_ntz'2026-01-01'").orderBy("edge_idx").collect()
    assert [(row["edge_idx"], row["src_idx"], row["dst_idx"]) for row in rows] == [(0, 0, 1), (1, 0, 1), (2, 1, 0), (3, 2, 2)]
    assert sorted(row["edge_attr"][0] for row in rows[:2]) == [0, 1] and rows[2]["edge_attr"] == [3] and rows[3]["edge_attr"] == [2]


def test_a_dense_snapshot_is_kept_in_parts_and_packed_on_request(nodes, edges):
    parts = gr.edge_parts(edges, GROUP, size=3), gr.node_parts(nodes, GROUP, size=2)
    assert sorted(len(row["src"]) for row in parts[0].collect()) == [1, 1, 3]
    assert max(len(row["n_id"]) for row in parts[1].collect()) == 2
    cut = gr.pack_graphs(parts[1], parts[0], GROUP).orderBy("snapshot_ts")
    whole = gr.pack_graphs(gr.node_parts(nodes, GROUP), gr.edge_parts(edges, GROUP), GROUP).orderBy("snapshot_ts")
    first, second = cut.select(whole.columns).collect()
    assert first["edge_index"] == [[0, 0, 1, 2], [1, 1, 0, 2]] and second["edge_index"] == [[0], [1]]
    assert first["edge_labels"][2:] == [1, 0] and len(first["x"]) == 3
    assert [row["edge_index"] for row in whole.collect()] == [first["edge_index"], second["edge_index"]]
