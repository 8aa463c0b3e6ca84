"""Per-snapshot host graphs: node features, edge lists, packed graphs and subnet ids.

A snapshot graph has one node per distinct endpoint and one directed edge per
flow (self-loops and parallel edges kept).  Node features come from a hash
aggregate over the endpoint union, whose partial phase absorbs hot hosts.
Edge numbering splits each snapshot into (second, file) sub-groups, numbers
rows inside them and adds prefix offsets from a small count table, so no
single task has to sort a whole busy snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgraph.functions import node_id, subnet_key
from flowgraph.operators.ranking import rank_sorted

HUB_DEGREE = 50
PRIV_EPS = 0.000001


def endpoint_rows(
    flows: DataFrame,
    group: Sequence[str],
    src: str = "src_ip",
    dst: str = "dst_ip",
    priv: Column | None = None,
    pkts: Column | None = None,
) -> DataFrame:
    """Both endpoints of every flow as rows: the source counts out, the destination in."""
    priv = priv if priv is not None else F.lit(0)
    pkts = pkts if pkts is not None else F.lit(0.0)
    out_end = F.struct(
        F.col(src).alias("ip"),
        F.lit(1).alias("o"),
        F.lit(0).alias("i"),
        priv.cast("long").alias("p"),
        pkts.cast("double").alias("k"),
    )
    in_end = F.struct(
        F.col(dst).alias("ip"),
        F.lit(0).alias("o"),
        F.lit(1).alias("i"),
        F.lit(0).cast("long").alias("p"),
        F.lit(0.0).alias("k"),
    )
    return flows.select(*group, F.inline(F.array(out_end, in_end)))


def node_table(
    flows: DataFrame,
    group: Sequence[str],
    src: str = "src_ip",
    dst: str = "dst_ip",
    priv: Column | None = None,
    pkts: Column | None = None,
) -> DataFrame:
    """Per group and endpoint: in/out degree (flows), privileged-port ratio and packet sum."""
    ends = endpoint_rows(flows, group, src, dst, priv, pkts)
    agg = ends.groupBy(*group, "ip").agg(
        F.sum("i").cast("long").alias("in_degree"),
        F.sum("o").cast("long").alias("out_degree"),
        F.sum("p").alias("_priv"),
        F.sum("k").alias("pkt_sum"),
    )
    return agg.withColumn(
        "priv_ratio", F.col("_priv").cast("double") / (F.col("out_degree").cast("double") + F.lit(PRIV_EPS))
    ).drop("_priv")


def node_vector(hub: bool = False) -> Column:
    """``[ln(1+in), ln(1+out), priv_ratio, pkt_sum(, is_hub)]`` as ``array<float>``."""
    parts = [
        F.log1p(F.col("in_degree").cast("double")),
        F.log1p(F.col("out_degree").cast("double")),
        F.col("priv_ratio"),
        F.col("pkt_sum"),
    ]
    if hub:
        parts.append(F.col("is_hub").cast("double"))
    return F.array(*[p.cast("float") for p in parts])


def hub_flag(threshold: int = HUB_DEGREE) -> Column:
    return ((F.col("in_degree") + F.col("out_degree")) > threshold).cast("int")


#: Line numbers that are sorted together when edges are numbered.
LINE_BLOCK = 10_000


def index_nodes(nodes: DataFrame, group: Sequence[str], order: str = "node_id") -> DataFrame:
    """0-based local index of each node within its snapshot, by ``order``.

    Nodes are ranked in ranges of all snapshots' nodes, so a snapshot with very
    many hosts is sorted by several tasks.
    """
    ranked = rank_sorted(nodes, list(group), [order], out="node_idx")
    return ranked.withColumn("node_idx", (F.col("node_idx") - 1).cast("int"))


def number_edges(flows: DataFrame, group: Sequence[str], order: Sequence[str] = ("ts", "file_id", "line_no")) -> DataFrame:
    """``edge_idx``: 0-based position of each flow in its snapshot by (ts, file_id, line_no).

    The last column of ``order`` is a line number.  Rows are counted per
    sub-group of the other columns and of ``LINE_BLOCK`` line numbers; prefix
    sums of those counts give each sub-group's first index, and rows are
    numbered inside their sub-group.  However dense a snapshot is, no task
    sorts more than ``LINE_BLOCK`` lines of it (and their repeats) at once.
    """
    *leading, line = order
    sub = [*group, *leading, "_block"]
    blocked = flows.withColumn("_block", F.floor(F.col(line) / LINE_BLOCK))
    counts = blocked.groupBy(*sub).agg(F.count("*").alias("_c"))
    before = Window.partitionBy(*group).orderBy(*leading, "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    w = Window.partitionBy(*sub).orderBy(line)
    numbered = blocked.join(offsets, sub).withColumn("edge_idx", (F.col("_off") + F.row_number().over(w) - 1).cast("int"))
    return numbered.drop("_off", "_block")


def attach_endpoint_index(edges: DataFrame, nodes: DataFrame, group: Sequence[str]) -> DataFrame:
    """``src_idx`` and ``dst_idx``: local node indexes of both endpoints (two equi-joins)."""
    n = nodes.select(*group, "ip", "node_idx")
    e = edges.join(
        n.withColumnsRenamed({"ip": "src_ip", "node_idx": "src_idx"}), [*group, "src_ip"], "left"
    )
    return e.join(n.withColumnsRenamed({"ip": "dst_ip", "node_idx": "dst_idx"}), [*group, "dst_ip"], "left")


def edge_table(
    flows: DataFrame,
    nodes: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    attributes: Sequence[Column | str],
) -> DataFrame:
    """One directed edge per flow: its place in the snapshot, the ids and indexes of its endpoints, and ``attributes``.

    ``flows`` has a unique ``row_id``.  Places and indexes are found on narrow
    rows, which the attributes join once.
    """
    keys = flows.select("row_id", *group, "src_ip", "dst_ip", *order)
    placed = attach_endpoint_index(number_edges(keys, group, order), nodes, group)
    placed = placed.select(
        "row_id", *group, "edge_idx", node_id(F.col("src_ip")).alias("src_id"), node_id(F.col("dst_ip")).alias("dst_id"),
        "src_idx", "dst_idx", "src_ip", "dst_ip",
    )
    return placed.join(flows.select("row_id", *attributes), "row_id").drop("row_id")


def sequence_index(graphs: DataFrame, split_col: str = "split") -> DataFrame:
    """0-based position of each snapshot in its split's time-ordered graph sequence."""
    w = Window.partitionBy(split_col).orderBy("snapshot_ts")
    return graphs.withColumn("seq_idx", (F.row_number().over(w) - 1).cast("int"))


#: Nodes or edges in one part of a packed graph.
PART_ROWS = 10_000


def node_parts(nodes: DataFrame, group: Sequence[str], size: int = PART_ROWS) -> DataFrame:
    """Node arrays in index order, ``size`` nodes a row: ``part`` (from 0), ``n_id``, ``x`` and, if there, ``subnet_id``."""
    names = {"node_id": "n_id", "x": "x"} | ({"subnet_id": "subnet_id"} if "subnet_id" in nodes.columns else {})
    return _in_parts(nodes, group, "node_idx", names, size)


def edge_parts(edges: DataFrame, group: Sequence[str], size: int = PART_ROWS) -> DataFrame:
    """Edge arrays in index order, ``size`` edges a row: ``part``, ``src``, ``dst``, ``edge_attr`` and ``edge_labels``."""
    names = {"src_idx": "src", "dst_idx": "dst", "edge_attr": "edge_attr", "label_id": "edge_labels"}
    return _in_parts(edges, group, "edge_idx", names, size)


def _in_parts(rows: DataFrame, group: Sequence[str], index: str, names: dict[str, str], size: int) -> DataFrame:
    part = F.floor(F.col(index) / size).cast("int").alias("part")
    held = rows.groupBy(*group, part).agg(F.sort_array(F.collect_list(F.struct(index, *names))).alias("_rows"))
    return held.select(*group, "part", *[F.col(f"_rows.{name}").alias(out) for name, out in names.items()])


def pack_graphs(node_parts: DataFrame, edge_parts: DataFrame, group: Sequence[str]) -> DataFrame:
    """One record per snapshot with node and edge arrays in index order, joined from their parts.

    A record holds a whole snapshot.  Where snapshots may outgrow a record, load
    the parts instead.
    """

    def joined(parts: DataFrame) -> DataFrame:
        names = [name for name in parts.columns if name not in (*group, "part")]
        held = parts.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("part", *names))).alias("_parts"))
        return held.select(*group, *[F.flatten(F.col(f"_parts.{name}")).alias(name) for name in names])

    packed = joined(node_parts).join(joined(edge_parts), list(group))
    return packed.withColumn("edge_index", F.array("src", "dst")).drop("src", "dst")


# ---------------------------------------------------------------- subnets


def subnet_vocabulary(train: DataFrame, order: Sequence[str] = ("ts", "file_id", "line_no")) -> DataFrame:
    """Ids 1.. for the subnets of train endpoints by first appearance, all sources before destinations.

    Each key's first appearance is a min over (side, order...) in one
    aggregate; ids come from a distributed rank of those first appearances.
    """
    first = F.struct(*[F.col(c) for c in ("_side", *order)])
    src = train.select(F.lit(0).alias("_side"), *order, subnet_key(F.col("src_ip")).alias("k"))
    dst = train.select(F.lit(1).alias("_side"), *order, subnet_key(F.col("dst_ip")).alias("k"))
    firsts = src.unionByName(dst).groupBy("k").agg(F.min(first).alias("_appear"))
    ranked = rank_sorted(firsts.withColumn("_g", F.lit(0)), ["_g"], ["_appear"], out="subnet_id")
    return ranked.select(
        F.col("k.o1").alias("o1"), F.col("k.o2").alias("o2"), F.col("k.o3").alias("o3"),
        F.col("subnet_id").cast("long"),
    )


def attach_subnet_id(df: DataFrame, vocab: DataFrame, ip: str = "ip") -> DataFrame:
    """``subnet_id`` of each row's address: its vocabulary id, or 0 when unseen."""
    keyed = df.withColumn("_k", subnet_key(F.col(ip)))
    keyed = keyed.withColumns({"o1": F.col("_k.o1"), "o2": F.col("_k.o2"), "o3": F.col("_k.o3")}).drop("_k")
    joined = keyed.join(vocab, ["o1", "o2", "o3"], "left")
    return joined.withColumn("subnet_id", F.coalesce(F.col("subnet_id"), F.lit(0)).cast("long")).drop(
        "o1", "o2", "o3"
    )


def endpoints_with_ids(df: DataFrame) -> DataFrame:
    """Add ``node_id`` to a table with an ``ip`` column."""
    return df.withColumn("node_id", node_id(F.col("ip")))
