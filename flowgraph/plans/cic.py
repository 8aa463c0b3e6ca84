"""The CIC-layout jobs (NB15, IDS2017, Darknet) as one configurable pipeline.

A profile fixes the dataset, the splitter, the fill policy and the node
features.  Stages are computed on demand and every stage that later stages
reuse is written under the job's output folder and read back, so a stage is
computed once and later plans start from files instead of a long lineage.
Each run writes a new version of the outputs and publishes it at its end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.functions import lenient_number, privileged, sanitize_vector
from flowgraph.operators import features as feat
from flowgraph.operators import graphs as gr
from flowgraph.operators import snapshots as snap
from flowgraph.operators import splits as sp
from flowgraph.operators.ingest import CIC_CLEAN_COLUMNS, CicIngest
from flowgraph.plans.common import feature_names_table, join_path, write_and_read, write_table
from flowgraph.session import job_dir
from flowgraph.sources.catalog import FileCatalog
from flowgraph.sources.folders import staged
from flowgraph.sources.tables import cic_flows
from flowgraph.sources.versions import VersionedFolder

PACKET_FEATURE = "tot_fwd_pkts"


@dataclass(frozen=True)
class CicProfile:
    name: str
    dataset: str
    splitter: str  # chronological | stratified | coverage
    fill: str  # null | nonfinite | clamp
    fail_on_infinity: bool = False
    hub_feature: bool = False
    seed: int = 42


NB15 = CicProfile("nb15", "nb15", "chronological", "null", fail_on_infinity=True)
IDS2017 = CicProfile("ids2017", "ids2017", "stratified", "nonfinite")
DARKNET = CicProfile("darknet", "darknet", "coverage", "clamp", hub_feature=True)
PROFILES = {p.name: p for p in (NB15, IDS2017, DARKNET)}


class CicBuild:
    """Stages of one CIC profile over the delivered tables in ``data_dir``."""

    group = ("split", "snapshot_ts")

    def __init__(self, spark: SparkSession, data_dir: str, profile: CicProfile, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.profile = profile
        self.versions = VersionedFolder(spark, out_dir or job_dir(spark, data_dir, profile.name))
        self.out = self.versions.new()

    def path(self, *parts: str) -> str:
        return join_path(self.out, *parts)

    # ------------------------------------------------------------ ingest
    @cached_property
    def catalog(self) -> FileCatalog:
        return FileCatalog.for_dir(self.spark, self.data_dir)

    @cached_property
    def ingest(self) -> CicIngest:
        return CicIngest(cic_flows(self.spark, self.data_dir), self.catalog, [self.profile.dataset])

    @property
    def codes(self) -> DataFrame:
        return self.ingest.codes

    @property
    def feature_names(self) -> list[str]:
        return self.ingest.features

    @cached_property
    def kept(self) -> DataFrame:
        """The clean, typed lines, written once: every later stage starts from them."""
        columns = [*CIC_CLEAN_COLUMNS, "src_port", *self.feature_names]
        return staged(self.ingest.kept.select(*columns), f"{self.profile.name}-clean")

    # ------------------------------------------------------------ snapshots and split
    @cached_property
    def sequence(self) -> DataFrame:
        return staged(snap.snapshot_sequence(self.kept.select("dataset", "snapshot_ts")), "sequence")

    @cached_property
    def histogram(self) -> DataFrame:
        return staged(snap.class_histogram(self.kept, self.codes), "histogram")

    @cached_property
    def dominant(self) -> DataFrame:
        majority = snap.majority_class(self.histogram, self.codes)
        return snap.dominant_label(self.histogram, majority)

    @cached_property
    def blocks(self) -> DataFrame:
        return sp.time_blocks(self.sequence)

    @property
    def block_coverage(self) -> DataFrame:
        return sp.block_coverage(self.blocks, self.histogram, self.codes.count())

    @cached_property
    def target_block(self) -> DataFrame:
        return staged(sp.choose_target_block(self.block_coverage), "target-block")

    @cached_property
    def target_snapshots(self) -> DataFrame:
        """Snapshots of the chosen block, with ``block_id``."""
        return self.blocks.join(self.target_block.select("block_id"), "block_id")

    @cached_property
    def coverage(self) -> DataFrame:
        hist = self.histogram.join(self.target_snapshots.select("snapshot_ts"), "snapshot_ts")
        caps = sp.split_capacities(self.target_snapshots)
        return staged(sp.coverage_split(hist, self.target_snapshots, caps), "coverage")

    @cached_property
    def snapshot_splits(self) -> DataFrame:
        """One row per kept snapshot: ``snapshot_ts`` and ``split``."""
        kind = self.profile.splitter
        if kind == "chronological":
            table = sp.chronological_split(self.sequence)
        elif kind == "stratified":
            strata = self.dominant.select("snapshot_ts", F.col("label_id").alias("stratum_label_id"))
            table = sp.stratified_split(strata, "stratum_label_id", seed=self.profile.seed)
        elif kind == "coverage":
            table = self.coverage
        else:
            raise ValueError(f"unknown splitter {kind}")
        return staged(table.select("snapshot_ts", "split"), "splits")

    # ------------------------------------------------------------ features
    @cached_property
    def split_flows(self) -> DataFrame:
        """Kept flows with split, privileged flag and the filled raw feature array."""
        policy = {"null": "null", "nonfinite": "nonfinite", "clamp": "none"}[self.profile.fill]
        # With its bounds as values, the chosen time reaches the scan, which skips what lies outside.
        first, last = self.snapshot_splits.agg(F.min("snapshot_ts"), F.max("snapshot_ts")).first()
        flows = self.kept.where(F.col("snapshot_ts").between(F.lit(first), F.lit(last)))
        flows = flows.join(self.snapshot_splits, "snapshot_ts")
        return flows.select(
            "split",
            "file_id",
            "line_no",
            "ts",
            "snapshot_ts",
            "src_ip",
            "dst_ip",
            "label_id",
            privileged(lenient_number(F.col("src_port"))).alias("privileged"),
            feat.feature_array(self.feature_names, policy).alias("features"),
        )

    @cached_property
    def clamp(self) -> feat.ClampBounds | None:
        if self.profile.fill != "clamp":
            return None
        return feat.ClampBounds.fit(self.split_flows.filter(F.col("split") == sp.TRAIN), self.feature_names)

    @cached_property
    def filled(self) -> DataFrame:
        """Split flows after the profile's fill (and clamp), before log and scaling."""
        df = self.split_flows
        if self.clamp is not None:
            df = self.clamp.apply(df, F.col("split") == sp.TRAIN)
        return df

    @cached_property
    def scaler(self) -> feat.FeatureScaler:
        if self.profile.fail_on_infinity:
            feat.check_finite(self.filled, self.feature_names)
        train = self.filled.filter(F.col("split") == sp.TRAIN)
        if train.isEmpty():
            raise ValueError(f"{self.profile.name}: the train split is empty")
        return feat.FeatureScaler.fit(train, self.feature_names)

    @cached_property
    def flat(self) -> DataFrame:
        """The written flat feature table (scaled features, one row per kept flow)."""
        scaled = self.scaler.apply(self.filled).withColumn("row_id", F.monotonically_increasing_id())
        table = write_and_read(self.spark, scaled, self.path("flat_features"), ["split"])
        write_table(feature_names_table(self.spark, self.feature_names), self.path("feature_names"))
        return table

    # ------------------------------------------------------------ state
    @cached_property
    def subnets(self) -> DataFrame:
        train = self.flat.filter(F.col("split") == sp.TRAIN)
        return write_and_read(self.spark, gr.subnet_vocabulary(train), self.path("state", "subnets"))

    def write_state(self) -> None:
        """Write all fitted tables, then let later jobs find them."""
        write_table(self.codes, self.path("state", "labels"))
        write_table(self.scaler.table(self.spark), self.path("state", "feature_stats"))
        if self.clamp is not None:
            write_table(self.clamp.table(self.spark), self.path("state", "clamp_bounds"))
        _ = self.subnets
        self.versions.publish(self.out, "state")

    # ------------------------------------------------------------ graphs
    @cached_property
    def nodes(self) -> DataFrame:
        pkt_pos = self.feature_names.index(PACKET_FEATURE) if PACKET_FEATURE in self.feature_names else None
        pkts = F.col("features")[pkt_pos] if pkt_pos is not None else F.lit(0.0)
        nodes = gr.node_table(self.flat, self.group, priv=F.col("privileged"), pkts=pkts)
        nodes = gr.endpoints_with_ids(nodes)
        nodes = gr.index_nodes(nodes, self.group, "node_id")
        nodes = gr.attach_subnet_id(nodes, self.subnets)
        if self.profile.hub_feature:
            nodes = nodes.withColumn("is_hub", gr.hub_flag())
        nodes = nodes.withColumn("x", gr.node_vector(self.profile.hub_feature))
        return write_and_read(self.spark, nodes, self.path("graph_nodes"), ["split"])

    @cached_property
    def edges(self) -> DataFrame:
        attributes = ["label_id", sanitize_vector(F.col("features")).alias("edge_attr")]
        flows = self.flat.withColumns({"_file": F.col("file_id"), "_line": F.col("line_no")})
        e = gr.edge_table(flows, self.nodes, self.group, ("ts", "_file", "_line"), ["file_id", "line_no", *attributes])
        return write_and_read(self.spark, e, self.path("graph_edges"), ["split"])

    @cached_property
    def graph_parts(self) -> tuple[DataFrame, DataFrame]:
        """Node arrays and edge arrays of every snapshot, in parts of bounded size."""
        nodes, edges = gr.node_parts(self.nodes, self.group), gr.edge_parts(self.edges, self.group)
        return (
            write_and_read(self.spark, nodes, self.path("graph_node_parts"), ["split"]),
            write_and_read(self.spark, edges, self.path("graph_edge_parts"), ["split"]),
        )

    @cached_property
    def graphs(self) -> DataFrame:
        """One record per snapshot; made on request only, as a record grows with its snapshot."""
        packed = gr.sequence_index(gr.pack_graphs(*self.graph_parts, self.group))
        return write_and_read(self.spark, packed, self.path("graphs"), ["split"])

    @cached_property
    def graph_index(self) -> DataFrame:
        """Per split and snapshot: seq_idx, node, edge and self-loop counts."""
        e = self.edges.groupBy(*self.group).agg(
            F.count("*").alias("n_edges"),
            F.count_if(F.col("src_ip") == F.col("dst_ip")).alias("n_self_loops"),
        )
        n = self.nodes.groupBy(*self.group).agg(F.count("*").alias("n_nodes"))
        g = gr.sequence_index(e.join(n, list(self.group)))
        return g.select("split", "snapshot_ts", "seq_idx", "n_nodes", "n_edges", "n_self_loops")

    def run(self) -> DataFrame:
        """The whole job: flat features, state, node and edge tables and graph parts; returns the summary."""
        _ = self.flat
        self.write_state()
        _ = self.graph_parts
        write_table(self.graph_index, self.path("graph_index"))
        self.versions.publish(self.out, "dataset")
        return self.summary()

    def summary(self) -> DataFrame:
        """Per split and class with edges: label, edge count and the split's graph count."""
        per = self.flat.groupBy("split", "label_id").agg(F.count("*").alias("edges"))
        graphs = self.flat.groupBy("split").agg(F.countDistinct("snapshot_ts").alias("graphs"))
        labels = self.codes.select("label_id", "label")
        return (
            per.join(graphs, "split")
            .join(labels, "label_id")
            .select("split", F.col("label_id").cast("int"), "label", "edges", "graphs")
        )


def build(spark: SparkSession, data_dir: str, profile: str | CicProfile, out_dir: str | None = None) -> CicBuild:
    p = PROFILES[profile] if isinstance(profile, str) else profile
    return CicBuild(spark, data_dir, p, out_dir)
