"""Job entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the delivered tables (``capture_files``, ``cic_flows``,
``iscx_flows``) as Parquet.  Jobs that write outputs put them below
:func:`flowgraph.session.output_root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.functions import (
    clean_endpoint,
    floor_time,
    lenient_number,
    node_id,
    parse_day_first,
    privileged,
    sanitize_vector,
    seconds_between,
    subnet_key,
)
from flowgraph.functions.numeric import zero_if_null
from flowgraph.operators import features as feat
from flowgraph.operators import graphs as gr
from flowgraph.operators import snapshots as snap
from flowgraph.operators import splits as sp
from flowgraph.operators.ingest import CicIngest, IscxIngest, cic_feature_columns, label_report
from flowgraph.plans import cic as cic_plan
from flowgraph.plans import iscx as iscx_plan
from flowgraph.plans.common import write_table
from flowgraph.session import job_dir
from flowgraph.sources import manifest as mf
from flowgraph.sources.catalog import FileCatalog
from flowgraph.sources.folders import staged
from flowgraph.sources.tables import CIC_DATASETS, capture_files, cic_flows, iscx_flows
from flowgraph.sources.versions import VersionedFolder


def _cic(spark: SparkSession, data_dir: str, datasets=CIC_DATASETS) -> CicIngest:
    catalog = FileCatalog.for_dir(spark, data_dir)
    return CicIngest(cic_flows(spark, data_dir), catalog, datasets)


def _iscx(spark: SparkSession, data_dir: str) -> IscxIngest:
    catalog = FileCatalog.for_dir(spark, data_dir)
    return IscxIngest(iscx_flows(spark, data_dir), catalog)


# ---------------------------------------------------------------- manifest


def header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised header names per file and position, and whether jobs keep each column."""
    return mf.header_names(capture_files(spark, data_dir))


def file_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which delivered files can be read, and the first reason a file cannot."""
    return mf.file_admission(capture_files(spark, data_dir))


def packet_column_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header that supplies each CIC file's forward-packet count."""
    return mf.packet_columns(capture_files(spark, data_dir))


def iscx_file_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISCX day files in capture-day order with their 4/1/1 split."""
    return mf.iscx_file_order(capture_files(spark, data_dir))


# ---------------------------------------------------------------- ingest


def cic_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean CIC flows of all three datasets; writes the clean table by dataset and the rejects."""
    ing = _cic(spark, data_dir)
    ing.write_verdicts()
    versions = VersionedFolder(spark, job_dir(spark, data_dir, "cic_ingest"))
    version = versions.new()
    write_table(ing.clean(), f"{version}/clean", ["dataset"])
    write_table(ing.rejected.select("dataset", "file_id", "line_no", "reason"), f"{version}/rejected", ["dataset"])
    versions.publish(version, "flows")
    return spark.read.parquet(f"{version}/clean").select(
        "dataset", "file_id", "line_no", "ts", "snapshot_ts", "src_ip", "dst_ip", "label", "label_id"
    )


def iscx_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ISCX flows; writes the clean table and the rejects."""
    ing = _iscx(spark, data_dir)
    versions = VersionedFolder(spark, job_dir(spark, data_dir, "iscx_ingest"))
    version = versions.new()
    write_table(ing.clean(), f"{version}/clean")
    write_table(ing.rejected.select("file_id", "line_no", "reason"), f"{version}/rejected")
    versions.publish(version, "flows")
    return spark.read.parquet(f"{version}/clean")


def flow_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per file and first reason."""
    cic = _cic(spark, data_dir).annotated.select("file_id", "reason")
    iscx = _iscx(spark, data_dir).annotated.select("file_id", "reason")
    return (
        cic.unionByName(iscx)
        .filter(F.col("reason").isNotNull())
        .groupBy("file_id", "reason")
        .agg(F.count("*").alias("lines"))
    )


def label_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CIC dataset and raw label: cleaned class text, whether kept, line count."""
    return label_report(_cic(spark, data_dir).annotated)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class ids per CIC dataset with the number of kept lines of each class."""
    ing = _cic(spark, data_dir)
    flows = ing.kept.groupBy("dataset", "label_id").agg(F.count("*").alias("flows"))
    return (
        ing.codes.join(flows, ["dataset", "label_id"], "left")
        .select("dataset", "label", F.col("label_id").cast("int"), F.coalesce("flows", F.lit(0)).alias("flows"))
    )


def parse_flow_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CIC line's parsed day-first start time and whether it parsed."""
    ts = parse_day_first(F.col("ts_text"))
    return cic_flows(spark, data_dir).select("file_id", "line_no", ts.alias("ts"), ts.isNotNull().alias("ok"))


def snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling window starts at 20 s, 1 min, 1 h and 1 day for every parsed flow."""
    t = parse_flow_times(spark, data_dir).filter("ok")
    return t.select(
        "file_id",
        "line_no",
        "ts",
        floor_time(F.col("ts"), 20).alias("snap_20s"),
        floor_time(F.col("ts"), 60).alias("snap_60s"),
        floor_time(F.col("ts"), 3600).alias("snap_1h"),
        floor_time(F.col("ts"), 86400).alias("snap_1d"),
    )


def privileged_source_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient numeric source port and the privileged-port flag of every CIC line."""
    num = lenient_number(F.col("src_port"))
    return cic_flows(spark, data_dir).select(
        "file_id", "line_no", num.alias("src_port_num"), privileged(num).alias("privileged")
    )


def _endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    cic = cic_flows(spark, data_dir)
    iscx = iscx_flows(spark, data_dir)
    ips = (
        cic.select(F.inline(F.array(F.struct(F.col("src_ip").alias("ip")), F.struct(F.col("dst_ip").alias("ip")))))
        .unionByName(
            iscx.select(
                F.inline(F.array(F.struct(F.col("source").alias("ip")), F.struct(F.col("destination").alias("ip"))))
            )
        )
    )
    return ips.select(clean_endpoint(F.col("ip")).alias("ip")).distinct()


def ip_node_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct endpoint text with its 60-bit hashed node id."""
    return _endpoints(spark, data_dir).select("ip", node_id(F.col("ip")).alias("node_id"))


def subnet_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct endpoint text with its three-part subnet key."""
    return _endpoints(spark, data_dir).select("ip", subnet_key(F.col("ip")).alias("k")).select(
        "ip", "k.o1", "k.o2", "k.o3"
    )


def payload_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lengths of both ISCX Base64 payload columns."""
    return iscx_flows(spark, data_dir).select(
        "file_id",
        "line_no",
        feat.payload_length(F.col("source_payload_b64")).alias("source_payload_length"),
        feat.payload_length(F.col("destination_payload_b64")).alias("destination_payload_length"),
    )


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CIC flat feature columns in order."""
    names = cic_feature_columns(cic_flows(spark, data_dir).schema)
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


# ---------------------------------------------------------------- snapshots


def _all_kept_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    cic = _cic(spark, data_dir).accepted.select("dataset", "snapshot_ts")
    iscx = _iscx(spark, data_dir).kept.select(F.lit("iscx").alias("dataset"), "snapshot_ts")
    return cic.unionByName(iscx)


def snapshot_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset's non-empty snapshots in time order with position and flow count."""
    return snap.snapshot_sequence(_all_kept_snapshots(spark, data_dir))


def snapshot_host_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, how many hosts carry over from the one before and how many are new."""
    cic = _cic(spark, data_dir).accepted.select("dataset", "snapshot_ts", "src_ip", "dst_ip")
    iscx = _iscx(spark, data_dir).kept.select(
        F.lit("iscx").alias("dataset"), "snapshot_ts", F.col("source").alias("src_ip"), F.col("destination").alias("dst_ip")
    )
    lines = staged(cic.unionByName(iscx), "endpoints")
    return snap.host_turnover(lines, snap.snapshot_sequence(lines))


def split_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CIC dataset and feature, how far test values have drifted from train values."""
    ing = _cic(spark, data_dir)
    lines = staged(ing.accepted.select("dataset", "snapshot_ts", *ing.features), "features")
    splits = staged(sp.chronological_split(snap.snapshot_sequence(lines)).select("dataset", "snapshot_ts", "split"), "splits")
    named = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in ing.features])
    values = lines.join(splits, ["dataset", "snapshot_ts"]).select("dataset", "split", F.inline(named))
    present = values.where("value IS NOT NULL AND NOT isnan(value) AND split IN ('train', 'test')")
    every = splits.select("dataset").distinct().select("dataset", F.explode(F.array(*map(F.lit, ing.features))).alias("feature"))
    return every.join(feat.feature_drift(present), ["dataset", "feature"], "left").select(
        "dataset",
        "feature",
        F.coalesce("train_values", F.lit(0)).alias("train_values"),
        F.coalesce("test_values", F.lit(0)).alias("test_values"),
        "drift",
    )


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per CIC snapshot and class, zero-filled over all classes."""
    ing = _cic(spark, data_dir)
    return snap.class_histogram(ing.kept, ing.codes)


def majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CIC dataset's most frequent class."""
    ing = _cic(spark, data_dir)
    return snap.majority_class(snap.class_histogram(ing.kept, ing.codes), ing.codes)


def dominant_snapshot_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CIC snapshot's most frequent attack class, or the majority class without attacks."""
    ing = _cic(spark, data_dir)
    hist = staged(snap.class_histogram(ing.kept, ing.codes), "histogram")
    return snap.dominant_label(hist, snap.majority_class(hist, ing.codes))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/10/10 chronological snapshot split of each CIC dataset."""
    seq = snap.snapshot_sequence(_cic(spark, data_dir).accepted.select("dataset", "snapshot_ts"))
    return sp.chronological_split(seq).select("dataset", "snapshot_ts", "seq", "split")


def stratified_snapshot_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified split of the IDS2017 snapshots by dominant label."""
    b = cic_plan.build(spark, data_dir, "ids2017")
    strata = b.dominant.select("snapshot_ts", F.col("label_id").alias("stratum_label_id"))
    return sp.stratified_split(strata, "stratum_label_id", seed=b.profile.seed).select(
        "snapshot_ts", "stratum_label_id", "split"
    )


def _darknet(spark: SparkSession, data_dir: str) -> cic_plan.CicBuild:
    return cic_plan.build(spark, data_dir, "darknet")


def time_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Darknet snapshots cut into blocks of 30 (at most ten blocks)."""
    return _darknet(spark, data_dir).blocks.select("snapshot_ts", "seq", "block_id")


def adaptive_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Darknet blocks that stay open until every observed class is in them."""
    b = _darknet(spark, data_dir)
    hist = b.histogram.select("snapshot_ts", "label_id", "n")
    return sp.adaptive_blocks(b.sequence, hist).select("snapshot_ts", "seq", "block_id")


def block_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots, flows and distinct classes per Darknet time block."""
    return _darknet(spark, data_dir).block_coverage


def target_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Darknet block the job keeps."""
    return _darknet(spark, data_dir).target_block


def split_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/val/test snapshot quotas of every Darknet block."""
    return sp.split_capacities(_darknet(spark, data_dir).blocks)


def rarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rarity score and rank of each snapshot of the chosen Darknet block."""
    b = _darknet(spark, data_dir)
    hist = b.histogram.join(b.target_snapshots.select("snapshot_ts"), "snapshot_ts")
    return sp.rarity_scores(hist.select("snapshot_ts", "label_id", "n"))


def coverage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split of the chosen Darknet block in which rare classes reach val and test."""
    return _darknet(spark, data_dir).coverage


def running_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-class flow counts along the Darknet snapshots."""
    b = _darknet(spark, data_dir)
    return snap.running_class_counts(b.histogram).select("snapshot_ts", "label_id", "n", "running_n")


# ---------------------------------------------------------------- features


def null_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB15 features with null and NaN as 0, infinities kept."""
    ing = _cic(spark, data_dir, ["nb15"])
    return ing.accepted.select("file_id", "line_no", feat.feature_array(ing.features, "null").alias("features"))


def nonfinite_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDS2017 features with null, NaN and infinities as 0."""
    ing = _cic(spark, data_dir, ["ids2017"])
    return ing.accepted.select("file_id", "line_no", feat.feature_array(ing.features, "nonfinite").alias("features"))


def edge_attr_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDS2017 raw features as finite float32 edge attribute vectors."""
    ing = _cic(spark, data_dir, ["ids2017"])
    raw = feat.feature_array(ing.features, "none")
    return ing.accepted.select("file_id", "line_no", sanitize_vector(raw).alias("edge_attr"))


def infinity_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Darknet features with infinities clamped to train extremes (chronological 80/10/10)."""
    ing = _cic(spark, data_dir, ["darknet"])
    seq = snap.snapshot_sequence(ing.accepted.select("dataset", "snapshot_ts"))
    splits = sp.chronological_split(seq).select("snapshot_ts", "split")
    flows = ing.accepted.join(staged(splits, "splits"), "snapshot_ts").select(
        "split", "file_id", "line_no", feat.feature_array(ing.features, "none").alias("features")
    )
    bounds = feat.ClampBounds.fit(flows.filter(F.col("split") == sp.TRAIN), ing.features)
    versions = VersionedFolder(spark, job_dir(spark, data_dir, "darknet_chronological"))
    version = versions.new()
    write_table(bounds.table(spark), f"{version}/state/clamp_bounds")
    versions.publish(version, "state")
    return bounds.apply(flows, F.col("split") == sp.TRAIN)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature log decision, mean and scale fitted on clamped Darknet train rows."""
    clamped = infinity_clamp(spark, data_dir)
    names = cic_feature_columns(cic_flows(spark, data_dir).schema)
    scaler = feat.FeatureScaler.fit(clamped.filter(F.col("split") == sp.TRAIN), names)
    return scaler.table(spark).select("position", "feature", "use_log", "mean", "scale")


def conditional_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB15 filled features with ln(1+|x|) where the train maximum exceeds 100."""
    b = cic_plan.build(spark, data_dir, "nb15")
    scaler = feat.FeatureScaler.fit(b.filled.filter(F.col("split") == sp.TRAIN), b.feature_names)
    return scaler.log_only(b.filled).select("split", "file_id", "line_no", "features")


# ---------------------------------------------------------------- NB15 job and its outputs


def _nb15(spark: SparkSession, data_dir: str) -> cic_plan.CicBuild:
    return cic_plan.build(spark, data_dir, "nb15")


def nb15_chronological_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The NB15 job end to end; returns edges and graphs per split and class."""
    return _nb15(spark, data_dir).run()


def ids2017_stratified_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IDS2017 job end to end; returns snapshots per split and stratum."""
    b = cic_plan.build(spark, data_dir, "ids2017")
    b.run()
    strata = b.dominant.select("snapshot_ts", F.col("label_id").alias("stratum_label_id"))
    return (
        b.snapshot_splits.join(strata, "snapshot_ts")
        .groupBy("split", "stratum_label_id")
        .agg(F.count("*").alias("snapshots"))
    )


def darknet_coverage_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Darknet job end to end; returns edges and graphs per split and class."""
    return _darknet(spark, data_dir).run()


def flat_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB15 flat feature rows per split (written)."""
    return _nb15(spark, data_dir).flat.select("split", "file_id", "line_no", "snapshot_ts", "label_id", "features")


def fitted_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB15 feature statistics fitted on train (written with the other state tables)."""
    b = _nb15(spark, data_dir)
    _ = b.flat
    b.write_state()
    return spark.read.parquet(b.path("state", "feature_stats"))


def apply_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB15 test rows transformed with the saved state only; raises ``MissingState`` before it was exported."""
    from flowgraph.plans.state import saved_state_dir, transform_with_saved_state

    return transform_with_saved_state(spark, data_dir, saved_state_dir(_nb15(spark, data_dir).versions))


def subnet_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB15 train subnets numbered by first appearance."""
    return _nb15(spark, data_dir).subnets


def node_subnet_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each NB15 endpoint per split with its train subnet id (0 when unseen)."""
    b = _nb15(spark, data_dir)
    ends = b.flat.select(
        "split", F.inline(F.array(F.struct(F.col("src_ip").alias("ip")), F.struct(F.col("dst_ip").alias("ip"))))
    ).distinct()
    return gr.attach_subnet_id(ends, b.subnets).select("split", "ip", "subnet_id")


def unseen_subnet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per NB15 split, endpoints whose subnet never appeared in train."""
    look = node_subnet_lookup(spark, data_dir)
    return look.groupBy("split").agg(
        F.count("*").alias("endpoints"), F.count_if(F.col("subnet_id") == 0).alias("unseen")
    ).withColumn("unseen_share", F.col("unseen") / F.col("endpoints"))


def snapshot_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB15 per-snapshot node table."""
    return _nb15(spark, data_dir).nodes.select(
        "split", "snapshot_ts", "node_id", "node_idx", "ip", "in_degree", "out_degree",
        "priv_ratio", "pkt_sum", "subnet_id", "x",
    )


def snapshot_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB15 per-snapshot edge table."""
    return _nb15(spark, data_dir).edges.select(
        "split", "snapshot_ts", "edge_idx", "file_id", "line_no", "src_id", "dst_id", "src_idx", "dst_idx", "label_id"
    )


def packed_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB15 graphs packed one record per snapshot."""
    return _nb15(spark, data_dir).graphs.select(
        "split", "snapshot_ts", "seq_idx", "n_id", "x", "subnet_id", "edge_index", "edge_attr", "edge_labels"
    )


def graph_sequence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB15 graph sequence per split (nodes, edges and packed graphs written)."""
    b = _nb15(spark, data_dir)
    _ = b.graphs
    write_table(b.graph_index, b.path("graph_index"))
    b.versions.publish(b.out, "graphs")
    return b.graph_index


def graph_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB15 graph counts and sizes per split."""
    g = graph_sequence_export(spark, data_dir)
    return g.groupBy("split").agg(
        F.count("*").alias("graphs"),
        F.sum("n_nodes").alias("total_nodes"),
        F.sum("n_edges").alias("total_edges"),
        F.max("n_nodes").alias("max_nodes"),
        F.max("n_edges").alias("max_edges"),
    )


# ---------------------------------------------------------------- host activity


def daily_host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CIC dataset, day and host: degrees, privileged-port ratio, raw packets and hub flag."""
    kept = _cic(spark, data_dir).accepted
    flows = kept.select(
        "dataset",
        floor_time(F.col("ts"), 86400).alias("day"),
        "src_ip",
        "dst_ip",
        privileged(lenient_number(F.col("src_port"))).alias("privileged"),
        zero_if_null(F.col("tot_fwd_pkts")).alias("pkts"),
    )
    nodes = gr.node_table(flows, ["dataset", "day"], priv=F.col("privileged"), pkts=F.col("pkts"))
    return nodes.select(
        "dataset",
        "day",
        "ip",
        node_id(F.col("ip")).alias("node_id"),
        "in_degree",
        "out_degree",
        "priv_ratio",
        "pkt_sum",
        gr.hub_flag().alias("is_hub"),
    )


# ---------------------------------------------------------------- approximate reports


def approx_snapshot_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact flows and approximate distinct endpoints per CIC snapshot (HyperLogLog++)."""
    kept = _cic(spark, data_dir).accepted
    per = kept.groupBy("dataset", "snapshot_ts").agg(
        F.count("*").alias("flows"),
        F.hll_sketch_agg("src_ip", 14).alias("_s"),
        F.hll_sketch_agg("dst_ip", 14).alias("_d"),
    )
    return per.select(
        "dataset",
        "snapshot_ts",
        "flows",
        F.hll_sketch_estimate(F.hll_union("_s", "_d")).cast("double").alias("hosts_approx"),
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CIC dataset: line count, exact maximum and approximate quantiles of arrival delay."""
    catalog = FileCatalog.for_dir(spark, data_dir)
    flows = cic_flows(spark, data_dir).filter(F.col("file_id").isin(catalog.file_ids(CIC_DATASETS)))
    ts = parse_day_first(F.col("ts_text"))
    delays = flows.select(
        catalog.dataset_of(F.col("file_id")).alias("dataset"),
        seconds_between(ts, F.col("ingest_ts")).alias("delay"),
    ).filter(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10000)
    return delays.groupBy("dataset").agg(
        F.count("*").alias("lines"), F.max("delay").alias("max_delay"), q.alias("_q")
    ).select("dataset", "lines", "max_delay", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------- ISCX


def _iscx_build(spark: SparkSession, data_dir: str) -> iscx_plan.IscxBuild:
    return iscx_plan.IscxBuild(spark, data_dir)


def sparse_column_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISCX columns at most 30 % filled on the train files."""
    return _iscx_build(spark, data_dir).sparse


def tcp_flag_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISCX TCP-flag one-hot levels fitted on train with line counts."""
    return _iscx_build(spark, data_dir).one_hot_report()


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISCX category codes from the sorted train vocabulary (0 when unseen)."""
    return _iscx_build(spark, data_dir).ordinal_report()


def suffix_attack_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack edges from each position of the ISCX train-then-val sequence to its end."""
    return _iscx_build(spark, data_dir).suffix


def validation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and where to re-cut the ISCX train/val boundary."""
    return _iscx_build(spark, data_dir).repair


def row_resplit(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISCX rows with their split before and after the validation repair."""
    return _iscx_build(spark, data_dir).resplit.select(
        "file_id", "line_no", "snapshot_ts", "split_before", "split_after"
    )


def iscx_flat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISCX flat feature rows over the final splits (written)."""
    return _iscx_build(spark, data_dir).flat.select(
        "split", "file_id", "line_no", "snapshot_ts", "label_bin", "features"
    )


def iscx_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISCX per-snapshot node table over the final splits."""
    return _iscx_build(spark, data_dir).nodes.select(
        "split", "snapshot_ts", "ip", "node_idx", "node_id", "in_degree", "out_degree", "priv_ratio", "pkt_sum", "x"
    )


def iscx_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISCX per-snapshot edge table over the final splits: one directed edge per flow."""
    return _iscx_build(spark, data_dir).edges.select(
        "split", "snapshot_ts", "edge_idx", "file_id", "line_no", "src_id", "dst_id", "src_idx", "dst_idx",
        F.col("label_id").alias("label_bin"), "edge_attr",
    )


def iscx_file_split_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ISCX job end to end; returns graphs and normal/attack edges per final split."""
    return _iscx_build(spark, data_dir).run()


def split_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time range, size and shared snapshots of each split of the NB15 and ISCX profiles."""
    nb = _nb15(spark, data_dir)
    nb_rows = nb.kept.join(nb.snapshot_splits, "snapshot_ts").select(
        F.lit("nb15").alias("profile"), "split", "snapshot_ts"
    )
    ib = _iscx_build(spark, data_dir)
    is_rows = ib.resplit.select(F.lit("iscx").alias("profile"), F.col("split_after").alias("split"), "snapshot_ts")
    rows = nb_rows.unionByName(is_rows)
    per_snap = rows.groupBy("profile", "split", "snapshot_ts").agg(F.count("*").alias("flows"))
    splits_per = per_snap.groupBy("profile", "snapshot_ts").agg(F.count("*").alias("_k"))
    per_snap = per_snap.join(splits_per, ["profile", "snapshot_ts"])
    return per_snap.groupBy("profile", "split").agg(
        F.min("snapshot_ts").alias("first_snapshot"),
        F.max("snapshot_ts").alias("last_snapshot"),
        F.count("*").alias("snapshots"),
        F.sum("flows").alias("flows"),
        F.count_if(F.col("_k") > 1).alias("shared"),
    )
