"""Jobs that follow hosts through time: feature sequences, latest interactions and the reach of attacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.operators import graphs as gr
from flowgraph.operators import snapshots as snap
from flowgraph.operators.histories import host_sequences, recent_interactions
from flowgraph.operators.ingest import CicIngest, IscxIngest
from flowgraph.operators.spread import earliest_reach
from flowgraph.plans import cic as cic_plan
from flowgraph.plans.common import write_and_read
from flowgraph.sources.catalog import FileCatalog
from flowgraph.sources.folders import staged
from flowgraph.sources.tables import cic_flows, iscx_flows


def host_sequence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each NB15 host's node vectors over its last eight snapshots, with its attack flows (written by split)."""
    build = cic_plan.build(spark, data_dir, "nb15")
    place = gr.sequence_index(build.nodes.select(*build.group).distinct())
    nodes = build.nodes.select(*build.group, "node_id", "ip", "x").join(place, list(build.group))
    majority = snap.majority_class(build.histogram, build.codes).select("label_id")
    attacks = build.flat.select(*build.group, "src_ip", "dst_ip", "label_id").join(majority, "label_id", "left_anti")
    hosts = F.explode(F.array_distinct(F.array("src_ip", "dst_ip"))).alias("ip")
    attacks = attacks.select(*build.group, hosts).groupBy(*build.group, "ip").agg(F.count("*").alias("attack_flows"))
    found = host_sequences(nodes).join(attacks, [*build.group, "ip"], "left").select(
        *build.group, "node_id", "seq_idx", "history", "active", F.coalesce("attack_flows", F.lit(0)).alias("attack_flows")
    )
    written = write_and_read(spark, found, build.path("host_sequences"), ["split"])
    build.versions.publish(build.out, "host_sequences")
    return written.select(found.columns)


def recent_interaction_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both endpoints of every CIC flow with the ten latest flows they took part in before."""
    kept = CicIngest(cic_flows(spark, data_dir), FileCatalog.for_dir(spark, data_dir)).accepted
    flows = staged(kept.select("dataset", "file_id", "line_no", "ts", "src_ip", "dst_ip"), "endpoints")
    return recent_interactions(flows).select(
        "dataset", "file_id", "line_no", "role", "ip", "earlier_flows", "peer_ids", "peer_files", "peer_lines", "seconds_ago"
    )


def compromise_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each NB15, IDS2017 and ISCX host could first have been reached from an attack."""
    catalog = FileCatalog.for_dir(spark, data_dir)
    ingest = CicIngest(cic_flows(spark, data_dir), catalog, ["nb15", "ids2017"])
    ingest.write_verdicts()
    cic = ingest.kept
    majority = snap.majority_class(snap.class_histogram(cic, ingest.codes), ingest.codes)
    majority = majority.select("dataset", F.col("label_id").alias("_majority"))
    ends = ["dataset", "ts", "src_ip", "dst_ip", "attack"]
    cic = cic.join(F.broadcast(majority), "dataset").withColumn("attack", F.col("label_id") != F.col("_majority"))
    iscx = IscxIngest(iscx_flows(spark, data_dir), catalog).kept.select(
        F.lit("iscx").alias("dataset"), F.col("start_ts").alias("ts"), F.col("source").alias("src_ip"),
        F.col("destination").alias("dst_ip"), (F.col("label_bin") == 1).alias("attack"),
    )
    return earliest_reach(cic.select(*ends).unionByName(iscx))
