"""How far something spreads from host to host along flows, forward in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgraph.sources.folders import staged

HOST = ["dataset", "ip"]


def earliest_reach(flows: DataFrame) -> DataFrame:
    """When each host is first reached from an attack: ``dataset``, ``ip``, ``compromised_ts`` and ``direct``.

    ``flows`` has ``dataset``, ``ts``, ``src_ip``, ``dst_ip`` and ``attack``.
    An attack reaches its destination at its ``ts``.  So does every flow whose
    source was reached strictly before.  ``direct`` tells whether an attack on
    the host has that very time.  Hosts that are never reached have no row.

    Each pass follows flows by one step, from the hosts whose time the pass
    before has set or lowered.  There are as many passes as steps in the
    longest chain.  Every pass writes its small table of hosts, so no plan
    grows and a lost executor costs one pass only.
    """
    flows = flows.groupBy("dataset", "src_ip", "dst_ip", "ts").agg(F.max("attack").alias("attack"))
    flows = staged(flows, "distinct-flows")
    attacked = flows.where("attack").groupBy("dataset", F.col("dst_ip").alias("ip")).agg(F.min("ts").alias("attacked_ts"))
    attacked = staged(attacked, "attacked")
    # Flows before a dataset's first attack, and those from a host to itself, reach nobody.
    start = attacked.groupBy("dataset").agg(F.min("attacked_ts").alias("_start"))
    links = flows.where("src_ip != dst_ip").join(F.broadcast(start), "dataset").where("ts > _start")
    links = staged(links.select("dataset", F.col("src_ip").alias("ip"), "dst_ip", "ts"), "links")

    reached = attacked.select(*HOST, F.col("attacked_ts").alias("reached_ts"), F.lit(True).alias("changed"))
    while not reached.where("changed").isEmpty():
        sources = reached.where("changed").select(*HOST, "reached_ts")
        offers = links.join(sources, HOST).where("ts > reached_ts")
        offers = offers.groupBy("dataset", F.col("dst_ip").alias("ip")).agg(F.min("ts").alias("offered_ts"))
        sooner = F.coalesce(F.col("offered_ts") < F.col("reached_ts"), F.col("offered_ts").isNotNull())
        merged = reached.drop("changed").join(offers, HOST, "full")
        reached = staged(merged.select(*HOST, F.least("reached_ts", "offered_ts").alias("reached_ts"), sooner.alias("changed")), "reached")
    return reached.join(attacked, HOST, "left").select(
        *HOST,
        F.col("reached_ts").alias("compromised_ts"),
        F.coalesce(F.col("attacked_ts") == F.col("reached_ts"), F.lit(False)).alias("direct"),
    )
