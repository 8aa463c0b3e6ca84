"""What hosts did before: feature sequences over snapshots and each flow's latest interactions.

A busy host may take part in a third of all flows.  Its timeline is therefore
cut into blocks that different tasks work on, and every block starts with the
few last entries of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowgraph.functions import floor_time, node_id, seconds_between
from flowgraph.operators.ranking import top_rows
from flowgraph.sources.folders import staged

#: Snapshots of one host that are put into sequences together.
SNAPSHOT_BLOCK = 1_000
#: Seconds of one host's timeline that are searched together for latest flows.
BLOCK_SECONDS = 3_600


def host_sequences(nodes: DataFrame, steps: int = 8, width: int = 4) -> DataFrame:
    """``nodes`` with ``history``, their vectors at the last ``steps`` positions, and ``active``.

    ``nodes`` has one row per ``split``, ``node_id`` and ``seq_idx`` (the
    snapshot's position in its split) with the vector ``x`` of ``width``
    numbers.  ``history`` starts with the oldest position and ends with the
    row's own vector.  Positions at which the host is absent, or before the
    split's start, hold zeros.  ``active`` counts the others.
    """
    block = F.floor(F.col("seq_idx") / SNAPSHOT_BLOCK)
    own = F.struct(block.alias("_block"), F.lit(True).alias("_own"))
    # The last positions of a block are also the history of the next block's first ones.
    ahead = F.struct((block + 1).alias("_block"), F.lit(False).alias("_own"))
    shared = F.pmod("seq_idx", F.lit(SNAPSHOT_BLOCK)) > SNAPSHOT_BLOCK - steps
    blocked = nodes.select("*", F.inline(F.when(shared, F.array(own, ahead)).otherwise(F.array(own))))
    recent = Window.partitionBy("split", "node_id", "_block").orderBy("seq_idx").rangeBetween(1 - steps, 0)
    seen = blocked.withColumn("_seen", F.map_from_entries(F.collect_list(F.struct("seq_idx", "x")).over(recent)))
    absent = F.array_repeat(F.lit(0.0).cast("float"), width)
    positions = F.sequence(F.col("seq_idx") - (steps - 1), F.col("seq_idx"))
    return seen.where("_own").select(
        *nodes.columns,
        F.transform(positions, lambda at: F.coalesce(F.element_at("_seen", at), absent)).alias("history"),
        F.size("_seen").alias("active"),
    )


def recent_interactions(flows: DataFrame, keep: int = 10) -> DataFrame:
    """Both endpoints of every flow with the ``keep`` latest flows they took part in before.

    ``flows`` has ``dataset``, ``file_id``, ``line_no``, ``ts``, ``src_ip`` and
    ``dst_ip``, none of them null; repeated rows are flows of their own.  Only
    flows with an earlier ``ts`` count, and a flow from a host to itself counts
    once.  The latest come first: by ``ts``, file and line, all descending.

    All flows of a host at one time share one history, so it is found once per
    host and time and then joined to the rows.
    """
    host, moment = ["dataset", "ip"], ["dataset", "ip", "ts"]
    ends = [
        F.struct(F.lit(role).alias("role"), F.col(ip).alias("ip"), F.col(peer).alias("_peer"))
        for role, ip, peer in (("src", "src_ip", "dst_ip"), ("dst", "dst_ip", "src_ip"))
    ]
    rows = flows.select("dataset", "file_id", "line_no", "ts", F.inline(F.array(*ends)))
    parts = rows.where((F.col("role") == "src") | (F.col("ip") != F.col("_peer")))

    newest = top_rows(parts, moment, [F.desc("file_id"), F.desc("line_no")], keep)
    entry = F.struct("ts", "file_id", "line_no", node_id(F.col("_peer")).alias("peer"))
    newest = newest.groupBy(*moment).agg(F.sort_array(F.collect_list(entry), asc=False).alias("_own"))
    counts = parts.groupBy(*moment).agg(F.count("*").alias("_flows"))
    moments = counts.join(newest, moment).withColumn("_block", floor_time(F.col("ts"), BLOCK_SECONDS))

    def latest_before(lists: str, order: Window) -> F.Column:
        # Every entry before holds at least one flow, so ``keep`` of them hold enough.
        before = F.collect_list(lists).over(order.rowsBetween(-keep, -1))
        return F.slice(F.flatten(F.reverse(before)), 1, keep)

    def count_before(flows: str, order: Window) -> F.Column:
        return F.coalesce(F.sum(flows).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    inside = Window.partitionBy(*host, "_block").orderBy("ts")
    moments = staged(
        moments.withColumns({"_before": latest_before("_own", inside), "_count": count_before("_flows", inside)}), "moments"
    )
    ends_with = F.max_by(F.slice(F.concat("_own", "_before"), 1, keep), "ts")
    blocks = moments.groupBy(*host, "_block").agg(ends_with.alias("_last"), F.sum("_flows").alias("_flows"))
    along = Window.partitionBy(*host).orderBy("_block")
    blocks = blocks.select(
        *host, "_block", latest_before("_last", along).alias("_carried"), count_before("_flows", along).alias("_earlier")
    )
    found = moments.join(blocks, [*host, "_block"]).select(
        *moment,
        (F.col("_earlier") + F.col("_count")).alias("earlier_flows"),
        F.slice(F.concat("_before", "_carried"), 1, keep).alias("_latest"),
    )
    histories = found.select(
        *moment,
        "earlier_flows",
        F.col("_latest.peer").alias("peer_ids"),
        F.col("_latest.file_id").alias("peer_files"),
        F.col("_latest.line_no").alias("peer_lines"),
        F.transform("_latest", lambda flow: seconds_between(flow["ts"], F.col("ts")).cast("long")).alias("seconds_ago"),
    )
    return rows.join(staged(histories, "histories"), moment).drop("ts", "_peer")
