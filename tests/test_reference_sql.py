"""Jobs compared with their DuckDB reference SQL on the smallest tables and the odd copy."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from flowgraph.plans import jobs
from flowgraph.plans.reference_sql import ORACLE_SQL

JOBS = {
    "ip_node_id": jobs.ip_node_id,
    "privileged_source_port": jobs.privileged_source_port,
    "payload_length": jobs.payload_length,
    "parse_flow_times": jobs.parse_flow_times,
    "label_clean": jobs.label_clean,
    "label_encode": jobs.label_encode,
    "cic_flow_ingest": jobs.cic_flow_ingest,
    "iscx_flow_ingest": jobs.iscx_flow_ingest,
    "flow_reject_report": jobs.flow_reject_report,
    "daily_host_activity": jobs.daily_host_activity,
    "class_histogram": jobs.class_histogram,
    "majority_class": jobs.majority_class,
    "dominant_snapshot_label": jobs.dominant_snapshot_label,
    "chronological_split": jobs.chronological_split,
    "time_blocks": jobs.time_blocks,
    "block_class_coverage": jobs.block_class_coverage,
    "split_capacities": jobs.split_capacities,
}


def _norm(v):
    if v is None:
        return ("~",)
    if isinstance(v, float):
        return ("n", float("inf") if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return ("n", v) if isinstance(v, int) else (type(v).__name__, v)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("capture_files", "cic_flows", "iscx_flows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return list(rel.columns), sorted(tuple(_norm(v) for v in r) for r in rel.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(path, "cic_flows.parquet")):
        pytest.skip(f"no flow tables in {folder}")
    df = JOBS[name](spark, path)
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    cols, want = _duck(path, ORACLE_SQL[name])
    assert df.columns == cols
    assert got == want
