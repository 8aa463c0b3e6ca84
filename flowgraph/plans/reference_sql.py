"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a standalone query over the delivered tables registered as
views under their own names (``capture_files``, ``cic_flows``,
``iscx_flows``).  Tests run them with DuckDB and compare with the Spark jobs.
They restate the rules independently: they are a specification, not the
implementation.
"""

from __future__ import annotations

# Leading/trailing Unicode white space (RE2 syntax), as Python's str.strip removes it.
_WS = r"[\s\x{0b}\x{85}\pZ\x{1c}-\x{1f}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


_MISSING = "('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', 'None', 'null', 'NULL')"
_DAY_FIRST_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?( (AM|PM))?$"
_DAY_FIRST_FORMATS = "['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y %I:%M:%S %p', '%d/%m/%Y %I:%M %p']"


def _day_first(expr: str) -> str:
    t = _strip(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_DAY_FIRST_SHAPE}') "
        f"THEN try_strptime({t}, {_DAY_FIRST_FORMATS}) END"
    )


def _floor(expr: str, seconds: int) -> str:
    return f"make_timestamp((floor(epoch_us({expr}) / {seconds * 1_000_000}) * {seconds * 1_000_000})::BIGINT)"


# All CIC lines with dataset, clean fields, parsed time and verdict; the class
# dictionary; and the kept lines with class ids.
_CIC_BASE = f"""
files AS (
  SELECT file_id, dataset,
         lower(file_name) LIKE '%.csv'
         AND NOT (dataset = 'ids2017'
                  AND NOT list_contains(list_transform(header, lambda h: {_strip('h')}), 'Timestamp')) AS readable
  FROM capture_files
),
lines AS (
  SELECT f.dataset, f.readable, c.*,
         {_strip(f"CASE WHEN c.label IS NULL OR c.label IN {_MISSING} THEN 'nan' ELSE c.label END")} AS clabel,
         {_day_first('c.ts_text')} AS pts,
         {_strip("coalesce(c.src_ip, 'nan')")} AS sip,
         {_strip("coalesce(c.dst_ip, 'nan')")} AS dip
  FROM cic_flows c JOIN files f USING (file_id)
  WHERE f.dataset IN ('nb15', 'ids2017', 'darknet')
),
judged AS (
  SELECT *,
         clabel <> '' AND NOT (dataset IN ('ids2017', 'darknet') AND lower(clabel) IN ('nan', 'none')) AS label_ok
  FROM lines
),
verdict AS (
  SELECT *,
         CASE WHEN NOT readable THEN 'file_skipped'
              WHEN NOT label_ok THEN 'label'
              WHEN pts IS NULL THEN 'time'
              WHEN dataset = 'ids2017' AND (src_ip IS NULL OR dst_ip IS NULL) THEN 'endpoint' END AS reason,
         readable AND label_ok AND (dataset = 'ids2017' OR ts_text IS NOT NULL) AS fit
  FROM judged
),
codes AS (
  SELECT dataset, clabel AS label,
         (row_number() OVER (PARTITION BY dataset ORDER BY clabel) - 1)::INTEGER AS label_id
  FROM (SELECT DISTINCT dataset, clabel FROM verdict WHERE fit)
),
kept AS (
  SELECT v.*, k.label_id,
         CASE WHEN v.dataset = 'darknet' THEN {_floor('v.pts', 60)} ELSE {_floor('v.pts', 20)} END AS snapshot_ts
  FROM verdict v JOIN codes k ON k.dataset = v.dataset AND k.label = v.clabel
  WHERE v.reason IS NULL
)"""

_HIST = """
seqs AS (
  SELECT dataset, snapshot_ts, count(*) AS flows FROM kept GROUP BY ALL
),
hist AS (
  SELECT s.dataset, s.snapshot_ts, k.label_id,
         (SELECT count(*) FROM kept x
          WHERE x.dataset = s.dataset AND x.snapshot_ts = s.snapshot_ts AND x.label_id = k.label_id)::BIGINT AS n
  FROM seqs s JOIN codes k ON k.dataset = s.dataset
)"""

IP_NODE_IDS_SQL = f"""
WITH ends AS (
  SELECT src_ip AS ip FROM cic_flows UNION ALL SELECT dst_ip FROM cic_flows
  UNION ALL SELECT source FROM iscx_flows UNION ALL SELECT destination FROM iscx_flows
)
SELECT DISTINCT {_strip("coalesce(ip, 'nan')")} AS ip,
       ('0x' || substr(md5({_strip("coalesce(ip, 'nan')")}), 1, 15))::BIGINT AS node_id
FROM ends
"""

PRIVILEGED_SOURCE_PORTS_SQL = f"""
WITH t AS (SELECT file_id, line_no, {_strip('src_port')} AS p FROM cic_flows),
n AS (
  SELECT file_id, line_no,
         CASE WHEN regexp_full_match(p, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
              THEN TRY_CAST(p AS DOUBLE) END AS v
  FROM t
)
SELECT file_id, line_no,
       CASE WHEN v IS NULL OR isnan(v) OR isinf(v) THEN 0.0 ELSE v END AS src_port_num,
       CASE WHEN (CASE WHEN v IS NULL OR isnan(v) OR isinf(v) THEN 0.0 ELSE v END) < 1024 THEN 1 ELSE 0 END
         AS privileged
FROM n
"""

PAYLOAD_LENGTHS_SQL = f"""
SELECT file_id, line_no,
  length(CASE WHEN source_payload_b64 IS NULL OR source_payload_b64 IN {_MISSING} THEN 'nan'
              ELSE source_payload_b64 END)::INTEGER AS source_payload_length,
  length(CASE WHEN destination_payload_b64 IS NULL OR destination_payload_b64 IN {_MISSING} THEN 'nan'
              ELSE destination_payload_b64 END)::INTEGER AS destination_payload_length
FROM iscx_flows
"""

PARSED_FLOW_TIMES_SQL = f"""
SELECT file_id, line_no, {_day_first('ts_text')} AS ts, {_day_first('ts_text')} IS NOT NULL AS ok
FROM cic_flows
"""

LABEL_CLEANING_SQL = f"""
WITH {_CIC_BASE}
SELECT dataset, label AS raw_label, any_value(clabel) AS clean_label, any_value(label_ok) AS kept,
       count(*) AS n
FROM judged GROUP BY dataset, label
"""

LABEL_CODES_SQL = f"""
WITH {_CIC_BASE}
SELECT c.dataset, c.label, c.label_id,
       (SELECT count(*) FROM kept k WHERE k.dataset = c.dataset AND k.label_id = c.label_id) AS flows
FROM codes c
"""

CLEAN_CIC_FLOWS_SQL = f"""
WITH {_CIC_BASE}
SELECT dataset, file_id, line_no, pts AS ts, snapshot_ts, sip AS src_ip, dip AS dst_ip, clabel AS label, label_id
FROM kept
"""



def _iscx_time(expr: str) -> str:
    t = _strip(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S') "
        f"WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({t}, '%m/%d/%Y %H:%M:%S') END"
    )


REJECTED_LINES_PER_FILE_SQL = f"""
WITH {_CIC_BASE},
iscx AS (
  SELECT file_id,
         CASE WHEN NOT (lower(f.file_name) LIKE '%.csv') THEN 'file_skipped'
              WHEN {_iscx_time('start_text')} IS NULL OR {_iscx_time('stop_text')} IS NULL THEN 'time' END
           AS reason
  FROM iscx_flows JOIN capture_files f USING (file_id)
)
SELECT file_id, reason, count(*) AS lines
FROM (SELECT file_id, reason FROM verdict UNION ALL SELECT file_id, reason FROM iscx)
WHERE reason IS NOT NULL GROUP BY ALL
"""

CLEAN_ISCX_FLOWS_SQL = f"""
WITH t AS (
  SELECT i.*, {_iscx_time('start_text')} AS s, {_iscx_time('stop_text')} AS e
  FROM iscx_flows i JOIN capture_files f USING (file_id)
  WHERE lower(f.file_name) LIKE '%.csv'
)
SELECT file_id, line_no, s AS start_ts, e AS stop_ts,
       epoch_us(e - s) / 60000000.0 AS duration_min,
       {_floor('s', 60)} AS snapshot_ts,
       {_strip("coalesce(source, 'nan')")} AS source,
       {_strip("coalesce(destination, 'nan')")} AS destination,
       CASE WHEN lower({_strip('label')}) = 'normal' THEN 0 ELSE 1 END AS label_bin
FROM t WHERE s IS NOT NULL AND e IS NOT NULL
"""

DAILY_HOST_ACTIVITY_SQL = f"""
WITH {_CIC_BASE},
pk AS (
  SELECT dataset, {_floor('pts', 86400)} AS day, sip, dip,
         CASE WHEN tot_fwd_pkts IS NULL OR isnan(tot_fwd_pkts) THEN 0.0 ELSE tot_fwd_pkts END AS pkts,
         {_strip('src_port')} AS p
  FROM kept
),
pv AS (
  SELECT *, CASE WHEN regexp_full_match(p, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                 THEN TRY_CAST(p AS DOUBLE) END AS v
  FROM pk
),
ends AS (
  SELECT dataset, day, sip AS ip, 1 AS o, 0 AS i,
         CASE WHEN (CASE WHEN v IS NULL OR isnan(v) OR isinf(v) THEN 0.0 ELSE v END) < 1024 THEN 1 ELSE 0 END AS pr,
         pkts
  FROM pv
  UNION ALL
  SELECT dataset, day, dip, 0, 1, 0, 0.0 FROM pv
)
SELECT dataset, day, ip, ('0x' || substr(md5(ip), 1, 15))::BIGINT AS node_id,
       sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree,
       sum(pr) / (sum(o) + 0.000001) AS priv_ratio, sum(pkts) AS pkt_sum,
       CASE WHEN sum(i) + sum(o) > 50 THEN 1 ELSE 0 END AS is_hub
FROM ends GROUP BY dataset, day, ip
"""

CIC_SNAPSHOT_CLASS_COUNTS_SQL = f"""
WITH {_CIC_BASE}, {_HIST}
SELECT dataset, snapshot_ts, label_id, n FROM hist
"""

MAJORITY_CLASSES_SQL = f"""
WITH {_CIC_BASE},
tot AS (SELECT dataset, label_id, count(*)::BIGINT AS flows FROM kept GROUP BY ALL)
SELECT t.dataset, t.label_id, c.label, t.flows
FROM tot t JOIN codes c USING (dataset, label_id)
QUALIFY row_number() OVER (PARTITION BY t.dataset ORDER BY t.flows DESC, t.label_id) = 1
"""

DOMINANT_SNAPSHOT_LABELS_SQL = f"""
WITH {_CIC_BASE},
tot AS (SELECT dataset, label_id, count(*) AS flows FROM kept GROUP BY ALL),
major AS (
  SELECT dataset, label_id AS major FROM tot
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY flows DESC, label_id) = 1
),
per AS (SELECT dataset, snapshot_ts, label_id, count(*) AS n FROM kept GROUP BY ALL),
att AS (
  SELECT p.dataset, p.snapshot_ts, sum(CASE WHEN p.label_id <> m.major THEN p.n ELSE 0 END)::BIGINT AS attack_flows,
         arg_max(CASE WHEN p.label_id <> m.major THEN p.label_id END,
                 CASE WHEN p.label_id <> m.major THEN p.n * 100000 - p.label_id END) AS top,
         any_value(m.major) AS major
  FROM per p JOIN major m USING (dataset) GROUP BY p.dataset, p.snapshot_ts
)
SELECT dataset, snapshot_ts, (CASE WHEN attack_flows > 0 THEN top ELSE major END)::INTEGER AS label_id, attack_flows
FROM att
"""

CHRONOLOGICAL_SPLITS_SQL = f"""
WITH {_CIC_BASE},
s AS (SELECT DISTINCT dataset, snapshot_ts FROM kept),
r AS (
  SELECT dataset, snapshot_ts, row_number() OVER (PARTITION BY dataset ORDER BY snapshot_ts) - 1 AS seq,
         count(*) OVER (PARTITION BY dataset)::DOUBLE AS n
  FROM s
)
SELECT dataset, snapshot_ts, seq,
       CASE WHEN seq < floor(n * 0.8) THEN 'train' WHEN seq < floor(n * 0.9) THEN 'val' ELSE 'test' END AS split
FROM r
"""

DARKNET_TIME_BLOCKS_SQL = f"""
WITH {_CIC_BASE},
s AS (SELECT DISTINCT snapshot_ts FROM kept WHERE dataset = 'darknet'),
r AS (SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) - 1 AS seq FROM s)
SELECT snapshot_ts, seq, least(floor(seq / 30), 9)::INTEGER AS block_id FROM r
"""

DARKNET_BLOCK_COVERAGE_SQL = f"""
WITH {_CIC_BASE},
s AS (SELECT DISTINCT snapshot_ts FROM kept WHERE dataset = 'darknet'),
r AS (SELECT snapshot_ts, least(floor((row_number() OVER (ORDER BY snapshot_ts) - 1) / 30), 9)::INTEGER AS block_id
      FROM s),
k AS (SELECT count(*) AS k FROM codes WHERE dataset = 'darknet'),
f AS (SELECT r.block_id, count(*) AS flows, count(DISTINCT kept.label_id)::INTEGER AS classes
      FROM kept JOIN r USING (snapshot_ts) WHERE kept.dataset = 'darknet' GROUP BY r.block_id),
b AS (SELECT block_id, count(*) AS snapshots FROM r GROUP BY block_id)
SELECT b.block_id, b.snapshots, f.flows, f.classes, f.classes = (SELECT k FROM k) AS complete
FROM b JOIN f USING (block_id)
"""

DARKNET_SPLIT_CAPACITIES_SQL = f"""
WITH {_CIC_BASE},
s AS (SELECT DISTINCT snapshot_ts FROM kept WHERE dataset = 'darknet'),
r AS (SELECT least(floor((row_number() OVER (ORDER BY snapshot_ts) - 1) / 30), 9)::INTEGER AS block_id FROM s),
n AS (SELECT block_id, count(*)::BIGINT AS n FROM r GROUP BY block_id),
a AS (SELECT block_id, n, greatest(1, least(n - 2, floor(n * 0.8)::BIGINT)) AS a FROM n),
b AS (SELECT *, greatest(a + 1, least(n - 1, floor(n * 0.9)::BIGINT)) AS b FROM a),
c AS (SELECT block_id, n, a AS tr, greatest(1, b - a) AS va, greatest(1, n - b) AS te FROM b)
SELECT block_id, n,
       CASE WHEN tr + va + te > n THEN greatest(1, tr - (tr + va + te - n)) ELSE tr END AS train_cap,
       va AS val_cap, te AS test_cap
FROM c
"""

ORACLE_SQL = {
    "ip_node_id": IP_NODE_IDS_SQL,
    "privileged_source_port": PRIVILEGED_SOURCE_PORTS_SQL,
    "payload_length": PAYLOAD_LENGTHS_SQL,
    "parse_flow_times": PARSED_FLOW_TIMES_SQL,
    "label_clean": LABEL_CLEANING_SQL,
    "label_encode": LABEL_CODES_SQL,
    "cic_flow_ingest": CLEAN_CIC_FLOWS_SQL,
    "iscx_flow_ingest": CLEAN_ISCX_FLOWS_SQL,
    "flow_reject_report": REJECTED_LINES_PER_FILE_SQL,
    "daily_host_activity": DAILY_HOST_ACTIVITY_SQL,
    "class_histogram": CIC_SNAPSHOT_CLASS_COUNTS_SQL,
    "majority_class": MAJORITY_CLASSES_SQL,
    "dominant_snapshot_label": DOMINANT_SNAPSHOT_LABELS_SQL,
    "chronological_split": CHRONOLOGICAL_SPLITS_SQL,
    "time_blocks": DARKNET_TIME_BLOCKS_SQL,
    "block_class_coverage": DARKNET_BLOCK_COVERAGE_SQL,
    "split_capacities": DARKNET_SPLIT_CAPACITIES_SQL,
}
