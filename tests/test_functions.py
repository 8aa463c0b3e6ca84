"""Column expressions on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowgraph.functions import (
    clean_endpoint,
    clean_label,
    floor_time,
    lenient_number,
    node_id,
    parse_day_first,
    parse_iscx_time,
    privileged,
    subnet_key,
)


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_day_first_layouts(spark):
    vals = [
        "03/04/2026 10:00:19",
        "3/4/2026 8:56",
        "17/02/2026 12:44:01 PM",
        "17/02/2026 12:44:01 AM",
        " 1/2/2026 1:05 PM\t",
        "31/02/2026 10:00:00",
        "00/00/0000 00:00:00",
        "2026-13-01 25:61",
        "3/4/2026 25:00",
        "3/4/2026 0:00 AM",
        "3/4/2026 10:59:60",
        "NaT",
        "",
        None,
    ]
    got = _one(spark, vals, parse_day_first)
    assert got[:5] == [
        dt.datetime(2026, 4, 3, 10, 0, 19),
        dt.datetime(2026, 4, 3, 8, 56),
        dt.datetime(2026, 2, 17, 12, 44, 1),
        dt.datetime(2026, 2, 17, 0, 44, 1),
        dt.datetime(2026, 2, 1, 13, 5),
    ]
    assert got[5:] == [None] * 9


def test_iscx_layouts(spark):
    vals = ["2026-06-09T00:09:32", "06/16/2026 23:21:44", "2026-06-31T10:00:00", "n/a", None, "13/01/2026 00:00:00"]
    got = _one(spark, vals, parse_iscx_time)
    assert got == [dt.datetime(2026, 6, 9, 0, 9, 32), dt.datetime(2026, 6, 16, 23, 21, 44), None, None, None, None]


def test_floor_is_epoch_aligned(spark):
    df = spark.createDataFrame([("1969-12-31 23:59:59",), ("2026-03-04 10:00:39",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("ts")
    )
    rows = df.select(floor_time(F.col("ts"), 20), floor_time(F.col("ts"), 86400)).collect()
    assert rows[0][0] == dt.datetime(1969, 12, 31, 23, 59, 40)
    assert rows[1][0] == dt.datetime(2026, 3, 4, 10, 0, 20)
    assert rows[1][1] == dt.datetime(2026, 3, 4)


def test_lenient_port(spark):
    vals = ["443.0", " 80 ", "NaN", "", None, "abc", "Infinity", "-5", "1d", "65535"]
    got = _one(spark, vals, lenient_number)
    assert got == [443.0, 80.0, 0.0, 0.0, 0.0, 0.0, 0.0, -5.0, 0.0, 65535.0]
    assert _one(spark, vals, lambda c: privileged(lenient_number(c))) == [1, 1, 1, 1, 1, 1, 1, 1, 1, 0]


def test_node_id_examples(spark):
    assert _one(spark, ["nan", "10.0.0.1"], node_id) == [737796385852970581, 112830761024292518]
    assert _one(spark, [" 10.0.0.1", None], clean_endpoint) == ["10.0.0.1", "nan"]


def test_subnet_key(spark):
    vals = ["10.0.0.1", "999.1.2.x", "1.x.3.4", "nan", "fe80::1", "1.2", "1.2.3"]
    got = [tuple(k) for k in _one(spark, vals, subnet_key)]
    assert got == [(10, 0, 0), (999, 1, 2), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 2, 3)]


def test_clean_label(spark):
    vals = [" Benign \t", "None", "none", "", None, " X\n", "Web Attack – XSS"]
    assert _one(spark, vals, clean_label) == ["Benign", "nan", "none", "nan", "nan", "X", "Web Attack – XSS"]
