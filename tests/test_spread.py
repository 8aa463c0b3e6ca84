"""The reach of attacks against a replay of all flows in time order."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from flowgraph.operators.spread import earliest_reach

T0 = dt.datetime(2026, 3, 2)
FLOWS = "dataset string, ts timestamp_ntz, src_ip string, dst_ip string, attack boolean"


def replay(rows):
    found = {}
    for (name, ts), flows in groupby(sorted(rows), key=lambda row: row[:2]):
        flows = list(flows)
        hit = {(row[3], row[4]) for row in flows if row[4] or (name, row[2]) in found}
        for ip in {ip for ip, _ in hit}:
            found.setdefault((name, ip), (ts, (ip, True) in hit))
    return found


def reach(spark, rows):
    table = earliest_reach(spark.createDataFrame(rows, FLOWS).repartition(4))
    return {(row["dataset"], row["ip"]): (row["compromised_ts"], row["direct"]) for row in table.collect()}


def test_random_flows(spark):
    draw = random.Random(3)
    hosts = [*(f"h{n}" for n in range(40)), "H1", "nan"]
    rows = [(draw.choice("ab"), T0 + dt.timedelta(seconds=draw.randint(0, 60)), draw.choice(hosts), draw.choice(hosts), draw.random() < 0.03) for _ in range(250)]
    rows += rows[:20]
    expected = replay(rows)
    assert reach(spark, rows) == expected
    assert 10 < len(expected) < 84 and {direct for _, direct in expected.values()} == {True, False}


def test_a_chain_needs_rising_times(spark):
    # Each host passes it on a second later; the last flow has the time of the one before and reaches nobody.
    chain = [("a", T0 + dt.timedelta(seconds=n), f"h{n}", f"h{n + 1}", n == 0) for n in range(6)]
    rows = [*chain, ("a", chain[-1][1], "h6", "h7", False), ("a", T0, "h1", "h8", False), ("b", T0, "x", "y", False)]
    found = reach(spark, rows)
    assert found == {("a", f"h{n + 1}"): (T0 + dt.timedelta(seconds=n), n == 0) for n in range(6)}


def test_no_attack(spark):
    assert reach(spark, [("a", T0, "x", "y", False)]) == {}
