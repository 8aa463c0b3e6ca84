"""Daily releases: sizes, later deliveries, repeated and stopped runs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from flowgraph.plans.releases import ReleaseFolder

T0 = dt.datetime(2026, 3, 2)
LINES = "dataset string, line_no long, snapshot_ts timestamp_ntz, ingest_ts timestamp_ntz"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    made = []
    for n in range(400):
        flow = draw.randint(0, 5000)
        late = draw.choice([0, 0, 0, draw.randint(0, 4000)])
        made.append((draw.choice("ab"), n, T0 + dt.timedelta(minutes=flow // 60 * 60), T0 + dt.timedelta(minutes=flow + late)))
    return made + made[:30]


def expected_history(rows):
    found = {}
    for name in {row[0] for row in rows}:
        lines = [row for row in rows if row[0] == name]
        before = {}
        for day in sorted({row[3].date() for row in lines}):
            held = [row for row in lines if row[3].date() <= day]
            times = sorted({row[2] for row in held})
            cuts = int(len(times) * 0.8), int(len(times) * 0.9)
            split = {time: sum(at >= cut for cut in cuts) for at, time in enumerate(times)}
            sizes = [sum(split[row[2]] == part for row in held) for part in range(3)]
            new = sum(row[3].date() == day for row in held)
            moved = sum(row[3].date() < day and before[row[2]] != split[row[2]] for row in held)
            found[name, dt.datetime.combine(day, dt.time())] = (len(held), *sizes, new, moved)
            before = split
    return found


def history(folder):
    rows = folder.history().collect()
    assert len({tuple(row)[:2] for row in rows}) == len(rows)
    return {tuple(row)[:2]: tuple(row)[2:] for row in rows}


def test_releases_in_one_run_or_day_by_day(spark, rows, scratch):
    lines = spark.createDataFrame(rows, LINES)
    expected = expected_history(rows)
    at_once = ReleaseFolder(spark, f"{scratch}/once")
    at_once.update(lines)
    assert history(at_once) == expected
    assert sum(size[-1] for size in expected.values()) > 0

    daily = ReleaseFolder(spark, f"{scratch}/daily")
    first = dt.datetime(2026, 3, 4)
    daily.update(lines.where(lines["ingest_ts"] < first))
    early = history(daily)
    early_release = sorted(daily.read("a", dt.date(2026, 3, 3)).collect())
    daily.update(lines)
    daily.update(lines)
    assert history(daily) == expected and early.items() <= expected.items()
    assert sorted(daily.read("a", dt.date(2026, 3, 3)).collect()) == early_release


def test_a_release_can_be_read_with_its_splits(spark, rows, scratch):
    folder = ReleaseFolder(spark, scratch)
    folder.update(spark.createDataFrame(rows, LINES))
    for (name, day), sizes in history(folder).items():
        split = {row["split"]: row["count"] for row in folder.read(name, day.date()).groupBy("split").count().collect()}
        assert [split.get(part, 0) for part in ("train", "val", "test")] == list(sizes[1:4])
    with pytest.raises(LookupError):
        folder.read("a", dt.date(2020, 1, 1))


def test_a_stopped_run_changes_nothing(spark, rows, scratch, monkeypatch):
    folder = ReleaseFolder(spark, scratch)
    lines = spark.createDataFrame(rows, LINES)
    folder.update(lines.where("ingest_ts < timestamp_ntz'2026-03-04'"))
    before = history(folder)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(folder, "_history", stop)
        folder.update(lines)
    assert history(folder) == before
    folder.update(lines)
    assert history(folder) == expected_history(rows)


def test_nothing_delivered(spark, scratch):
    folder = ReleaseFolder(spark, scratch)
    folder.update(spark.createDataFrame([], LINES))
    assert folder.history().count() == 0
