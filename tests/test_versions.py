"""Versioned outputs: earlier results stay readable, and a stopped run changes nothing."""

from __future__ import annotations

import pytest

from flowgraph.plans import cic
from flowgraph.plans.state import MissingState, load_state, saved_state_dir
from flowgraph.sources.versions import MissingVersion, VersionedFolder


def test_pointer_moves_only_when_a_version_is_published(spark, scratch):
    folder = VersionedFolder(spark, f"{scratch}/out")
    with pytest.raises(MissingVersion):
        folder.latest("numbers")
    first = folder.new()
    spark.range(3).write.parquet(f"{first}/numbers")
    folder.publish(first, "numbers")
    stopped = folder.new()
    spark.range(5).write.parquet(f"{stopped}/numbers")  # and then the run ends before it publishes
    assert folder.latest("numbers") == first
    second = folder.new()
    folder.publish(second, "numbers")
    assert VersionedFolder(spark, f"{scratch}/out").latest("numbers") == second
    assert spark.read.parquet(f"{first}/numbers").count() == 3


def test_results_stay_readable_and_a_stopped_run_leaves_the_old_state(spark, small_dir, scratch, monkeypatch):
    first = cic.build(spark, small_dir, "nb15", out_dir=scratch)
    with pytest.raises(MissingState):
        saved_state_dir(first.versions)
    result, _ = first.flat, first.write_state()
    before = result.count()

    second = cic.build(spark, small_dir, "nb15", out_dir=scratch)
    _ = second.flat
    monkeypatch.setattr(cic.CicBuild, "subnets", property(lambda self: 1 / 0))
    with pytest.raises(ZeroDivisionError):
        second.write_state()  # stops midway
    assert result.count() == before
    assert saved_state_dir(second.versions) == first.path("state")
    assert load_state(spark, first.path("state"), "feature_stats").count() == len(first.feature_names)
