"""Keyed store, incremental ingest and streaming restarts on the smallest tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowgraph.operators.ingest import CicIngest
from flowgraph.plans.state import MissingState, transform_with_saved_state
from flowgraph.sources.catalog import FileCatalog
from flowgraph.sources.tables import capture_files, cic_flows
from flowgraph.streaming import flows as streaming


def _split_table(src_dir: str, dst_dir: str, parts: int) -> None:
    """Copy the small tables, writing cic_flows as several files delivered one by one."""
    os.makedirs(dst_dir, exist_ok=True)
    pq.write_table(pq.read_table(f"{src_dir}/capture_files.parquet"), f"{dst_dir}/capture_files.parquet")
    table = pq.read_table(f"{src_dir}/cic_flows.parquet")
    os.makedirs(f"{dst_dir}/cic_flows.parquet", exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/cic_flows.parquet/part-{i:03d}.parquet")


def test_streaming_restart_has_no_loss_or_duplicates(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    _split_table(small_dir, data, 4)
    root = os.path.join(scratch, "stream")
    # Two files first, then a restart after the rest arrive.
    held = ["part-002.parquet", "part-003.parquet"]
    os.makedirs(f"{scratch}/later")
    for p in held:
        os.rename(f"{data}/cic_flows.parquet/{p}", f"{scratch}/later/{p}")
    streaming.streaming_clean(spark, data, root)
    for p in held:
        os.rename(f"{scratch}/later/{p}", f"{data}/cic_flows.parquet/{p}")
    streaming.streaming_clean(spark, data, root)
    streaming.streaming_clean(spark, data, root)
    got = spark.read.parquet(f"{root}/clean").select(*streaming.CLEAN_COLUMNS[:8])
    ing = CicIngest(cic_flows(spark, small_dir), FileCatalog(capture_files(spark, small_dir)))
    want = ing.kept.select(*streaming.CLEAN_COLUMNS[:8])
    assert sorted(got.collect()) == sorted(want.collect())


def test_small_files_are_cleaned_together(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    _split_table(small_dir, data, 4)
    rows = []
    for name, batch_bytes, batches in (("together", streaming.BATCH_BYTES, 1), ("single", 1, 4)):
        root = os.path.join(scratch, name)
        streaming.streaming_clean(spark, data, root, batch_bytes)
        assert len([entry for entry in os.listdir(f"{root}/clean") if entry.startswith("batch_id=")]) == batches
        rows.append(sorted(spark.read.parquet(f"{root}/clean").select(*streaming.CLEAN_COLUMNS[:8]).collect()))
    assert rows[0] == rows[1]


def test_the_stream_carries_only_columns_that_are_written(spark, small_dir):
    assert streaming.judged_stream(spark, small_dir).columns == [*streaming.CLEAN_COLUMNS, "reason"]


def test_window_counts_cover_every_line(spark, small_dir):
    out = streaming.streaming_window_class_counts(spark, small_dir)
    ing = CicIngest(cic_flows(spark, small_dir), FileCatalog(capture_files(spark, small_dir)))
    total = out.agg(F.sum("flows") + F.sum("late_flows")).first()[0]
    assert total == ing.kept.count()
    assert out.select("dataset", "snapshot_ts", "label").distinct().count() == out.count()


def test_missing_state_is_named(spark, small_dir, scratch):
    with pytest.raises(MissingState, match="labels"):
        transform_with_saved_state(spark, small_dir, os.path.join(scratch, "state"))
