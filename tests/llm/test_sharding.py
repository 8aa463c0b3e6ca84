"""Placing rows by the weighted hash tree."""

from collections import Counter

import pytest

from flowgraph.llm.sharding import assign_shards, even_tree, number_slots, with_own_region, write_shards


@pytest.fixture(scope="module")
def ids(spark):
    # Columns named like the operator's own are replaced.
    return spark.range(8000).selectExpr("id AS doc_id", "'x' AS rack", "id AS slot")


def places(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_rows_follow_the_weights(ids):
    tree = {"north": {"a": {0: 1.0, 1: 3.0}}, "south": {"b": {2: 2.0}, "c": {3: 2.0, 4: 0.0}}}
    counts = Counter(row["shard"] for row in assign_shards(ids, tree).collect())
    assert set(counts) == {0, 1, 2, 3}
    assert counts[0] == pytest.approx(1000, abs=150) and counts[1] == pytest.approx(3000, abs=250)


def test_a_new_region_takes_rows_only_into_itself(ids):
    tree = even_tree(shards=12, racks=6, regions=3)
    before, after = places(assign_shards(ids, tree)), places(assign_shards(ids, with_own_region(tree, 12)))
    moved = [doc for doc in before if before[doc]["shard"] != after[doc]["shard"]]
    assert {after[doc]["shard"] for doc in moved} == {12}
    assert len(moved) == pytest.approx(8000 / 13, abs=120)


def test_a_changed_weight_moves_rows_only_within_or_into_its_subtrees(ids):
    tree = even_tree(shards=12, racks=6, regions=3)
    region, rack = "region-1", "rack-2"
    heavier = {**tree, region: {**tree[region], rack: {shard: 2.0 for shard in tree[region][rack]}}}
    before, after = places(assign_shards(ids, tree)), places(assign_shards(ids, heavier))
    moved = [doc for doc in before if before[doc]["shard"] != after[doc]["shard"]]
    assert moved and {after[doc]["region"] for doc in moved} == {region}
    inside = [doc for doc in moved if before[doc]["region"] == region]
    assert inside and {after[doc]["rack"] for doc in inside} == {f"{region}/{rack}"}


def test_slots_have_no_gaps_and_rows_stay_whole(odd_docs, odd_texts, no_docs, spark):
    tree = even_tree(shards=3, racks=2, regions=1)
    rows = odd_docs.unionByName(odd_docs).unionByName(odd_docs.selectExpr("CAST(NULL AS long) AS doc_id", "* EXCEPT (doc_id)"))
    placed = number_slots(assign_shards(rows, tree)).collect()
    assert len(placed) == 3 * len(odd_texts)
    slots = {}
    for row in placed:
        slots.setdefault(row["shard"], []).append(row["slot"])
        assert row["doc_id"] is None or row["text"] == odd_texts[row["doc_id"]]
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert len({row["shard"] for row in placed if row["doc_id"] is None}) == 1
    assert number_slots(assign_shards(no_docs, tree)).collect() == []


def test_shards_are_folders(odd_docs, odd_texts, spark, scratch):
    write_shards(odd_docs, even_tree(shards=3, racks=2, regions=1), f"{scratch}/shards")
    read = {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{scratch}/shards").collect()}
    assert read == odd_texts


def test_a_tree_without_weight_is_refused(ids):
    with pytest.raises(ValueError):
        assign_shards(ids, {"north": {"a": {0: 0.0}}})
