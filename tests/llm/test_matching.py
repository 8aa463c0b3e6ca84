"""Near-duplicates and benchmark passages against plain Python."""

import random

import numpy as np
import plain
import pytest

from flowgraph.llm import simhash
from flowgraph.llm.components import connected_components
from flowgraph.llm.decontamination import drop_contaminated, find_contamination
from flowgraph.llm.golay import decode, nearby_codewords
from flowgraph.llm.simhash import drop_near_duplicates, group_near_duplicates, link_fingerprints
from flowgraph.llm.workspace import Workspace


def test_golay_code_is_perfect():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2_000)
    counts = np.bincount(decode(np.arange(1 << 23)), minlength=1 << 12)
    assert (counts == 2**11).all()
    for flips in ([0], [3], [3, 17], [0, 22]):
        other = words.copy()
        for bit in flips:
            other ^= 1 << bit
        pairs = zip(nearby_codewords(words).tolist(), nearby_codewords(other).tolist())
        assert all((set(a) - {-1}) & (set(b) - {-1}) for a, b in pairs)
    assert max(len(set(row) - {-1}) for row in nearby_codewords(words).tolist()) <= 6


@pytest.mark.parametrize("bucket", [256, 3])
def test_fingerprints_are_linked_as_by_comparing_all(spark, monkeypatch, bucket):
    """Also where a bucket is too large to compare its members."""
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(60)]
    for value in values[:40]:
        for _ in range(4):
            for _ in range(draw.randint(1, 4)):
                value ^= 1 << draw.randrange(64)
            values.append(value)
    signed = sorted({value - (value >> 63 << 64) for value in values})
    work = Workspace(spark, "test-links")
    links = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), work)
    found = {row["node"]: row["component"] for row in connected_components(links, work).collect()}
    least = {value: value for value in signed}
    for _ in range(len(signed)):
        near = {a: min(least[b] for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2) for a in signed}
        if near == least:
            break
        least = near
    assert {value: found.get(value, value) for value in signed} == least


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(200)] + [(900, 901)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(links, Workspace(spark, "test-chain")).collect()}
    assert found == {n: 0 for n in range(1, 201)} | {901: 900}


def test_groups_match_plain_version(odd_docs, odd_texts):
    rows = group_near_duplicates(odd_docs).collect()
    found = {row["doc_id"]: (row["fingerprint"] & (1 << 64) - 1, row["component_id"]) for row in rows}
    assert found == plain.near_duplicates(odd_texts)


def test_one_of_each_group_stays(odd_docs, no_docs, odd_texts):
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    groups = {group for _, group in plain.near_duplicates(odd_texts).values()}
    assert sorted(row["doc_id"] for row in left.collect()) == sorted(groups)
    assert drop_near_duplicates(no_docs).collect() == []


def test_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "w x y z")], "doc_id long, text string")
    assert {(row["doc_id"], row["component_id"]) for row in group_near_duplicates(docs).collect()} == {(None, 7), (7, 7), (None, None)}
    assert sorted(map(str, (row["doc_id"] for row in drop_near_duplicates(docs).collect()))) == ["7", "None"]


ITEMS = "item_id long, text string, version int"


def test_contamination_matches_plain_version(spark, odd_docs, odd_texts):
    items = [
        (1, odd_texts[12], 0),
        (2, "the old MILL stands by the river and turns its wheel", 0),  # exactly ten and more words
        (2, "the old MILL stands by the river and turns its wheel", 0),
        (3, "one", 0),
        (4, "One, two!", 0),
        (5, None, 0),
        (6, "...", 0),
        (7, "word " * 15, 0),
        (8, "éèê ÉÈÊ 数据", 0),
        (9, "this sentence is in none of the texts at all I hope", 0),
        (None, "a baker in the next village buys flour there every week", 0),
    ]
    found = find_contamination(odd_docs, spark.createDataFrame(items, ITEMS), window=10).collect()
    expected = plain.contamination(odd_texts, [(item, text) for item, text, _ in items])
    assert {row["doc_id"]: (row["n_words"], row["n_hit"], row["item_ids"]) for row in found} == expected


def test_only_contaminated_rows_go(spark, odd_docs, no_docs, odd_texts):
    items = spark.createDataFrame([(1, odd_texts[13], 0)], ITEMS)
    left = drop_contaminated(odd_docs, items)
    assert left.columns == odd_docs.columns
    assert {*odd_texts} - {row["doc_id"] for row in left.collect()} == {4, 5, 6, 12, 13}
    assert drop_contaminated(no_docs, items).collect() == []
    assert drop_contaminated(odd_docs, spark.createDataFrame([], ITEMS)).count() == len(odd_texts)
