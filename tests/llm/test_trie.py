"""Tree contraction and the trie of conversation openings against plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from flowgraph.llm import prefix_trie
from flowgraph.llm.prefix_trie import build_trie
from flowgraph.llm.tree_totals import subtree_totals
from flowgraph.llm.workspace import Workspace

TURNS = "conv_id long, turn int, role string, text string, node long, position string"


def test_totals_of_long_chains_bushes_and_several_trees(spark):
    chance = random.Random(5)
    parents = {0: None, 1: 0, 2: None}
    parents |= {node: node - 1 for node in range(3, 60)}  # a chain below node 2
    parents |= {node: chance.choice([0, 1, 40, node - 1]) for node in range(60, 200)}
    rows = [(node, parent, node + 1) for node, parent in parents.items()]
    totals = Counter()
    for node, _, value in rows:
        above = node
        while above is not None:
            totals[above] += value
            above = parents[above]
    forest = spark.createDataFrame(rows, "node long, parent long, weight long")
    found = subtree_totals(forest, ["weight"], Workspace(spark, "test"))
    assert {row["node"]: row["weight"] for row in found.collect()} == totals
    assert subtree_totals(forest.where("false"), ["weight"], Workspace(spark, "test")).collect() == []


def plain_trie(conversations: dict) -> set:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return {
        (min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path], leaves[path], saved[path])
        for path, convs in members.items()
    }


# Made-up chat turns; conversation 9 has none.
CHATS = {
    1: [("user", "hi"), ("assistant", "hello 🙂"), ("user", "bye")],
    2: [("user", "hi"), ("assistant", "hello 🙂")],
    3: [("user", "hi"), ("assistant", "hello 🙂"), ("user", "bye")],
    4: [("user", ""), ("", "x")],
    5: [("user", ""), ("", ""), ("", "")],
    6: [("assistant", "hi")],
    7: [("user", "hi")] * 7,
    9: [],
}


@pytest.mark.parametrize("block", [2, 1000])
def test_trie_matches_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    rows = [
        (conv, None if place == 0 and conv % 2 else place, role or None, text or None, 3, "p")
        for conv, turns in CHATS.items()
        for place, (role, text) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(conv,) for conv in CHATS], "conv_id long")
    trie, ends = build_trie(spark.createDataFrame(rows + [(None, 1, "user", "lost", 1, "p")], TURNS), everyone)
    found = trie.collect()
    assert {tuple(row)[1:] for row in found} == plain_trie(CHATS) and len(found) == len(plain_trie(CHATS))
    depths = {row["node"]: row["depth"] for row in found}
    assert {row["conv_id"]: depths[row["node"]] for row in ends.collect()} == {conv: len(turns) for conv, turns in CHATS.items()}


def test_repeated_rows_are_turns_and_no_rows_give_no_trie(spark):
    twice = spark.createDataFrame([(1, 0, "user", "a", 1, "")] * 2, TURNS)
    assert sorted(row["depth"] for row in build_trie(twice)[0].collect()) == [0, 1, 2]
    trie, ends = build_trie(twice.where("false"))
    assert trie.collect() == [] and ends.collect() == []
