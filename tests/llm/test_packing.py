"""Sequence packing: an exact round trip, and bounds against all packings of small sets."""

import random
from functools import cache

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowgraph.llm.packing import best_fit_decreasing, lower_bound, pack_documents, pack_pieces
from flowgraph.llm.tokens import TextEncoder
from flowgraph.llm.workspace import Workspace


def test_ids_equal_those_of_the_tokenizer(tokenizer, odd_texts):
    slow, encode = Tokenizer.from_file(tokenizer), TextEncoder(tokenizer)
    assert encode.fast is not None
    texts = [text or "" for text in odd_texts.values()] + ["a<|endoftext|>b", "don't  stop\n\n now  x", "\x00\x85​"]
    for text in texts:
        assert encode.ids(text).tolist() == slow.encode(text, add_special_tokens=False).ids


def test_sequences_restore_every_document(odd_docs, no_docs, odd_texts, tokenizer):
    slow, capacity = Tokenizer.from_file(tokenizer), 256
    docs = odd_docs.unionByName(odd_docs.where("doc_id IN (1, 7)"))  # repeated rows are packed again
    rows = pack_documents(docs, tokenizer, capacity).collect()
    found, filled = {}, {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["piece"])):
        ids = np.frombuffer(row["content"], dtype="<u4").tolist()
        assert len(ids) == row["length"] <= capacity and (row["piece"] == 0 or len(ids) == capacity)
        if row["doc_id"] not in (1, 7):
            assert row["start"] == len(found.setdefault(row["doc_id"], []))
            found[row["doc_id"]] += ids
        filled.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    expected = {doc: slow.encode(text or "", add_special_tokens=False).ids + [0] for doc, text in odd_texts.items()}
    assert found == {doc: ids for doc, ids in expected.items() if doc not in (1, 7)}
    assert sum(row["doc_id"] == 1 for row in rows) == 2
    for places in filled.values():
        places.sort()
        assert places[0][0] == 0 and sum(length for _, length in places) <= capacity
        assert all(a[0] + a[1] == b[0] for a, b in zip(places, places[1:]))
    assert pack_documents(no_docs, tokenizer, capacity).collect() == []


def best(lengths: tuple[int, ...], capacity: int) -> int:
    """The smallest number of sequences, by trying all packings."""

    @cache
    def fill(left: tuple[int, ...], room: tuple[int, ...]) -> int:
        if not left:
            return len(room)
        options = [fill(left[1:], (*room, capacity - left[0]))]
        for i, free in enumerate(room):
            if free >= left[0]:
                options.append(fill(left[1:], tuple(sorted((*room[:i], free - left[0], *room[i + 1 :])))))
        return min(options)

    return fill(tuple(sorted(lengths, reverse=True)), ())


def test_bound_never_exceeds_the_best_packing():
    draw = random.Random(3)
    exact = 0
    for _ in range(150):
        capacity = draw.choice([10, 20, 30])
        lengths = tuple(draw.randint(1, capacity) for _ in range(draw.randint(1, 8)))
        bound, optimum = lower_bound(np.array(lengths), capacity), best(lengths, capacity)
        sequences, offsets, room = best_fit_decreasing(np.array(lengths), capacity)
        assert bound <= optimum <= len(room) and room.min() >= 0
        exact += bound == optimum
    assert exact > 130


def test_groups_exchange_pieces(spark):
    """Many small groups end close to what one group reaches."""
    draw = np.random.default_rng(2)
    lengths = draw.integers(1, 101, 3_000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "key long, length int")
    packed = pack_pieces(pieces, 100, Workspace(spark, "test-packing"), group_pieces=100)
    rows = packed.join(pieces, "key").groupBy("sequence_id").agg(F.sum("length").alias("used")).collect()
    assert packed.count() == len(lengths) and max(row["used"] for row in rows) <= 100
    alone = len(best_fit_decreasing(lengths, 100)[2])
    apart = sum(len(best_fit_decreasing(part, 100)[2]) for part in np.split(lengths, 30))
    assert alone <= len(rows) < apart
