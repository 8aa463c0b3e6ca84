"""Spelling variants against plain Python."""

import random
from collections import Counter

import numpy as np
import pandas as pd

from flowgraph.llm import spelling
from flowgraph.llm.spelling import group_spellings, near_words, text_words
from flowgraph.llm.workspace import Workspace


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(counts: Counter) -> set:
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    best = {word: min(found, key=lambda other: (-words[other], other), default=None) for word, found in near.items()}
    form = {word: other if other and words[other] >= 2 * words[word] else None for word, other in best.items()}
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


def made_up_words() -> Counter:
    chance = random.Random(3)
    counts = Counter({"x" * 300: 5, "x" * 301: 50, "naïveté": 9, "naivete": 40, "naivetè": 4})
    for _ in range(60):
        word = "".join(chance.choice("aeionrstlüß") for _ in range(chance.randint(4, 8)))
        counts[word] = chance.randint(3, 60)
        for _ in range(5):
            place = chance.randrange(len(word))
            changed = word[:place] + chance.choice(["", "e", "ä", word[place] * 2]) + word[place + 1 :]
            counts[changed] = chance.randint(1, 20)
    return counts


def test_groups_match_plain_version(spark):
    counts = made_up_words()
    rows = [(word, "extra") for word, n in counts.items() for _ in range(n)] + [(None, "extra")] * 5
    found = group_spellings(spark.createDataFrame(rows, "word string, n string"))
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(row) for row in found.select(columns).collect()} == plain_groups(counts)


def test_cut_subtrees_lose_no_pair(spark):
    words = spark.createDataFrame(list(made_up_words().items()), "word string, n long")
    def pairs(part_words):
        return sorted(map(tuple, near_words(words, Workspace(spark, "test"), part_words).collect()))
    whole = pairs(50_000)
    assert whole == pairs(7) and len(whole) == len(set(whole)) > 100


def test_words_of_odd_texts(odd_docs, no_docs):
    words = [(row["doc_id"], row["word"]) for row in text_words(odd_docs).where("doc_id IN (1, 2, 3, 9, 15)").collect()]
    ninth = ["this", "line", "stands", "in", "many", "documents", "of", "the", "collection", "ÄÖÜ", "éèê", "ÉÈÊ", "word"]
    assert words == [(9, word) for word in ninth] + [(15, "one"), (15, "two")]
    assert group_spellings(text_words(no_docs)).collect() == []


def test_pairs_come_in_batches(monkeypatch):
    monkeypatch.setattr(spelling, "PAIRS_AT_ONCE", 7)
    chance = random.Random(5)
    # Many of these words have equal letter counts.
    words = pd.Series(["".join(chance.choice("ab") for _ in range(chance.randint(3, 6))) for _ in range(150)])
    counts = spelling.count_letters(words, spelling.FINE)
    found = [pair for batch in spelling.search_trie(counts, counts[:90]) for pair in zip(*map(list, batch))]
    apart = counts[:, None].astype(int) - counts[None, :90]
    fits = (np.maximum(apart, 0).sum(2) <= 1) & (np.maximum(-apart, 0).sum(2) <= 1)
    assert sorted(found) == sorted(zip(*map(list, np.nonzero(fits))))
    assert list(spelling.search_trie(counts, counts[:0])) == []
