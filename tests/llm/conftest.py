"""Small tables that every text operator has to cope with."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, source string, version string, row int, lines int"

#: Made up for the tests: ordinary prose, and every odd case next to it.
PROSE = [
    "The old mill stands by the river and turns its wheel when the water runs high in spring and late in autumn",
    "A baker in the next village buys flour there every week and carries it home on a small cart with two wheels",
    "Nobody remembers who built the bridge but everyone crosses it on the way to the market on the other side",
    "Rain fell all night and by morning the meadow had become a shallow lake full of ducks and floating leaves",
]


@pytest.fixture(scope="session")
def odd_texts() -> dict:
    """Ids and texts: nulls, empty and very long texts, copies, blanks, other scripts."""
    shared = "This line stands in many documents of the collection."
    texts = {
        1: None,
        2: "",
        3: " \n\t\n",
        4: "\n".join(PROSE),
        5: "\n".join(PROSE),
        6: "\n".join(PROSE).replace("ducks", "geese"),
        7: f"{PROSE[0]}\n{shared}\n{shared}\nEnd.",
        8: f"  {shared.upper()}\t\n{PROSE[1]}",
        9: f"{shared}\r\nÄÖÜ éèê ÉÈÊ 数据 🙂 word\n",
        10: "word " * 30_000,
        11: "x" * 200_000,
        12: f"{PROSE[2]} {PROSE[3]}",
        13: " ".join(PROSE[2].split()[3:13]),
        14: "one",
        15: "one two",
        16: f"{shared}\n{shared}",
    }
    return texts


@pytest.fixture()
def odd_docs(spark, odd_texts):
    """The odd texts as a table that also has columns named like the operators' own."""
    rows = [(doc, text, f"host{doc % 2}" if doc % 5 else None, None, doc, None) for doc, text in odd_texts.items()]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
