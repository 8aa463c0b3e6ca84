"""Finding credentials in texts, with a random forest that removes false positives.

Many credentials are long, random-looking strings, but so are checksums,
revision ids and serial numbers.  Others are short or plain and stand out only
by the name they are assigned to, as in ``password = ...``.  Every string of
either kind is a candidate.  A random forest trained on labelled findings
decides by the candidate's length, how its characters follow each other, how
much of it dictionary words cover, the path it comes from, the words next to it
and whether it is assigned to a name for credentials.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Random-looking strings: no white space or quotes, 16 characters or more that hold a digit and a letter.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{16,}")
CREDENTIAL = "(?:pass|pwd|secret|token|key|credential)"
ASSIGNMENT = re.compile(r"[:=][=>]{0,2}[ \t]*")
#: The end of the text before an assignment to a credential, also with a type as in ``token: str =``.
ASSIGNED_NAME = re.compile(CREDENTIAL + r"""[\w.-]*["'\])]*[ \t]*(?::[ \t]*[\w.|\[\]]+[ \t]*)?$""", re.IGNORECASE)
#: A quoted value is taken whole, another one up to white space, without closing signs at its end.
VALUE = re.compile(
    r""""((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`|(\S*[^\s,;)\]}>"'`])"""
)
LONGEST_WORD = 24
NEIGHBOURS = 3
SPANS = "array<struct<start:long,end:long,value:string,before:array<string>,after:array<string>>>"
CLASSES = np.zeros(128, dtype=np.int8)
for _class, _letters in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"]):
    CLASSES[[ord(_letter) for _letter in _letters]] = _class + 1


def _near_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+|[=:]", text.lower())


def assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every value assigned to a name such as password, secret, token or key."""
    done = 0
    for sign in ASSIGNMENT.finditer(text):
        # Signs inside a value belong to it, which also bounds the work on long chains of assignments.
        if sign.start() >= done and ASSIGNED_NAME.search(text[max(sign.start() - 60, 0) : sign.start()]):
            if value := VALUE.match(text, sign.end()):
                yield value.span(value.lastindex)
                done = value.end()


def random_strings(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every long string that holds a digit and a letter."""
    for match in CANDIDATE.finditer(text):
        if re.search("[0-9]", match[0]) and re.search("[A-Za-z]", match[0]):
            yield match.span()


def candidates(text: Column) -> Column:
    """All candidates in ``text`` with up to three words and signs before and after; none in a null text.

    Positions count code points, with the end exclusive.  A random-looking
    string inside a longer assigned value is a candidate of its own.
    """

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        def found(text: str) -> Iterator[dict]:
            for start, end in sorted({*random_strings(text), *assigned_values(text)}):
                before = _near_words(text[max(start - 60, 0) : start])[-NEIGHBOURS:]
                after = _near_words(text[end : end + 60])[:NEIGHBOURS]
                yield {"start": start, "end": end, "value": text[start:end], "before": before, "after": after}

        return pd.Series([list(found(text or "")) for text in texts])

    return scan(text)


def common_words(docs: DataFrame, count: int = 5_000) -> list[str]:
    """The ``count`` most frequent words of four letters or more over all texts of ``docs``."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            times: Counter[str] = Counter()
            for text in batch["text"]:
                times.update(re.findall(r"\b[a-z]{4,}\b", (text or "").lower()))
            yield pd.DataFrame({"word": list(times), "times": list(times.values())})

    words = docs.select("text").mapInPandas(tally, "word string, times long")
    ranked = words.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(count)
    return [row["word"] for row in ranked.collect()]


@dataclass
class SecretForest:
    """The trained forest with what its features need."""

    forest: RandomForestClassificationModel | None
    dictionary: frozenset[str]
    near: list[str]
    path_parts: list[str]

    def score(self, findings: DataFrame) -> DataFrame:
        """``findings`` (``value``, ``before``, ``after``, ``path``) with ``probability`` that it is a secret.

        A forest trained on nothing gives null.
        """
        if self.forest is None:
            return findings.withColumn("probability", F.lit(None).cast("double"))
        vector = array_to_vector(finding_features(self.dictionary, self.near, self.path_parts))
        scored = self.forest.transform(findings.withColumn("features", vector))
        return scored.withColumn("probability", F.coalesce(F.get(vector_to_array("chances"), F.lit(1)), F.lit(0.0))).drop(
            "features", "votes", "chances", "verdict"
        )


def covered_share(value: str, dictionary: frozenset[str]) -> float:
    """Share of the characters of ``value`` inside dictionary words of four letters or more, longest words first."""
    covered, text = 0, value.lower()
    start = 0
    while start < len(text):
        longest = min(LONGEST_WORD, len(text) - start)
        size = next((n for n in range(longest, 3, -1) if text[start : start + n] in dictionary), 0)
        covered += size
        start += size or 1
    return covered / max(len(text), 1)


def finding_features(dictionary: frozenset[str], near: list[str], path_parts: list[str]) -> Column:
    """Numbers that describe a finding, from its columns ``value``, ``before``, ``after`` and ``path``."""

    def describe(value: str, before: list[str], after: list[str], path: str) -> list[float]:
        codes = np.frombuffer(value.encode("ascii", "replace"), dtype=np.uint8)
        kinds = CLASSES[np.minimum(codes, 127)]
        pairs = Counter(zip(kinds[:-1].tolist(), kinds[1:].tolist()))
        moves = [pairs[a, b] / max(len(kinds) - 1, 1) for a in range(4) for b in range(4)]
        share = np.unique(codes, return_counts=True)[1] / max(len(codes), 1)
        neighbours, parts = {*before, *after}, set(re.findall("[a-z]+", path.lower()))
        assigned = bool({*before[-1:]} & {"=", ":"}) and re.search(CREDENTIAL, " ".join(before)) is not None
        return [
            float(len(value)),
            float(-(share * np.log2(share)).sum()),
            covered_share(value, dictionary),
            float(assigned),
            *moves,
            *(float(word in neighbours) for word in near),
            *(float(part in parts) for part in path_parts),
        ]

    @F.pandas_udf("array<double>")
    def features(values: pd.Series, before: pd.Series, after: pd.Series, paths: pd.Series) -> pd.Series:
        empty: list[str] = []
        return pd.Series(
            [
                describe(v or "", empty if b is None else b, empty if a is None else a, p or "")
                for v, b, a, p in zip(values, before, after, paths)
            ]
        )

    return features("value", "before", "after", "path")


def train_forest(
    labelled: DataFrame, dictionary: list[str], max_rows: int = 5_000, trees: int = 30, words: int = 40
) -> SecretForest:
    """Train on labelled findings: ``value``, ``before``, ``after``, ``path`` and ``is_secret`` (0/1).

    At most ``max_rows`` findings are used, chosen by a hash.  The ``words``
    most frequent neighbours and path parts among all findings become features.
    """
    usable = labelled.where("value IS NOT NULL AND is_secret IS NOT NULL")

    def frequent(values: Column) -> list[str]:
        ranked = usable.select(F.explode(values).alias("word")).where("word <> ''").groupBy("word").count()
        return [row["word"] for row in ranked.orderBy(F.desc("count"), "word").limit(words).collect()]

    near = frequent(F.array_distinct(F.concat("before", "after")))
    path_parts = frequent(F.array_distinct(F.split(F.lower("path"), "[^a-z]+")))
    known = frozenset(dictionary)
    sample = usable.orderBy(F.xxhash64("value", "path"), "value", "path", "is_secret").limit(max_rows)
    sample = sample.select(
        array_to_vector(finding_features(known, near, path_parts)).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    )
    # A bounded sample fits one partition, and its order then does not depend on the cluster.
    chosen = sample.coalesce(1).collect()
    if not chosen:
        return SecretForest(None, known, near, path_parts)
    rows = sample.sparkSession.createDataFrame(
        chosen, T.StructType(sample.schema.fields)
    ).coalesce(1)
    learner = RandomForestClassifier(
        numTrees=trees, maxDepth=6, seed=7, rawPredictionCol="votes", probabilityCol="chances", predictionCol="verdict"
    )
    return SecretForest(learner.fit(rows), known, near, path_parts)


def scan_secrets(docs: DataFrame, labelled: DataFrame, dictionary: list[str], path: str = "source") -> DataFrame:
    """One row per candidate in ``docs`` (``doc_id``, ``text`` and the column ``path``).

    Columns: ``doc_id``, ``start``, ``end`` (exclusive), ``value`` and
    ``probability`` that it is a secret (null without labelled findings).  A
    document without candidates has no row; of repeated rows each has its own.
    """
    found = docs.select("doc_id", F.col(path).cast("string").alias("path"), F.explode(candidates(F.col("text"))).alias("found"))
    forest = train_forest(labelled, dictionary)
    return forest.score(found.select("doc_id", "path", "found.*")).select(
        "doc_id", "start", "end", "value", "probability"
    )
