"""Toxicity in several categories, with a chain of linear classifiers.

Categories are predicted one after the other.  Each classifier is a logistic
regression over the words of a text, their first letters (many languages inflect
a word's end) and the probabilities of the categories before it, so that a later, wider category can build on earlier
ones.  For training, those probabilities come from models that did not see the
text (out-of-fold), as they do when new texts are scored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowgraph.llm.workspace import Workspace

#: Runs of letters; digits and marks around a word do not hide it.
WORD = re.compile(r"[^\W\d_]+")
#: Numbers of first letters that stand for a word's stem.
STEMS = (3, 4, 5)


def text_traits(text: str) -> set[str]:
    """The words of ``text`` in lower case and their stems, which end in ``*``."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({word[:size] + "*" for word in words if len(word) > size} for size in STEMS))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last one is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ weights[:-1] + weights[-1])


@dataclass
class ClassifierChain:
    categories: list[str]
    vocabulary: dict[str, int]
    weights: list[np.ndarray]

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probability of each category, one row per text."""
        x = np.zeros((len(texts), len(self.vocabulary)))
        known = self.vocabulary.keys()
        for row, text in enumerate(texts):
            x[row, [self.vocabulary[trait] for trait in known & text_traits(text)]] = 1
        for weights in self.weights:
            x = np.hstack([x, _predict(x, weights)[:, None]])
        return x[:, len(self.vocabulary) :]


def _telling_traits(rows: DataFrame, categories: list[str], count: int) -> list[str]:
    """The traits whose presence depends most on a category, by the chi-squared statistic."""
    totals = rows.agg(F.count("*"), *[F.sum(name) for name in categories]).first()
    present = (
        rows.select(F.explode("traits").alias("trait"), *categories)
        .groupBy("trait")
        .agg(F.count("*").alias("n"), *[F.sum(name).alias(name) for name in categories])
        .where("n >= 3")
    )
    total = totals[0]

    def dependence(name: str, positive: int) -> Column:
        n, both = F.col("n").cast("double"), F.col(name).cast("double")
        expected = n * positive / total
        spread = expected * (total - n) / total * (total - positive) / total
        return F.when(spread > 0, (both - expected) ** 2 / spread).otherwise(0.0)

    scores = [dependence(name, positive or 0) for name, positive in zip(categories, totals[1:])]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    ranked = present.select("trait", best.alias("score")).orderBy(F.desc("score"), "trait").limit(count)
    return [row["trait"] for row in ranked.collect()]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _traits(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(text_traits(text)) for text in texts])


def train_chain(
    labelled: DataFrame,
    categories: list[str],
    max_rows: int = 10_000,
    max_traits: int = 250,
    folds: int = 4,
) -> ClassifierChain:
    """Train on ``labelled``: ``text`` and a 0/1 column for each of ``categories``, in the order of the chain.

    About ``max_rows`` rows are used, chosen by a hash of their text, and the
    ``max_traits`` most telling words and stems in them.  Rows with a null text
    or label are left out.
    """
    complete = reduce(Column.__and__, [F.col(name).isNotNull() for name in ["text", *categories]])
    usable = labelled.where(complete)
    share = max_rows / max(usable.count(), 1)
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    work = Workspace(labelled.sparkSession, "toxicity")
    sample = work.keep(
        sample.select(
            F.xxhash64("text").alias("order"),
            _traits("text").alias("traits"),
            *[F.col(name).cast("int").alias(name) for name in categories],
        ),
        "labelled",
    )
    vocabulary = {trait: i for i, trait in enumerate(_telling_traits(sample, categories, max_traits))}
    known = F.array_intersect("traits", F.array(*map(F.lit, vocabulary)).cast("array<string>"))
    rows = sample.select(known.alias("known"), "order", *categories).collect()
    rows.sort(key=lambda row: (row["order"], *(row[name] for name in categories)))
    work.drop("labelled")

    x = np.zeros((len(rows), len(vocabulary)))
    for i, row in enumerate(rows):
        x[i, [vocabulary[trait] for trait in row["known"]]] = 1
    fold = np.arange(len(rows)) % folds
    weights = []
    for name in categories:
        y = np.array([row[name] for row in rows], dtype=float)
        unseen = np.zeros(len(rows))
        for part in range(folds):
            held = fold == part
            unseen[held] = _predict(x[held], fit_logistic(x[~held], y[~held]))
        weights.append(fit_logistic(x, y))
        x = np.hstack([x, unseen[:, None]])
    return ClassifierChain(categories, vocabulary, weights)


def category_probabilities(text: Column, chain: ClassifierChain) -> Column:
    """Probability of each category of ``chain``, in its order; a null text is an empty one."""

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(list(chain.predict([text or "" for text in texts])))

    return score(text)


def score_toxicity(docs: DataFrame, labelled: DataFrame, categories: list[str], **options: int) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``probabilities`` by category."""
    chain = train_chain(labelled, categories, **options)
    scores = docs.select("doc_id", category_probabilities(F.col("text"), chain).alias("scores"))
    named = F.struct(*[F.get("scores", F.lit(i)).alias(name) for i, name in enumerate(categories)])
    return scores.select("doc_id", named.alias("probabilities"))
