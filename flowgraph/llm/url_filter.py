"""Filtering web addresses by rules and, where no rule fits, by gradient-boosted trees.

The trees see only the address: its length and depth, the shares of digits and
hyphens, its entropy, its parameters, and how often addresses with the same
host ending were blocked among the labelled ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowgraph.llm.text import lower_ascii
from flowgraph.llm.workspace import Workspace

#: Labels at the end of a host that form its suffix.
SUFFIX_LABELS = 3


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` a host, its subdomains and the paths that start alike: ``example.net/en/``."""

    place: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``place`` and ``verdict``; null where none does."""
    fitting = F.lit(None).cast("struct<place:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.place)):
        name, slash, rest = rule.place.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        value = F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(fits, value).otherwise(fitting)
    return fitting


def _share(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    letters = F.split(text, "")
    counts = F.transform(
        F.array_distinct(letters),
        lambda letter: F.size(F.filter(letters, lambda other: other == letter)) / F.size(letters),
    )
    return F.aggregate(counts, F.lit(0.0), lambda total, share: total - share * F.log2(share))


def host_suffix(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - SUFFIX_LABELS + 1, F.lit(1)), SUFFIX_LABELS), ".")


def lexical_features(url: Column, suffix_share: Column, suffix_count: Column) -> Column:
    """The numbers that the trees see, as an array."""
    host, path = url_host(url), url_path(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    values = [
        F.length(url),
        F.length(host),
        F.length(path),
        F.size(F.array_remove(F.split(path, "/"), "")),
        F.size(F.split(host, r"\.")),
        _share(url, "[^0-9]"),
        _share(host, "[^-]"),
        _share(host, "[^0-9]"),
        _entropy(host),
        F.size(F.array_remove(F.split(query, "&"), "")),
        F.length(query),
        suffix_share,
        suffix_count,
    ]
    return F.array(*[F.coalesce(value.cast("double"), F.lit(0.0)) for value in values])


@dataclass
class UrlModel:
    """The trained trees and the suffix statistics of the labelled addresses."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    base: float

    def score(self, pages: DataFrame) -> DataFrame:
        """``pages`` (with a column ``url``) with ``block_probability``; a null address is an empty one.

        Trees trained on nothing give null.
        """
        if self.trees is None:
            return pages.withColumn("block_probability", F.lit(None).cast("double"))
        url = F.coalesce(F.col("url"), F.lit(""))
        joined = pages.withColumn("suffix", host_suffix(url_host(url))).join(self.suffixes, "suffix", "left")
        share = (F.coalesce("blocked", F.lit(0)) + self.base) / (F.coalesce("seen", F.lit(0)) + 1)
        features = array_to_vector(lexical_features(url, share, F.log1p(F.coalesce("seen", F.lit(0)))))
        scored = self.trees.transform(joined.withColumn("features", features))
        return scored.withColumn("block_probability", F.coalesce(F.get(vector_to_array("chances"), F.lit(1)), F.lit(0.0))).drop(
            "suffix", "blocked", "seen", "features", "votes", "chances", "guess"
        )


def train_url_model(labelled: DataFrame, max_rows: int = 5_000, trees: int = 12) -> UrlModel:
    """Train on labelled addresses: ``url`` and ``blocked`` (0/1).

    Suffix statistics count all labelled addresses; an address does not count
    for its own features.  The trees are fitted on at most ``max_rows`` of them,
    chosen by a hash.  Half of these are shown as if their suffix were new, so
    that the trees also learn to judge unknown hosts.
    """
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", F.col("blocked").cast("int"))
    rows = rows.withColumn("suffix", host_suffix(url_host(F.col("url"))))
    suffixes = rows.groupBy("suffix").agg(F.sum("blocked").alias("blocked"), F.count("*").alias("seen"))
    # Written, so that joins know its size and a small one is broadcast before any page is shuffled.
    suffixes = Workspace(labelled.sparkSession, "url-filter").keep(suffixes, "suffixes")
    base = rows.agg(F.avg("blocked")).first()[0] or 0.0
    sample = rows.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_rows).withColumnRenamed("blocked", "label")
    known = F.pmod(F.xxhash64(F.lit(1), "url"), F.lit(2))
    others, blocked = known * (F.col("seen") - 1), known * (F.col("blocked") - F.col("label"))
    features = lexical_features(F.col("url"), (blocked + base) / (others + 1), F.log1p(others))
    sample = sample.join(suffixes, "suffix").select(
        array_to_vector(features).alias("features"), F.col("label").cast("double").alias("label"), "url"
    )
    # A bounded sample fits one partition, and its order then does not depend on the cluster.
    ordered = sorted(sample.collect(), key=lambda row: (row["url"], row["label"]))
    if not ordered:
        return UrlModel(None, suffixes, base)
    local = sample.sparkSession.createDataFrame(ordered, T.StructType(sample.schema.fields)).coalesce(1)
    learner = GBTClassifier(maxIter=trees, maxDepth=4, seed=7, predictionCol="guess")
    learner = learner.setRawPredictionCol("votes").setProbabilityCol("chances")
    return UrlModel(learner.fit(local), suffixes, base)


def filter_urls(pages: DataFrame, rules: list[UrlRule], model: UrlModel, threshold: float = 0.5) -> DataFrame:
    """Judge ``pages`` (``page_id``, ``url``): the longest fitting rule decides, else the trees.

    Without labelled addresses, the trees allow all.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or
    ``block``) and ``block_probability``.
    """
    scored = model.score(pages.select("page_id", "url"))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = scored.select("page_id", host.alias("host"), path.alias("path"), "block_probability")
    judged = judged.withColumn("fitting", longest_rule(F.col("host"), F.col("path"), rules))
    guess = F.when(F.col("block_probability") >= threshold, "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("fitting.place").alias("rule"),
        F.coalesce("fitting.verdict", guess).alias("verdict"),
        "block_probability",
    )
