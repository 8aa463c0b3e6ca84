"""Feature filling, fitted transforms (clamp, conditional log, scaling) and encoders.

Fitting is one or two wide aggregates over the train rows; the fitted numbers
(a handful per feature) come back to the driver like any model's parameters
and are applied as literals in a single projection, so transforms add no
shuffle.  Every fitted table is also returned as a DataFrame for saving.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from flowgraph.functions import (
    is_finite,
    is_missing,
    log_compress,
    missing_as_empty,
    missing_as_nan,
    zero_if_nonfinite,
    zero_if_null,
)
from flowgraph.operators.ranking import rank_sorted
from flowgraph.sources.folders import staged

INF = float("inf")
LOG_THRESHOLD = 100.0


def feature_array(cols: Sequence[Column | str], policy: str = "none") -> Column:
    """Pack feature columns into ``array<double>``, filling per ``policy``.

    ``null``: null and NaN become 0, infinities stay.  ``nonfinite``: null, NaN
    and infinities become 0.  ``none``: values as they are.
    """
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    fill = {"null": zero_if_null, "nonfinite": zero_if_nonfinite, "none": lambda c: c.cast("double")}[policy]
    return F.array(*[fill(c) for c in cs])


def element(arr: str, i: int) -> Column:
    return F.col(arr)[i]


class InfiniteFeatureError(ValueError):
    pass


def check_finite(df: DataFrame, names: Sequence[str], arr: str = "features") -> None:
    """Raise :class:`InfiniteFeatureError` naming the features that hold ±Infinity."""
    aggs = [F.count_if(F.abs(element(arr, i)) == F.lit(INF)).alias(f"c{i}") for i in range(len(names))]
    row = df.agg(*aggs).first()
    bad = [names[i] for i in range(len(names)) if row[f"c{i}"]]
    if bad:
        raise InfiniteFeatureError(
            f"features hold +/-Infinity under a fill policy that keeps them: {', '.join(bad)}"
        )


# ---------------------------------------------------------------- infinity clamp

CLAMP_SCHEMA = StructType(
    [
        StructField("position", IntegerType()),
        StructField("feature", StringType()),
        StructField("lo1", DoubleType()),
        StructField("hi1", DoubleType()),
        StructField("lo2", DoubleType()),
        StructField("hi2", DoubleType()),
    ]
)


@dataclass
class ClampBounds:
    names: list[str]
    lo1: list[float]
    hi1: list[float]
    lo2: list[float]
    hi2: list[float]

    @classmethod
    def fit(cls, train: DataFrame, names: Sequence[str], arr: str = "features") -> "ClampBounds":
        """Finite train extremes per feature, and the extremes after the train fill."""
        aggs = []
        for i in range(len(names)):
            x = element(arr, i)
            fin = F.when(is_finite(x), x)
            aggs += [
                F.min(fin).alias(f"lo{i}"),
                F.max(fin).alias(f"hi{i}"),
                F.count_if(x == F.lit(INF)).alias(f"pi{i}"),
                F.count_if(x == F.lit(-INF)).alias(f"ni{i}"),
                F.count_if(x.isNull() | F.isnan(x)).alias(f"nn{i}"),
            ]
        row = train.agg(*aggs).first()
        lo1, hi1, lo2, hi2 = [], [], [], []
        for i in range(len(names)):
            lo = row[f"lo{i}"]
            hi = row[f"hi{i}"]
            lo = 0.0 if lo is None else float(lo)
            hi = 0.0 if hi is None else float(hi)
            values = []
            if row[f"lo{i}"] is not None:
                values += [lo, hi]
            if row[f"pi{i}"]:
                values.append(hi)
            if row[f"ni{i}"]:
                values.append(lo)
            if row[f"nn{i}"]:
                values.append(0.0)
            lo1.append(lo)
            hi1.append(hi)
            lo2.append(min(values) if values else 0.0)
            hi2.append(max(values) if values else 0.0)
        return cls(list(names), lo1, hi1, lo2, hi2)

    def apply(self, df: DataFrame, is_train: Column, arr: str = "features") -> DataFrame:
        """+Inf to the high bound, -Inf to the low bound, then null and NaN to 0.

        Train rows use the first pair, all other rows the second.
        """
        out = []
        for i in range(len(self.names)):
            x = element(arr, i)
            lo = F.when(is_train, F.lit(self.lo1[i])).otherwise(F.lit(self.lo2[i]))
            hi = F.when(is_train, F.lit(self.hi1[i])).otherwise(F.lit(self.hi2[i]))
            out.append(
                F.when(x.isNull() | F.isnan(x), F.lit(0.0))
                .when(x == F.lit(INF), hi)
                .when(x == F.lit(-INF), lo)
                .otherwise(x)
            )
        return df.withColumn(arr, F.array(*out))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, self.names[i], self.lo1[i], self.hi1[i], self.lo2[i], self.hi2[i]) for i in range(len(self.names))
        ]
        return spark.createDataFrame(rows, CLAMP_SCHEMA)


# ---------------------------------------------------------------- log + scale

STATS_SCHEMA = StructType(
    [
        StructField("position", IntegerType()),
        StructField("feature", StringType()),
        StructField("train_max", DoubleType()),
        StructField("use_log", BooleanType()),
        StructField("mean", DoubleType()),
        StructField("scale", DoubleType()),
    ]
)


@dataclass
class FeatureScaler:
    """Per-feature conditional log and standardisation fitted on train rows."""

    names: list[str]
    train_max: list[float | None]
    use_log: list[bool]
    mean: list[float]
    scale: list[float]

    @classmethod
    def fit(cls, train: DataFrame, names: Sequence[str], arr: str = "features", threshold: float = LOG_THRESHOLD):
        """Two aggregates: the train maxima decide the log, then moments of the logged values."""
        k = len(names)
        mx = train.agg(*[F.max(element(arr, i)).alias(f"m{i}") for i in range(k)]).first()
        train_max = [None if mx[f"m{i}"] is None else float(mx[f"m{i}"]) for i in range(k)]
        use_log = [m is not None and m > threshold for m in train_max]
        logged = [log_compress(element(arr, i)) if use_log[i] else element(arr, i) for i in range(k)]
        aggs = []
        for i, x in enumerate(logged):
            aggs += [
                F.avg(x).alias(f"a{i}"),
                F.stddev_pop(x).alias(f"s{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
        row = train.agg(*aggs).first()
        mean, scale = [], []
        for i in range(k):
            lo, hi = row[f"lo{i}"], row[f"hi{i}"]
            if lo is None:
                mean.append(0.0)
                scale.append(1.0)
            elif lo == hi:
                # A constant column: its value is the exact mean.
                mean.append(float(lo))
                scale.append(1.0)
            else:
                sd = row[f"s{i}"]
                mean.append(float(row[f"a{i}"]))
                scale.append(1.0 if not sd or sd == 0.0 or math.isnan(sd) else float(sd))
        return cls(list(names), train_max, use_log, mean, scale)

    def log_only(self, df: DataFrame, arr: str = "features") -> DataFrame:
        vals = [log_compress(element(arr, i)) if self.use_log[i] else element(arr, i) for i in range(len(self.names))]
        return df.withColumn(arr, F.array(*vals))

    def apply(self, df: DataFrame, arr: str = "features") -> DataFrame:
        vals = []
        for i in range(len(self.names)):
            x = element(arr, i)
            if self.use_log[i]:
                x = log_compress(x)
            vals.append((x - F.lit(self.mean[i])) / F.lit(self.scale[i]))
        return df.withColumn(arr, F.array(*vals))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, self.names[i], self.train_max[i], self.use_log[i], self.mean[i], self.scale[i])
            for i in range(len(self.names))
        ]
        return spark.createDataFrame(rows, STATS_SCHEMA)

    @classmethod
    def from_table(cls, state: DataFrame) -> "FeatureScaler":
        rows = sorted(state.collect(), key=lambda r: r["position"])
        return cls(
            [r["feature"] for r in rows],
            [r["train_max"] for r in rows],
            [bool(r["use_log"]) for r in rows],
            [float(r["mean"]) for r in rows],
            [float(r["scale"]) for r in rows],
        )


# ---------------------------------------------------------------- ISCX encoders


def filled_share(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Share of train rows where each column holds a value (not null, NaN or a missing token)."""
    aggs = []
    types = dict(train.dtypes)
    for c in columns:
        col = F.col(c)
        if types[c] == "string":
            present = ~is_missing(col)
        else:
            present = col.isNotNull() & ~F.isnan(col.cast("double"))
        aggs.append(F.avg(present.cast("double")).alias(c))
    row = train.agg(*aggs).first()
    spark = train.sparkSession
    rows = [(c, float(row[c]) if row[c] is not None else 0.0) for c in columns]
    return spark.createDataFrame(rows, "column_name string, filled double")


def sparse_columns(shares: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Mark columns filled in at most ``threshold`` of train rows as dropped."""
    return shares.withColumn("dropped", F.col("filled") <= F.lit(threshold))


def one_hot_levels(train: DataFrame, columns: Sequence[str]) -> list[tuple[str, str]]:
    """Sorted distinct train values per column (missing reads as ''), source levels first."""
    out = []
    for c in columns:
        vals = train.select(missing_as_empty(F.col(c)).alias("v")).distinct().orderBy("v")
        out += [(c, r["v"]) for r in vals.collect()]  # each becomes a feature column
    return out


def one_hot_columns(levels: Sequence[tuple[str, str]]) -> list[Column]:
    """One 0/1 indicator column per level; unseen values give all zeros."""
    return [
        (missing_as_empty(F.col(c)) == F.lit(v)).cast("double").alias(f"{c}_{v}") for c, v in levels
    ]


def ordinal_vocabulary(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, its distinct train values ranked 1.. in code-point order (distributed rank)."""
    values = [F.struct(F.lit(c).alias("column_name"), missing_as_nan(F.col(c)).alias("category")) for c in columns]
    if not values:
        return train.sparkSession.createDataFrame([], "column_name string, category string, code long")
    distinct = train.select(F.inline(F.array(*values))).distinct()
    return rank_sorted(distinct, ["column_name"], ["category"], out="code")


def apply_ordinal(df: DataFrame, vocab: DataFrame, columns: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Replace the columns' categories by their train codes (0 when unseen), in columns with ``suffix``.

    Texts are hashed to 128 bits before any shuffle, and each line looks its
    categories up with these keys; the texts themselves are left out.
    """
    if not columns:
        return df

    def key(column: Column) -> Column:
        text = missing_as_nan(column)
        return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))

    keyed = vocab.select("column_name", key(F.col("category")).alias("key"), "code")
    out = df.withColumns({f"_{c}": key(F.col(c)) for c in columns}).drop(*columns)
    for c in columns:
        codes = keyed.where(F.col("column_name") == c).select(F.col("key").alias(f"_{c}"), F.col("code").alias(f"{c}{suffix}"))
        out = out.join(codes, f"_{c}", "left").drop(f"_{c}").withColumn(f"{c}{suffix}", F.coalesce(f"{c}{suffix}", F.lit(0)).cast("long"))
    return out


def payload_length(col: Column) -> Column:
    """Characters of the Base64 text as stored; missing reads as 'nan' (3)."""
    return F.length(missing_as_nan(col)).cast("int")


def feature_drift(values: DataFrame) -> DataFrame:
    """Largest distance between the distributions of train and test values (Kolmogorov-Smirnov).

    ``values`` has ``dataset``, ``feature``, ``value`` (no null or NaN) and
    ``split``.  Lines are first counted per distinct value.  Distinct values are
    then ranked in ranges of values: each task adds up its own range, and the
    totals of the ranges before complete the sums.
    """
    counts = values.groupBy("dataset", "feature", (F.col("value") + 0.0).alias("value")).agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")
    )
    key = ["dataset", "feature"]
    ordered = staged(
        counts.repartitionByRange(*key, "value").withColumn("part", F.spark_partition_id()), "drift-counts"
    )
    parts = ordered.groupBy(*key, "part").agg(F.sum("train").alias("in_train"), F.sum("test").alias("in_test"))
    before = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*key)
    parts = parts.select(
        *key,
        "part",
        F.coalesce(F.sum("in_train").over(before), F.lit(0)).alias("train_before"),
        F.coalesce(F.sum("in_test").over(before), F.lit(0)).alias("test_before"),
        F.sum("in_train").over(whole).alias("train_values"),
        F.sum("in_test").over(whole).alias("test_values"),
    )
    up_to = Window.partitionBy(*key, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ordered.withColumns({"train": F.sum("train").over(up_to), "test": F.sum("test").over(up_to)})
    joined = summed.join(parts, [*key, "part"])
    train = (F.col("train") + F.col("train_before")) / F.nullif("train_values", F.lit(0))
    test = (F.col("test") + F.col("test_before")) / F.nullif("test_values", F.lit(0))
    return joined.groupBy(*key, "train_values", "test_values").agg(F.max(F.abs(train - test)).alias("drift"))
