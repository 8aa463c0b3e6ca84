"""Helpers shared by the dataset jobs: writing outputs and reading them back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet to the new folder ``path``."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a stage's output and continue from the written files (cuts the lineage)."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def feature_names_table(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, feature string")


def join_path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)


def split_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("split").agg(F.countDistinct("snapshot_ts").alias("graphs"))
