"""Readers for the delivered tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CAPTURE_FILES = "capture_files"
CIC_FLOWS = "cic_flows"
ISCX_FLOWS = "iscx_flows"

CIC_DATASETS = ("nb15", "ids2017", "darknet")
ISCX_DATASET = "iscx"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAPTURE_FILES)


def cic_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CIC_FLOWS)


def iscx_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ISCX_FLOWS)
