"""Working with folders of written tables, in whatever store Spark writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flowgraph.session import output_path


def _resolve(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    target, fs = _resolve(spark, path)
    fs.delete(target, True)


def finished_tables(spark: SparkSession, path: str) -> list[str]:
    """Names of the tables directly below ``path`` whose write was completed."""
    target, fs = _resolve(spark, path)
    if not fs.exists(target):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [status.getPath().getName() for status in fs.listStatus(target) if status.isDirectory()]
    return sorted(name for name in names if fs.exists(hadoop_path(f"{path}/{name}/_SUCCESS")))


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly below ``path``; none if there is no such folder."""
    target, fs = _resolve(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(target) if status.isFile()] if fs.exists(target) else []


def is_file(spark: SparkSession, path: str) -> bool:
    target, fs = _resolve(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isFile()


def write_empty_file(spark: SparkSession, path: str) -> None:
    """Create a file; fails if it exists."""
    target, fs = _resolve(spark, path)
    fs.create(target, False).close()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of its own and continue from the files.

    The plan before is then computed once, and joins know the table's real
    size: Spark broadcasts it while it is small and shuffles it when it is not.
    """
    spark = df.sparkSession
    path = output_path(spark, "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
