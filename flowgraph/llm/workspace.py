"""Working tables of one job, written to the folder that all executors share.

Writing a stage and reading it back cuts the lineage: a lost executor repeats
one stage, not the whole job.  Every job gets a new folder, so jobs never see
each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flowgraph.session import output_path


class Workspace:
    """A new folder below the session's output folder, and the tables kept in it."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = output_path(spark, "llm", f"{job}-{uuid.uuid4().hex}")
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and continue from the written files."""
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(self.path(name))
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables of this workspace that no later plan reads."""
        for name in names:
            if name in self._made:
                delete_folder(self.spark, self.path(name))
                self._made.discard(name)


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    target, fs = _file_system(spark, path)
    fs.delete(target, True)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the tables below ``path`` whose write was completed."""
    target, fs = _file_system(spark, path)
    if not fs.exists(target):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [status.getPath().getName() for status in fs.listStatus(target) if status.isDirectory()]
    return sorted(name for name in names if fs.exists(hadoop_path(f"{path}/{name}/_SUCCESS")))
