"""Versioned output folders: every run writes a new one, and a pointer to it comes last.

Earlier versions stay as they are, so a table that was read from one can be
read again after later runs.  A run that stops midway leaves no pointer, and
readers go on with the version before it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from flowgraph.sources.folders import file_names, write_empty_file


class MissingVersion(FileNotFoundError):
    """Nothing has been published yet."""


class VersionedFolder:
    """The versions of one job's outputs below ``root``.

    Pointers are empty files whose names sort by time.  Creating a file is one
    step in every store, so readers see the old version or the new one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def new(self) -> str:
        """The path of a new version, which nobody reads before it is published."""
        return f"{self.root}/versions/{time.time_ns():020d}-{uuid.uuid4().hex}"

    def publish(self, version: str, name: str) -> None:
        """Make ``version`` the latest one for readers of ``name``."""
        write_empty_file(self.spark, f"{self.root}/published/{name}/{time.time_ns():020d}_{version.rsplit('/', 1)[1]}")

    def published(self, name: str) -> list[str]:
        """The paths of all versions published under ``name``, oldest first."""
        pointers = sorted(file_names(self.spark, f"{self.root}/published/{name}"))
        return [f"{self.root}/versions/{pointer.split('_', 1)[1]}" for pointer in pointers]

    def latest(self, name: str) -> str:
        """The path of the version published last under ``name``."""
        versions = self.published(name)
        if not versions:
            raise MissingVersion(f"no version of {name!r} was published below {self.root}")
        return versions[-1]
