"""A small in-memory view of the capture manifest used to plan flow-table scans.

The manifest has one row per delivered file.  Collecting it lets the jobs turn
"lines of dataset d" into a ``file_id IN (...)`` filter that reaches the
Parquet scan, and attach per-file facts (dataset, readability) with a map
literal instead of a join against the flow table.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgraph.sources.manifest import file_admission, ingest_files, names_per_file, packet_columns

@dataclass(frozen=True)
class FileInfo:
    file_id: int
    dataset: str
    file_name: str
    delivered_ts: object
    readable: bool
    admitted: bool
    reason: str | None
    packet_header: str | None


class FileCatalog:
    """Per-file facts of the manifest, for planning scans of the flow tables."""

    def __init__(self, manifest: DataFrame):
        named = names_per_file(manifest)
        manifest = manifest.sparkSession.createDataFrame(named.collect(), named.schema)
        adm = file_admission(manifest)
        ing = ingest_files(manifest).drop("dataset")
        pkt = packet_columns(manifest).drop("dataset")
        rows = (
            manifest.select("file_id", "file_name", "delivered_ts")
            .join(adm, "file_id")
            .join(ing, "file_id")
            .join(pkt, "file_id", "left")
            .collect()
        )
        self.files = {
            r["file_id"]: FileInfo(
                r["file_id"],
                r["dataset"],
                r["file_name"],
                r["delivered_ts"],
                bool(r["readable"]),
                bool(r["admitted"]),
                r["reason"],
                r["packet_header"],
            )
            for r in rows
        }

    _cache: dict = {}

    @classmethod
    def for_dir(cls, spark, data_dir: str) -> "FileCatalog":
        """The catalog of ``data_dir``'s manifest, reused while the manifest is unchanged."""
        from flowgraph.sources.tables import capture_files, table_path

        path = table_path(data_dir, "capture_files")
        try:
            stamp = os.stat(path).st_mtime_ns
        except OSError:
            stamp = None
        key = (spark.sparkContext.applicationId, os.path.abspath(path), stamp)
        if stamp is None or key not in cls._cache:
            catalog = cls(capture_files(spark, data_dir))
            if stamp is None:
                return catalog
            cls._cache = {k: v for k, v in cls._cache.items() if k[1] != key[1]}
            cls._cache[key] = catalog
        return cls._cache[key]

    def file_ids(self, datasets: Iterable[str] | None = None, readable_only: bool = False) -> list[int]:
        wanted = set(datasets) if datasets is not None else None
        return sorted(
            f.file_id
            for f in self.files.values()
            if (wanted is None or f.dataset in wanted) and (f.readable or not readable_only)
        )

    def _map(self, values: dict) -> Column:
        if not values:
            return F.create_map()
        return F.create_map(*[F.lit(x) for kv in sorted(values.items()) for x in kv])

    def dataset_of(self, file_id: Column) -> Column:
        return F.element_at(self._map({k: f.dataset for k, f in self.files.items()}), file_id)

    def readable(self, file_id: Column) -> Column:
        return F.coalesce(
            F.element_at(self._map({k: f.readable for k, f in self.files.items()}), file_id), F.lit(False)
        )

    def ordered(self) -> list[FileInfo]:
        """Files in delivery order (delivered time, then file id)."""
        return sorted(self.files.values(), key=lambda f: (f.delivered_ts, f.file_id))
