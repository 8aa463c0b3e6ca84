"""Daily dataset releases: every day of deliveries gives a dataset a new, lasting version.

A release holds all clean lines that had arrived by the end of its day, split
chronologically by the snapshots it then knows.  Lines are stored once, under
the day they arrived, and a release adds only the two times that bound its
splits, so a year of releases takes little more room than the last one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.functions import floor_time
from flowgraph.operators import snapshots as snap
from flowgraph.operators import splits as sp
from flowgraph.operators.ingest import CIC_CLEAN_COLUMNS, CicIngest
from flowgraph.plans.common import write_and_read, write_table
from flowgraph.session import job_dir
from flowgraph.sources.catalog import FileCatalog
from flowgraph.sources.tables import cic_flows
from flowgraph.sources.versions import VersionedFolder

DAY_SECONDS = 86_400
RELEASE = ["dataset", "release_day"]


def _split_at(prefix: str = "") -> F.Column:
    """The split of ``snapshot_ts`` in the release whose bounds are ``{prefix}val_start`` and ``{prefix}test_start``."""
    val, test = F.col(f"{prefix}val_start"), F.col(f"{prefix}test_start")
    return (
        F.when(F.col("snapshot_ts") < F.coalesce(val, test), F.lit(sp.TRAIN))
        .when(F.col("snapshot_ts") < test, F.lit(sp.VAL))
        .otherwise(F.lit(sp.TEST))
    )


class ReleaseFolder:
    """The releases of all CIC datasets below one folder.

    A run writes the lines of all days that are not released yet and the
    releases of these days, and publishes them together at its end.  A run that
    stops midway therefore leaves the last complete release current, and the
    next one starts from there.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, root)

    def _stored(self, table: str) -> DataFrame | None:
        parts = [self.spark.read.parquet(f"{path}/{table}") for path in self.versions.published("releases")]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def update(self, lines: DataFrame) -> None:
        """Release every day of ``lines`` on which lines of a dataset arrived and that has no release yet.

        ``lines`` has ``dataset``, ``snapshot_ts`` and ``ingest_ts``; its other
        columns are stored with them.  Lines of released days are passed over:
        a release never changes.
        """
        released, seen = self._stored("releases"), self._stored("arrivals")
        lines = lines.withColumn("release_day", floor_time(F.col("ingest_ts"), DAY_SECONDS))
        if released is not None:
            lines = lines.join(released.select(*RELEASE), RELEASE, "left_anti")
        version = self.versions.new()
        # A text names the day's folder, so that reading a release skips the days after it.
        dated = lines.withColumn("arrival_day", F.date_format("release_day", "yyyy-MM-dd"))
        write_table(dated, f"{version}/flows", ["dataset", "arrival_day"])
        flows = self.spark.read.schema(dated.schema).parquet(f"{version}/flows")
        arrivals = flows.groupBy(*RELEASE, "snapshot_ts").agg(F.count("*").alias("flows"))
        arrivals = write_and_read(self.spark, arrivals, f"{version}/arrivals")
        if arrivals.isEmpty():
            return
        days = arrivals.select(*RELEASE).distinct()
        known = arrivals if seen is None else seen.unionByName(arrivals)
        releases = write_and_read(self.spark, self._bounds(days, known), f"{version}/releases")
        before = releases if released is None else released.unionByName(releases)
        write_table(self._history(releases, before, known), f"{version}/history")
        self.versions.publish(version, "releases")

    @staticmethod
    def _bounds(days: DataFrame, arrivals: DataFrame) -> DataFrame:
        """The first val and the first test snapshot of each release in ``days``."""
        first = arrivals.groupBy("dataset", "snapshot_ts").agg(F.min("release_day").alias("_first"))
        # One row per day of deliveries: a small table, whatever the number of lines.
        held = first.join(F.broadcast(days), "dataset").where("_first <= release_day")
        held = held.select(F.struct(*RELEASE).alias("release"), "snapshot_ts")
        split = sp.chronological_split(snap.snapshot_sequence(held, "release"), key="release")
        starts = [F.min(F.when(F.col("split") == name, F.col("snapshot_ts"))).alias(f"{name}_start") for name in (sp.VAL, sp.TEST)]
        return split.groupBy("release").agg(*starts).select("release.*", "val_start", "test_start")

    @staticmethod
    def _history(releases: DataFrame, every: DataFrame, arrivals: DataFrame) -> DataFrame:
        """Flows of each of the ``releases`` by split, new ones and those that changed their split."""
        earlier = every.select("dataset", *[F.col(c).alias(f"old_{c}") for c in ("release_day", "val_start", "test_start")])
        previous = releases.select(*RELEASE).join(earlier, "dataset").where("old_release_day < release_day")
        last = F.max_by(F.struct("old_release_day", "old_val_start", "old_test_start"), "old_release_day")
        previous = previous.groupBy(*RELEASE).agg(last.alias("_old")).select(*RELEASE, "_old.*")
        bounds = releases.join(previous, RELEASE, "left")
        counts = arrivals.withColumnRenamed("release_day", "_day").join(F.broadcast(bounds), "dataset").where("_day <= release_day")
        moved = (F.col("_day") <= F.col("old_release_day")) & (_split_at() != _split_at("old_"))

        def flows(which: F.Column, name: str) -> F.Column:
            return F.sum(F.when(which, F.col("flows")).otherwise(0)).alias(name)

        return counts.groupBy(*RELEASE).agg(
            F.sum("flows").alias("flows"),
            *[flows(_split_at() == name, f"{name}_flows") for name in sp.SPLITS],
            flows(F.col("_day") == F.col("release_day"), "new_flows"),
            flows(moved, "moved_flows"),
        )

    def history(self) -> DataFrame:
        """One row per release, as it was written with it."""
        stored = self._stored("history")
        if stored is not None:
            return stored
        counts = ["flows", *[f"{name}_flows" for name in sp.SPLITS], "new_flows", "moved_flows"]
        schema = ", ".join(["dataset string", "release_day timestamp_ntz", *[f"{name} bigint" for name in counts]])
        return self.spark.createDataFrame([], schema)

    def read(self, dataset: str, day: dt.date) -> DataFrame:
        """The lines of one release with their ``split`` in it."""
        bounds = (F.col("dataset") == dataset) & (F.col("release_day") == F.lit(dt.datetime(day.year, day.month, day.day)))
        releases = self._stored("releases")
        found = releases.where(bounds).first() if releases is not None else None
        if found is None:
            raise LookupError(f"{dataset} has no release of {day}")
        lines = self._stored("flows").where((F.col("dataset") == dataset) & (F.col("arrival_day") <= F.lit(day.isoformat())))
        starts = {name: F.lit(found[name]).cast("timestamp_ntz") for name in ("val_start", "test_start")}
        return lines.withColumns(starts).withColumn("split", _split_at()).drop("release_day", "arrival_day", *starts)


def release_folder(spark: SparkSession, data_dir: str) -> ReleaseFolder:
    return ReleaseFolder(spark, job_dir(spark, data_dir, "releases"))


def dataset_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release every day of CIC deliveries that has none yet; returns all releases' sizes and how lines moved between splits."""
    ingest = CicIngest(cic_flows(spark, data_dir), FileCatalog.for_dir(spark, data_dir))
    # Class ids depend on all deliveries, so a release keeps the class texts.
    columns = [name for name in CIC_CLEAN_COLUMNS if name != "label_id"]
    folder = release_folder(spark, data_dir)
    folder.update(ingest.accepted.select(*columns, "src_port", "ingest_ts", *ingest.features))
    return folder.history()
