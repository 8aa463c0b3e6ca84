"""The capture manifest: header names, file admission, packet columns and ISCX day order.

The manifest has one row per delivered file, so everything here works on a
table whose size is the number of files, never the number of flow lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowgraph.functions.text import strip_space
from flowgraph.sources.tables import CIC_DATASETS, ISCX_DATASET

# Endpoint header aliases mapped to one spelling.
ENDPOINT_ALIASES = {
    "Source IP": "Src IP",
    "Destination IP": "Dst IP",
    "Source Port": "Src Port",
    "Destination Port": "Dst Port",
}

# Headers that may carry the forward-packet count, in order of preference.
PACKET_HEADERS = ("Total Fwd Packets", "Total Fwd Packet", "Tot Fwd Pkts", "Fwd Packets")
# IDS2017 exports also use this spelling, tried last.
PACKET_HEADERS_IDS2017_EXTRA = ("Total Fwd Pkts",)

CIC_REQUIRED = (("no_timestamp", ("Timestamp",)), ("no_endpoint", ("Src IP", "Dst IP")), ("no_label", ("Label",)))
ISCX_REQUIRED = (
    ("no_time", ("startDateTime", "stopDateTime")),
    ("no_endpoint", ("source", "destination")),
    ("no_label", ("Label",)),
)

ISCX_SPLIT_SIZES = (("train", 4), ("val", 1), ("test", 1))


def is_csv(file_name) -> F.Column:
    return F.lower(file_name).endswith(".csv")


def header_names(manifest: DataFrame) -> DataFrame:
    """One row per file and header position: raw name, normalised name and whether jobs keep it."""
    pos = manifest.select("file_id", "dataset", F.posexplode("header").alias("position", "raw_name"))
    trimmed = strip_space(F.col("raw_name"))
    alias = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in ENDPOINT_ALIASES.items() for x in kv]), trimmed),
        trimmed,
    )
    named = pos.withColumn("base", alias)
    earlier = Window.partitionBy("file_id", "base").orderBy("position")
    dup = F.row_number().over(earlier) - 1
    named = named.withColumn(
        "name", F.when(dup == 0, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("."), dup.cast("string")))
    )
    kept = ~((F.col("name") == "Label.1") | ((F.col("dataset") == ISCX_DATASET) & (F.col("name") == "generated")))
    return named.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        "raw_name",
        "name",
        kept.alias("kept"),
    )


def names_per_file(manifest: DataFrame) -> DataFrame:
    """The manifest with ``names``: the set of normalised header names of each file."""
    if "names" in manifest.columns:
        return manifest
    names = header_names(manifest).groupBy("file_id").agg(F.collect_set("name").alias("names"))
    return manifest.join(names, "file_id", "left").withColumn(
        "names", F.coalesce(F.col("names"), F.array().cast("array<string>"))
    )


def _first_missing(required) -> F.Column:
    reason = F.lit(None).cast("string")
    for code, cols in reversed(required):
        lacks = F.lit(False)
        for c in cols:
            lacks = lacks | ~F.array_contains(F.col("names"), c)
        reason = F.when(lacks, F.lit(code)).otherwise(reason)
    return reason


def file_admission(manifest: DataFrame) -> DataFrame:
    """Whether each delivered file can be read, with the first reason it cannot."""
    files = names_per_file(manifest)
    reason = (
        F.when(~is_csv(F.col("file_name")), F.lit("not_csv"))
        .when(F.col("dataset").isin(*CIC_DATASETS), _first_missing(CIC_REQUIRED))
        .when(F.col("dataset") == ISCX_DATASET, _first_missing(ISCX_REQUIRED))
    )
    return files.select(
        "file_id", "dataset", reason.isNull().alias("admitted"), reason.alias("reason")
    )


def ingest_files(manifest: DataFrame) -> DataFrame:
    """Files whose lines the ingest rules read.

    Every file must be a CSV; IDS2017 files without a ``Timestamp`` column are
    skipped whole, as their flows cannot be placed in time.
    """
    files = names_per_file(manifest)
    readable = is_csv(F.col("file_name")) & (
        (F.col("dataset") != "ids2017") | F.array_contains(F.col("names"), "Timestamp")
    )
    return files.select("file_id", "dataset", readable.alias("readable"))


def packet_columns(manifest: DataFrame) -> DataFrame:
    """Per CIC-layout file, the header that supplies the forward-packet count (null if none)."""
    files = names_per_file(manifest).filter(F.col("dataset").isin(*CIC_DATASETS))
    choice = F.lit(None).cast("string")
    candidates = [(c, F.lit(True)) for c in PACKET_HEADERS] + [
        (c, F.col("dataset") == "ids2017") for c in PACKET_HEADERS_IDS2017_EXTRA
    ]
    for name, allowed in reversed(candidates):
        choice = F.when(allowed & F.array_contains(F.col("names"), name), F.lit(name)).otherwise(choice)
    return files.select("file_id", "dataset", choice.alias("packet_header"))


def iscx_file_order(manifest: DataFrame, min_files: int = 6) -> DataFrame:
    """Order the ISCX CSV files by capture day and assign 4/1/1 files to train/val/test.

    The day is the number right after the first ``Jun`` in the base name; files
    without one sort last; ties go by base name.  Files beyond the sixth are
    ``ignored``.  Fewer than ``min_files`` CSV files raises ``ValueError``.
    """
    files = manifest.filter((F.col("dataset") == ISCX_DATASET) & is_csv(F.col("file_name")))
    base = F.regexp_extract(F.col("file_name"), r"([^/]*)$", 1)
    day_text = F.regexp_extract(base, r"^(?:(?!Jun).)*Jun(\d{1,2})", 1)
    files = files.select(
        "file_id",
        "file_name",
        base.alias("base_name"),
        F.when(day_text != "", day_text.cast("int")).alias("day"),
    )
    count = files.count()
    if count < min_files:
        raise ValueError(f"ISCX job needs at least {min_files} CSV day files, found {count}")
    order = Window.orderBy(F.col("day").asc_nulls_last(), F.col("base_name"), F.col("file_id"))
    ranked = files.withColumn("file_rank", F.row_number().over(order).cast("int"))
    split = F.lit("ignored")
    upper = sum(n for _, n in ISCX_SPLIT_SIZES)
    for name, n in reversed(ISCX_SPLIT_SIZES):
        split = F.when(F.col("file_rank") <= upper, F.lit(name)).otherwise(split)
        upper -= n
    return ranked.select("file_id", "file_name", "day", "file_rank", split.alias("split"))
