"""Raw CSV exports, read by column name into the shape of the flow tables.

The exporters agree neither on the order nor on the spelling of their columns.
Names are normalised as in the capture manifest, and every value is looked up by name.
The result is a folder with ``capture_files``, ``cic_flows`` and ``iscx_flows``
from which all dataset jobs can start.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.functions.text import is_missing
from flowgraph.sources.folders import staged
from flowgraph.sources.manifest import file_admission, header_names, packet_columns
from flowgraph.sources.tables import CIC_DATASETS, CIC_FLOWS, ISCX_DATASET, ISCX_FLOWS, table_path

# Columns of the CIC-layout table, their type and the header names that may supply them.
CIC_COLUMNS = {
    "flow_id": ("string", "Flow ID"),
    "src_ip": ("string", "Src IP"),
    "src_port": ("string", "Src Port"),
    "dst_ip": ("string", "Dst IP"),
    "dst_port": ("bigint", "Dst Port"),
    "protocol": ("int", "Protocol"),
    "ts_text": ("string", "Timestamp"),
    "flow_duration": ("double", "Flow Duration"),
    "tot_fwd_pkts": ("double",),  # see packet_columns
    "tot_bwd_pkts": ("double", "Tot Bwd Pkts", "Total Backward Packets"),
    "totlen_fwd_pkts": ("double", "TotLen Fwd Pkts", "Total Length of Fwd Packets"),
    "totlen_bwd_pkts": ("double", "TotLen Bwd Pkts", "Total Length of Bwd Packets"),
    "flow_byts_s": ("double", "Flow Byts/s", "Flow Bytes/s"),
    "flow_pkts_s": ("double", "Flow Pkts/s", "Flow Packets/s"),
    "fwd_pkt_len_mean": ("double", "Fwd Pkt Len Mean", "Fwd Packet Length Mean"),
    "bwd_pkt_len_mean": ("double", "Bwd Pkt Len Mean", "Bwd Packet Length Mean"),
    "flow_iat_mean": ("double", "Flow IAT Mean"),
    "syn_flag_cnt": ("double", "SYN Flag Cnt", "SYN Flag Count"),
    "init_fwd_win_byts": ("double", "Init Fwd Win Byts", "Init_Win_bytes_forward"),
    "label": ("string", "Label"),
    "label_2": ("string", "Label.1"),
}
ISCX_COLUMNS = {
    "generated": ("string", "generated"),
    "app_name": ("string", "appName"),
    "total_source_bytes": ("double", "totalSourceBytes"),
    "total_destination_bytes": ("double", "totalDestinationBytes"),
    "total_destination_packets": ("double", "totalDestinationPackets"),
    "total_source_packets": ("double", "totalSourcePackets"),
    "source_payload_b64": ("string", "sourcePayloadAsBase64"),
    "source_payload_utf": ("string", "sourcePayloadAsUTF"),
    "destination_payload_b64": ("string", "destinationPayloadAsBase64"),
    "destination_payload_utf": ("string", "destinationPayloadAsUTF"),
    "direction": ("string", "direction"),
    "source_tcp_flags": ("string", "sourceTCPFlagsDescription"),
    "destination_tcp_flags": ("string", "destinationTCPFlagsDescription"),
    "source": ("string", "source"),
    "destination": ("string", "destination"),
    "protocol_name": ("string", "protocolName"),
    "source_port": ("bigint", "sourcePort"),
    "destination_port": ("bigint", "destinationPort"),
    "start_text": ("string", "startDateTime"),
    "stop_text": ("string", "stopDateTime"),
    "tcp_urg_count": ("double", "tcpUrgCount"),
    "ttl_mean": ("double", "ttlMean"),
    "label": ("string", "Label"),
}

# Stand for a carriage return inside a field, and for the first sign itself, while records are cut.
_SIGN = "\ue000"
_RETURN, _SELF = _SIGN + "r", _SIGN + "s"


def csv_records(content: str) -> Iterator[list[str]]:
    """The records of a CSV text, header first; empty lines are no records."""
    csv.field_size_limit(sys.maxsize)
    marked = re.sub("\r(?!\n)", _RETURN, content.replace(_SIGN, _SELF))
    for fields in csv.reader(line.group() for line in re.finditer("[^\n]*\n|[^\n]+", marked)):
        if fields:
            yield [field.replace(_RETURN, "\r").replace(_SELF, _SIGN) if _SIGN in field else field for field in fields]


def cut_records(files: DataFrame) -> DataFrame:
    """``file_id``, ``record_no`` (0 for the header) and ``fields`` of every record of ``files`` (``file_id``, ``content``).

    A file is one value here; see :func:`import_csv_folder` for large ones.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                rows = []
                for number, fields in enumerate(csv_records(content or "")):
                    rows.append((file_id, number, fields))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=["file_id", "record_no", "fields"])
                        rows = []
                yield pd.DataFrame(rows, columns=["file_id", "record_no", "fields"])

    return files.select("file_id", "content").mapInPandas(cut, "file_id long, record_no long, fields array<string>")


def folder_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """As :func:`cut_records`, for the files below the folder ``path``, whatever their size.

    Spark's multi-line CSV reader goes through a file record by record and never
    holds it whole.  It is asked for one column only, so that it hands over the
    text of each longer record.  The lines of one file must end alike.
    """
    reader = spark.read.schema("first string, record string").option("columnNameOfCorruptRecord", "record")
    reader = reader.option("multiLine", True).option("quote", '"').option("escape", '"').option("encoding", encoding)
    found = reader.option("recursiveFileLookup", "true").csv(path).select(
        _folder_file_id().alias("file_id"),
        F.coalesce("record", "first", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("place"),
    )
    found = staged(found, "csv-texts")
    starts = found.groupBy("file_id").agg(F.min("place").alias("start"))

    @F.pandas_udf("array<string>")
    def split_fields(texts: pd.Series) -> pd.Series:
        return pd.Series([next(csv_records(text), [""]) for text in texts])

    return found.join(starts, "file_id").select(
        "file_id", (F.col("place") - F.col("start")).alias("record_no"), split_fields("text").alias("fields")
    )


def _folder_file_id() -> Column:
    return F.abs(F.xxhash64("_metadata.file_path"))


def _field(name: Column | str) -> Column:
    """The record's field under ``name``; null where the file or the record lacks it."""
    return F.get("fields", F.array_position("names", name) - 1)


def _typed(records: DataFrame, columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """One column for each of ``columns``, looked up by name; missing tokens and unreadable numbers are null."""
    found = {
        column: F.coalesce(*map(_field, names)) if names else _field(F.col("packet_header"))
        for column, (_, *names) in columns.items()
    }
    texts = records.select("file_id", F.col("record_no").alias("line_no"), *[v.alias(k) for k, v in found.items()])
    values = []
    for column, (kind, *_) in columns.items():
        text = F.when(~is_missing(F.col(column)), F.col(column))
        values.append((text if kind == "string" else F.trim(text).try_cast(kind)).alias(column))
    return texts.select("file_id", "line_no", *values)


def import_csv_files(files: DataFrame, out_dir: str) -> str:
    """Write the flow tables of ``files`` to ``out_dir`` and return it.

    ``files`` has ``file_id``, ``dataset``, ``file_name``, ``delivered_ts`` and
    ``content``.  Besides the three flow tables, ``refused_files`` and
    ``rejected_records`` (with more fields than the header) say what was left
    out and why.
    """
    return _write_tables(files.drop("content"), cut_records(files), out_dir)


def import_csv_folder(spark: SparkSession, path: str, out_dir: str, dataset: str, encoding: str = "UTF-8") -> str:
    """As :func:`import_csv_files`, for all files of one dataset below the folder ``path``.

    Files are numbered by their paths.  Spark passes over empty ones.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.select(  # their contents are not read here
        _folder_file_id().alias("file_id"),
        F.lit(dataset).alias("dataset"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("modificationTime").alias("delivered_ts"),
    )
    return _write_tables(files, folder_records(spark, path, encoding), out_dir)


def _write_tables(files: DataFrame, records: DataFrame, out_dir: str) -> str:
    records = staged(records, "csv-records")
    headers = records.where("record_no = 0").select("file_id", F.col("fields").alias("header"))
    manifest = files.join(headers, "file_id", "left")
    manifest = staged(
        manifest.withColumn("header", F.coalesce("header", F.array().cast("array<string>"))), "csv-manifest"
    )
    admission = staged(file_admission(manifest), "csv-admission")
    named = F.struct("position", "name")
    names = header_names(manifest).groupBy("file_id").agg(F.sort_array(F.collect_list(named))["name"].alias("names"))
    layout = staged(
        admission.where("admitted")
        .join(names, "file_id")
        .join(packet_columns(manifest).select("file_id", "packet_header"), "file_id", "left"),
        "csv-layout",
    )
    lines = records.where("record_no > 0").join(layout.drop("admitted", "reason"), "file_id")
    fits = F.size("fields") <= F.size("names")

    manifest.write.parquet(table_path(out_dir, "capture_files"))
    admission.where("NOT admitted").select("file_id", "reason").write.parquet(table_path(out_dir, "refused_files"))
    lines.where(~fits).select("file_id", "record_no", F.lit("too_many_fields").alias("reason")).write.parquet(
        table_path(out_dir, "rejected_records")
    )
    cic = lines.where(fits & F.col("dataset").isin(*CIC_DATASETS))
    _typed(cic, CIC_COLUMNS).write.parquet(table_path(out_dir, CIC_FLOWS))
    iscx = lines.where(fits & (F.col("dataset") == ISCX_DATASET))
    _typed(iscx, ISCX_COLUMNS).write.parquet(table_path(out_dir, ISCX_FLOWS))
    return out_dir
