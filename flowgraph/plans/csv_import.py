"""From raw CSV exports to one clean flow table over all layouts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.functions import lenient_number, privileged
from flowgraph.functions.numeric import zero_if_nonfinite
from flowgraph.operators.ingest import CicIngest, IscxIngest
from flowgraph.session import job_dir
from flowgraph.sources.catalog import FileCatalog
from flowgraph.sources.csv_files import import_csv_files
from flowgraph.sources.tables import capture_files, cic_flows, iscx_flows, read_table, table_path


#: Columns that judge a line, which the clean tables do without.
VERDICT_COLUMNS = ("reason", "fit_label", "label_ok", "readable", "label_raw", "src_ip_raw", "dst_ip_raw", "source_raw", "destination_raw")


def write_clean_flows(spark: SparkSession, data_dir: str) -> None:
    """Clean the imported tables in ``data_dir``, once for each import.

    ``clean_cic_flows`` and ``clean_iscx_flows`` get the kept lines with all
    their features.  The others go to ``rejected_records`` with the reason.
    """
    catalog = FileCatalog(capture_files(spark, data_dir))
    cic = CicIngest(cic_flows(spark, data_dir), catalog)
    iscx = IscxIngest(iscx_flows(spark, data_dir), catalog)
    cic.accepted.drop(*VERDICT_COLUMNS).write.parquet(table_path(data_dir, "clean_cic_flows"))
    iscx.kept.drop(*VERDICT_COLUMNS).write.parquet(table_path(data_dir, "clean_iscx_flows"))
    # Lines of refused files are not among the tables; those files have a table of their own.
    columns = ["file_id", F.col("line_no").alias("record_no"), "reason"]
    rejected = cic.rejected.select(*columns).unionByName(iscx.rejected.select(*columns))
    rejected.write.mode("append").parquet(table_path(data_dir, "rejected_records"))


def clean_flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines of all datasets in ``data_dir`` with the columns that the layouts share."""
    cic = read_table(spark, data_dir, "clean_cic_flows")
    iscx = read_table(spark, data_dir, "clean_iscx_flows")

    def shared(dataset, ts, source, destination, label, port, packets):
        return [
            "file_id",
            "line_no",
            dataset.alias("dataset"),
            F.col(ts).alias("ts"),
            "snapshot_ts",
            F.col(source).alias("src_ip"),
            F.col(destination).alias("dst_ip"),
            label.alias("label"),
            privileged(lenient_number(F.col(port))).alias("privileged"),
            zero_if_nonfinite(F.col(packets)).alias("fwd_packets"),
        ]

    binary = F.when(F.col("label_bin") == 0, "Normal").otherwise("Attack")
    return cic.select(
        *shared(F.col("dataset"), "ts", "src_ip", "dst_ip", F.col("label"), "src_port", "tot_fwd_pkts")
    ).unionByName(
        iscx.select(
            *shared(F.lit("iscx"), "start_ts", "source", "destination", binary, "source_port", "total_source_packets")
        )
    )


def csv_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files into flow tables for the dataset jobs; returns their clean lines."""
    files = read_table(spark, data_dir, "csv_files").withColumnRenamed("csv_id", "file_id")
    tables = import_csv_files(files, job_dir(spark, data_dir, f"csv-{uuid.uuid4().hex}"))
    write_clean_flows(spark, tables)
    return clean_flow_table(spark, tables).withColumnsRenamed({"file_id": "csv_id", "line_no": "record_no"})
