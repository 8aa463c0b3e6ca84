"""Raw CSV exports read by name, with the faults that exporters leave in them."""

from __future__ import annotations

import datetime as dt
import os

from flowgraph.plans import jobs
from flowgraph.plans.csv_import import clean_flow_table, write_clean_flows
from flowgraph.sources.csv_files import csv_records, folder_records, import_csv_files, import_csv_folder

# Made up for the tests.
NB15 = "Flow ID,Src IP,Src Port,Dst IP,Timestamp,Tot Fwd Pkts,Label\n" + "\n".join(
    [
        "a,10.0.0.1,80,10.0.0.2,17/02/2026 09:00:11,4,Benign",
        "",
        "a,10.0.0.1,,10.0.0.2,17/02/2026 09:00:31,NaN, Fuzzers ",
        "a,10.0.0.1,1,10.0.0.2,17/02/2026 09:00:31,5,Benign,too,many",
        "Flow ID,Src IP,Src Port,Dst IP,Timestamp,Tot Fwd Pkts,Label",
        "a,10.0.0.3,5000,10.0.0.4,17/02/2026 09:00:12,7",
    ]
)
IDS = ' Label, Destination IP, Source IP, Timestamp,Total Fwd Pkts\r\n"BENIGN","10.0.0.2","10.0.0.1","2/3/2026 8:04","9"\r\nBENIGN,,10.0.0.1,2/3/2026 8:04,9\r\n'
ISCX = (
    "source,destination,sourcePort,sourcePayloadAsUTF,totalSourcePackets,startDateTime,stopDateTime,Label\n"
    '10.0.0.1,10.0.0.2,443,"say ""hi"",\r\nthen\n\nleave",3,2026-06-11T00:01:21,2026-06-11T00:01:40,normal\n'
    "10.0.0.1,10.0.0.2,443,x,3,2026-06-11T00:01:21,,normal\n"
)
NO_TIME = "Src IP,Dst IP,Label\n1,2,BENIGN\n"


def test_records_are_cut_as_written():
    text = 'a,"b,""c""\r\n\n",\r\n\n\r\nd\re,,"f"\n"open, never closed\nend'
    assert list(csv_records(text)) == [["a", 'b,"c"\r\n\n', ""], ["d\re", "", "f"], ["open, never closed\nend"]]
    assert list(csv_records("")) == []
    assert list(csv_records("\ue000r\rs,\ue000\n")) == [["\ue000r\rs", "\ue000"]]


def test_files_of_all_layouts_become_flow_tables(spark, scratch):
    when = dt.datetime(2026, 7, 1)
    rows = [
        (1, "nb15", "a.csv", when, NB15), (2, "ids2017", "b.CSV", when, IDS), (3, "iscx", "lab_Jun11.csv", when, ISCX),
        (4, "ids2017", "c.csv", when, NO_TIME), (5, "iscx", "notes.txt", when, "hello"), (6, "nb15", "empty.csv", when, None),
    ]
    files = spark.createDataFrame(rows, "file_id long, dataset string, file_name string, delivered_ts timestamp, content string")
    out = import_csv_files(files, os.path.join(scratch, "tables"))
    write_clean_flows(spark, out)
    found = clean_flow_table(spark, out).select("file_id", "line_no", "src_ip", "dst_ip", "label", "privileged", "fwd_packets")
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "10.0.0.1", "10.0.0.2", "Benign", 1, 4.0),
        (1, 2, "10.0.0.1", "10.0.0.2", "Fuzzers", 1, 0.0),
        (1, 5, "10.0.0.3", "10.0.0.4", "nan", 0, 7.0),
        (2, 1, "10.0.0.1", "10.0.0.2", "BENIGN", 1, 9.0),
        (3, 1, "10.0.0.1", "10.0.0.2", "Normal", 1, 3.0),
    ]
    refused = {row["file_id"]: row["reason"] for row in spark.read.parquet(f"{out}/refused_files.parquet").collect()}
    assert refused == {4: "no_timestamp", 5: "not_csv", 6: "no_timestamp"}
    rejected = spark.read.parquet(f"{out}/rejected_records.parquet").collect()
    assert sorted((row["file_id"], row["record_no"], row["reason"]) for row in rejected) == [
        (1, 3, "too_many_fields"), (1, 4, "time"), (2, 2, "endpoint"), (3, 2, "time"),
    ]
    clean = spark.read.parquet(f"{out}/clean_cic_flows.parquet")
    assert {"flow_duration", "tot_fwd_pkts", "syn_flag_cnt"} <= set(clean.columns) and "reason" not in clean.columns
    assert spark.read.parquet(f"{out}/clean_iscx_flows.parquet").first()["source_payload_utf"] == 'say "hi",\r\nthen\n\nleave'
    assert spark.read.parquet(f"{out}/iscx_flows.parquet").first()["source_payload_utf"] == 'say "hi",\r\nthen\n\nleave'
    # The dataset jobs start from the same folder.
    assert {row["dataset"] for row in jobs.snapshot_sequence(spark, out).collect()} == {"nb15", "ids2017", "iscx"}


def test_folder_of_files(spark, scratch):
    os.makedirs(f"{scratch}/raw/day")
    for name, text in {"day/one.csv": NB15.replace("Fuzzers", "Füzzers"), "two.CSV": IDS, "empty.csv": "", "three.csv": ISCX}.items():
        with open(f"{scratch}/raw/{name}", "w", encoding="latin-1", newline="") as file:
            file.write(text)
    out = import_csv_folder(spark, f"{scratch}/raw", os.path.join(scratch, "tables"), "nb15", "ISO-8859-1")
    write_clean_flows(spark, out)
    assert {row["label"] for row in clean_flow_table(spark, out).collect()} == {"Benign", "Füzzers", "nan", "BENIGN"}
    names = {row["file_id"]: row["file_name"].rsplit("/", 1)[1] for row in spark.read.parquet(f"{out}/capture_files.parquet").collect()}
    assert sorted(names.values()) == ["one.csv", "three.csv", "two.CSV"]
    # Cut by Spark's reader, the records are the same as those cut from whole files.
    found = {}
    for row in folder_records(spark, f"{scratch}/raw", "ISO-8859-1").orderBy("file_id", "record_no").collect():
        assert row["record_no"] == len(found.setdefault(names[row["file_id"]], []))
        found[names[row["file_id"]]].append(row["fields"])
    assert found == {"one.csv": list(csv_records(NB15.replace("Fuzzers", "Füzzers"))), "two.CSV": list(csv_records(IDS)), "three.csv": list(csv_records(ISCX))}
