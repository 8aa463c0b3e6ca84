"""The operators over the tables of a folder, each as a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgraph.llm.decontamination import find_contamination
from flowgraph.llm.line_runs import kept_text, mark_repeated_lines
from flowgraph.llm.packing import pack_documents
from flowgraph.llm.quality import judge_documents
from flowgraph.llm.sharding import assign_shards, even_tree, number_slots, with_own_region
from flowgraph.llm.simhash import group_near_duplicates


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(docs, tokenizer, capacity=2048, content=F.crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        F.col("start").cast("long").alias("start"),
        F.col("length").cast("long").alias("length"),
        F.col("content").alias("ids_crc32"),
        "sequence_id",
        F.col("offset").cast("long").alias("offset"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses because at least three documents hold them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_repeated_lines(docs, min_chars=20, min_docs=3)
    return marked.select(
        "row.doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_dropped"),
        _sha256(kept_text()).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group of near-duplicates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = group_near_duplicates(docs, shingle_words=3)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    found = find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10
    )
    names = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join(names, ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's own words and the verdict of the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    judged = judge_documents(docs, host="source")
    return judged.select("doc_id", "measures.*", "base_failed", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document goes among 40 shards in 20 racks and 5 regions, and where it would go with one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    tree = even_tree(shards=40, racks=20, regions=5)
    grown = assign_shards(docs, with_own_region(tree, 40)).withColumnRenamed("shard", "grown_shard")
    placed = number_slots(assign_shards(grown, tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
