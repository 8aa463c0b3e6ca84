"""Near-duplicate documents by SimHash, found with Golay-code fuzzy hashing.

A fingerprint has 64 bits, each the majority of that bit among the hashes of
the document's shingles.  Documents are linked where fingerprints differ in at
most two bits.  To find such pairs without comparing all:

* the fingerprint is cut into three segments; two wrong bits leave one segment
  untouched;
* the next segment, which may hold both wrong bits, is decoded to the nearby
  codewords of the Golay code; two segments that differ in at most two bits
  share a codeword (see :mod:`flowgraph.llm.golay`);
* the untouched segment with each codeword makes the keys, at most 18 for a
  fingerprint; fingerprints that share a key are compared bit by bit.

A key that very many different fingerprints share is not compared pair by
pair.  Its fingerprints are linked through the points between them: two
fingerprints differ in at most two bits exactly where some value is within one
bit of both, and no value has more than 65 such neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowgraph.llm.components import connected_components
from flowgraph.llm.golay import nearby_codewords
from flowgraph.llm.text import join_document, version
from flowgraph.llm.workspace import Workspace

SEED = 42
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 2
#: Fingerprints under one key that are compared pair by pair.
BUCKET = 256
LONGS = T.ArrayType(T.LongType())
#: Shingles hashed at a time, so that memory does not grow with the text.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words.

    Words are separated by ASCII white space, with A-Z lower-cased.  A text of
    fewer than ``shingle_words`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(len(words) - shingle_words + 1, 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, BLOCK):
        block = words[start : start + BLOCK + shingle_words - 1]
        size = min(BLOCK, total - start)
        shingles = map(b" ".join, zip(*(block[i:] for i in range(shingle_words)))) if total > 1 else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8", count=size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Column expression for :func:`fingerprint`."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return compute(text)


@F.pandas_udf(LONGS)
def fuzzy_keys(fingerprints: pd.Series) -> pd.Series:
    """Keys of which two fingerprints within two bits share at least one."""
    values = fingerprints.to_numpy(dtype=np.int64).view(np.uint64)
    parts = [((values >> np.uint64(at)) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in SEGMENTS]
    keys = []
    for exact in range(3):
        fuzzy = (exact + 1) % 3
        codewords = nearby_codewords(parts[fuzzy], SEGMENTS[fuzzy][1])
        combined = (exact << 34 | parts[exact] << 12)[:, None] | codewords
        keys.append(np.where(codewords < 0, -1, combined))
    return pd.Series([row[row >= 0] for row in np.concatenate(keys, axis=1)])


@F.pandas_udf(LONGS)
def link_bucket(buckets: pd.Series) -> pd.Series:
    """For each fingerprint of a bucket, the smallest one that it reaches inside the bucket."""

    def reach(values: np.ndarray) -> np.ndarray:
        bits = np.asarray(values, dtype=np.int64).view(np.uint64)
        near = np.bitwise_count(bits[:, None] ^ bits) <= MAX_DISTANCE
        least, before = np.array(values, dtype=np.int64), None
        while before is None or (least != before).any():
            before, least = least, np.where(near, least, np.iinfo(np.int64).max).min(axis=1)
        return least

    return pd.Series([reach(values) for values in buckets])


def link_fingerprints(fingerprints: DataFrame, work: Workspace) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values within two bits.

    Values connected here are connected through steps of at most two bits, and
    no such step is missing; which links carry the connection is open.
    """
    keys = work.keep(fingerprints.select("fingerprint", F.explode(fuzzy_keys("fingerprint")).alias("key")), "keys")
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = work.keep(keys.join(sizes, "key"), "shared-keys")
    work.drop("keys")

    buckets = shared.where(F.col("size") <= BUCKET).groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
    linked = buckets.select("members", link_bucket("members").alias("reached"))
    small = linked.select(F.explode(F.arrays_zip("members", "reached")).alias("link")).select(
        F.col("link.members").alias("a"), F.col("link.reached").alias("b")
    )

    crowded = shared.where(F.col("size") > BUCKET).select("fingerprint").distinct()
    flipped = F.expr("transform(sequence(0, 63), bit -> fingerprint ^ shiftleft(1L, bit))")
    points = crowded.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), flipped)).alias("point"))
    around = points.groupBy("point").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    large = around.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
    return small.unionByName(large).where("a <> b")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Fingerprint every document and group those linked within two bits, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``version`` (a hash of the text, for rows that share an id),
    ``fingerprint`` (signed) and ``component_id``, the smallest id of the group.
    Texts without words, null included, have fingerprint 0 and are linked like
    any other.  Rows without an id take part; a group of only such rows has no
    ``component_id``.
    """
    work = Workspace(docs.sparkSession, "simhash")
    rows = docs.select(
        "doc_id", version(F.col("text")).alias("version"), simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    rows = work.keep(rows, "fingerprints")
    distinct = work.keep(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    parts = connected_components(link_fingerprints(distinct, work), work)
    labelled = distinct.join(parts, distinct["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = labelled.join(least, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "version", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document left of each group: the one with the smallest id; columns stay.

    Repeated rows of that document stay too.  Rows without an id go where their
    group has a document with one.
    """
    groups = group_near_duplicates(docs, shingle_words)
    surplus = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "version").distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", version(F.col("text")).alias("version"))
    return join_document(rows, surplus, "left_anti").select("row.*")
