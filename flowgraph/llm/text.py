"""Column expressions on text that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def split_words(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between runs of ``separators`` (a regular expression)."""
    return F.array_remove(F.split(text, separators), "")


def wide_hash(value: Column) -> list[Column]:
    """Two independent 64-bit hashes, columns ``hash_a`` and ``hash_b``.

    64 bits alone would give false matches among some billion distinct values.
    """
    return [F.xxhash64(value).alias("hash_a"), F.xxhash64(F.lit(1), value).alias("hash_b")]


def version(text: Column) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(text)


def join_document(rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
    """Join ``table`` on ``doc_id`` and ``version``; a null id matches a null id."""
    table = table.withColumnsRenamed({"doc_id": "other_id", "version": "other_version"})
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("version") == F.col("other_version"))
    return rows.join(table, same, how).drop("other_id", "other_version")
