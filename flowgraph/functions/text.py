"""Text cleaning expressions shared by every flow layout.

Flow exporters write missing values as one of a handful of tokens and pad
labels and addresses with spaces or tabs.  These helpers turn such text into
canonical values with built-in column expressions only, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that CSV readers treat as a missing value (exact, case-sensitive).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "nan", "NaN", "None", "null", "NULL")

# The text a missing label, address or category is read as.
NULL_TEXT = "nan"

# Leading or trailing Unicode white space, plus the ASCII separators
# U+001C..U+001F that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and line breaks too)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_missing(col: Column) -> Column:
    """True for null or one of the exact missing-value tokens."""
    return col.isNull() | col.isin(*MISSING_TOKENS)


def missing_as_nan(col: Column) -> Column:
    """Null or a missing token becomes the text ``'nan'``; other text is unchanged."""
    return F.when(is_missing(col), F.lit(NULL_TEXT)).otherwise(col)


def missing_as_empty(col: Column) -> Column:
    """Null or a missing token becomes the empty text; other text is unchanged."""
    return F.when(is_missing(col), F.lit("")).otherwise(col)


def clean_label(col: Column) -> Column:
    """Class text as the jobs use it: missing reads as ``'nan'``, then edges are stripped."""
    return strip_space(missing_as_nan(col))


def clean_endpoint(col: Column) -> Column:
    """Endpoint address text: null reads as ``'nan'``, surrounding white space removed."""
    return strip_space(F.coalesce(col, F.lit(NULL_TEXT)))
