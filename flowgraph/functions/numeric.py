"""Numeric expressions: lenient number reading, fills, log compression, edge vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowgraph.functions.text import strip_space

# A plain decimal number, optionally signed, with an optional exponent.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

PRIVILEGED_PORT_LIMIT = 1024

# (2 - 2^-23) * 2^127
LARGEST_FLOAT = 3.4028234663852886e38


def is_finite(col: Column) -> Column:
    """True for a value that is not null, not NaN and not infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def lenient_number(col: Column) -> Column:
    """Read text as a finite decimal number; anything else (null, NaN, junk, inf) is 0."""
    text = strip_space(col.cast("string"))
    value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(is_finite(value), value).otherwise(F.lit(0.0))


def privileged(port: Column) -> Column:
    """1 when the (already numeric) port is below 1024, else 0."""
    return (port < PRIVILEGED_PORT_LIMIT).cast("int")


def zero_if_null(col: Column) -> Column:
    """Null and NaN become 0.0; infinities and finite values are kept."""
    c = col.cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def zero_if_nonfinite(col: Column) -> Column:
    """Null, NaN and both infinities become 0.0."""
    c = col.cast("double")
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def log_compress(col: Column) -> Column:
    """ln(1 + |x|); the sign is lost."""
    return F.log1p(F.abs(col))


def clamped_float(col: Column) -> Column:
    """The nearest finite 32-bit float; null and NaN become 0, infinities the largest float of their sign."""
    value = zero_if_null(col)
    return F.greatest(F.least(value, F.lit(LARGEST_FLOAT)), F.lit(-LARGEST_FLOAT)).cast("float")


def finite_float(col: Column) -> Column:
    """As :func:`clamped_float`, but infinities become 0."""
    return clamped_float(zero_if_nonfinite(col))


def float_vector(cols: Sequence[Column]) -> Column:
    """``array<float>`` of :func:`finite_float` values."""
    return F.array(*[finite_float(c) for c in cols])


def sanitize_vector(arr: Column) -> Column:
    """Element-wise finite ``array<float>`` from an ``array<double>``."""
    return F.transform(arr, finite_float)
