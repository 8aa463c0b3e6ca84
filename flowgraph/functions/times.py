"""Timestamp parsing and tumbling-window keys on ``timestamp_ntz`` columns.

All times are wall-clock times without a time zone.  Window keys are computed
as microsecond offsets from 1970-01-01 00:00:00, so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowgraph.functions.text import strip_space

def _epoch() -> Column:
    """1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

# Day-first CIC exporter layout: D/M/YYYY h:mm[:ss][ AM|PM].
_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?(?: (AM|PM))?$"
# ISCX layouts: ISO yyyy-MM-ddTHH:mm:ss, or month first MM/dd/yyyy HH:mm:ss.
_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$"
_MONTH_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$"


def _part(parts: Column, i: int) -> Column:
    return F.get(parts, i).try_cast("int")


def _make(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """A timestamp, or null for an impossible date or time.

    ``try_make_timestamp_ntz`` rejects impossible days, hours and minutes; it
    would roll second 60 into the next minute and accept year 0, so those are
    refused here.
    """
    valid = (year >= 1) & (second < 60)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def _day_first_from(text: Column, parts: Column) -> Column:
    suffix = F.element_at(parts, -1)
    twelve = suffix.isin("AM", "PM")
    hour = _part(parts, 3)
    hour24 = F.when(
        twelve,
        F.when(hour.between(1, 12), F.pmod(hour, F.lit(12)) + F.when(suffix == "PM", 12).otherwise(0)).otherwise(-1),
    ).otherwise(hour)
    # Index 5 holds the seconds, or the AM/PM suffix (no digits) when they are absent.
    second = F.coalesce(_part(parts, 5), F.lit(0))
    ts = _make(_part(parts, 2), _part(parts, 1), _part(parts, 0), hour24, _part(parts, 4), second)
    return F.when(text.rlike(_DAY_FIRST), ts).cast("timestamp_ntz")


def parse_day_first(col: Column) -> Column:
    """Parse a day-first flow start text; null for any other shape or an impossible value.

    Accepts one- or two-digit day, month and hour, optional seconds (default 0)
    and an optional 12-hour suffix, where 12 AM is midnight and 12 PM noon.
    The shape is checked with one pattern, then the text is split into its
    numeric fields.
    """
    text = strip_space(col)
    return _day_first_from(text, F.split(text, "[/ :]"))


def _iscx_from(text: Column, parts: Column) -> Column:
    iso = text.rlike(_ISO)
    year = F.when(iso, _part(parts, 0)).otherwise(_part(parts, 2))
    month = F.when(iso, _part(parts, 1)).otherwise(_part(parts, 0))
    day = F.when(iso, _part(parts, 2)).otherwise(_part(parts, 1))
    ts = _make(year, month, day, _part(parts, 3), _part(parts, 4), _part(parts, 5))
    return F.when(iso | text.rlike(_MONTH_FIRST), ts).cast("timestamp_ntz")


def parse_iscx_time(col: Column) -> Column:
    """Parse an ISCX start or stop text (ISO or month-first); null when unreadable."""
    text = strip_space(col)
    return _iscx_from(text, F.split(text, "[-T/ :]"))


def with_parsed_time(df, source: str, out: str, layout: str = "day_first"):
    """Add ``out`` parsed from text column ``source`` in two projections.

    The stripped text and its fields are materialised first, so the parse
    expression refers to them instead of repeating the text cleaning in every
    branch; this keeps generated code small and evaluates each regex once.
    """
    sep = "[/ :]" if layout == "day_first" else "[-T/ :]"
    build = _day_first_from if layout == "day_first" else _iscx_from
    t, p = f"_{out}_text", f"_{out}_parts"
    df = df.withColumn(t, strip_space(F.col(source)))
    df = df.withColumn(p, F.split(F.col(t), sep))
    return df.withColumn(out, build(F.col(t), F.col(p))).drop(t, p)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` value."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` width holding ``ts`` (epoch aligned)."""
    micros = epoch_micros(ts)
    width = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, width), _epoch())


def add_seconds(ts: Column, seconds: int | Column) -> Column:
    """``ts`` shifted by a number of seconds, keeping the ``timestamp_ntz`` type."""
    amount = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return F.timestamp_add("SECOND", amount, ts)


def minutes_between(start: Column, stop: Column) -> Column:
    """Fractional minutes from ``start`` to ``stop``; negative when stop comes first."""
    return F.timestamp_diff("MICROSECOND", start, stop) / F.lit(60_000_000.0)


def seconds_between(start: Column, stop: Column) -> Column:
    """Fractional seconds from ``start`` to ``stop``."""
    return F.timestamp_diff("MICROSECOND", start, stop) / F.lit(1_000_000.0)


def as_instant(ts: Column) -> Column:
    """The same wall-clock value as a zoned ``timestamp`` (for event-time watermarks)."""
    return F.timestamp_micros(epoch_micros(ts))
