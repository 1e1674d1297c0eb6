"""Time helpers that give UTC calendar values whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """Shift an instant so that formatting it in the session zone shows its UTC wall clock."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_format(ts: Column, pattern: str) -> Column:
    """Format an instant in UTC, e.g. ``utc_format(col, "yyyy-MM")``."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch as a double, microseconds kept as fractions."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
