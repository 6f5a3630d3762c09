"""Date handling for epoch-millisecond event times.

All conversions are plain column expressions, so they stay inside whole-stage
code generation, and none of them depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

_UTC_NAMES = {"UTC", "Z", "GMT", "Etc/UTC", "+00:00"}


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """Accept ``YYYY-MM-DD``, ``YYYY/MM/DD`` or a date and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip().replace("/", "-")
    return dt.date.fromisoformat(text)


def date_literal(value: str | dt.date | Column) -> Column:
    """A DATE literal (or pass a Column through), for filters that push down."""
    if isinstance(value, Column):
        return value
    return F.lit(as_date(value))


def _floor_days(ms: Column) -> Column:
    # Exact floor division on integers, also for instants before 1970.
    return ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")


def epoch_ms_to_date(ms: str | Column, tz: str = "UTC") -> Column:
    """Calendar date that a wall clock in ``tz`` shows at epoch milliseconds ``ms``.

    UTC uses integer arithmetic; another zone shifts the instant by that
    zone's offset at the instant (daylight saving included) first.
    """
    col = F.col(ms) if isinstance(ms, str) else ms
    col = col.cast("bigint")
    if tz in _UTC_NAMES:
        return F.date_from_unix_date(_floor_days(col))
    shifted = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(col), tz))
    return F.date_from_unix_date(_floor_days(shifted))
