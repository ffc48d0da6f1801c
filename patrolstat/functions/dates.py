"""Dates of the incident export.

Dates arrive as 12-hour US text such as ``03/14/2015 07:45:00 PM``. Parsing
never raises: text that does not match the pattern, or names an impossible
date such as ``02/31/2015``, becomes NULL whatever the session's ANSI setting.
The time of day of an occurrence is kept apart, as ``HHMM`` in ``time_occ``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

# Pattern of the report and occurrence dates in the raw export.
REPORT_DATE_PATTERN = "MM/dd/yyyy hh:mm:ss a"


def parse_timestamp(col: Column | str, pattern: str = REPORT_DATE_PATTERN) -> Column:
    """Text to timestamp, NULL where the text does not spell a real date in ``pattern``."""
    return F.try_to_timestamp(F.col(col) if isinstance(col, str) else col, F.lit(pattern))


def as_timestamp(df, name: str, pattern: str = REPORT_DATE_PATTERN) -> Column:
    """Column ``name`` of ``df`` as a timestamp: parsed if it is text, as it is otherwise.

    This lets every report run on the raw export and on typed extracts alike.
    """
    if isinstance(df.schema[name].dataType, StringType):
        return parse_timestamp(name, pattern)
    return F.col(name)


def year_bounds(year: int) -> tuple[Column, Column]:
    """``[start, end)`` of a calendar year in the session's time zone, whatever the zone of this process."""
    return tuple(F.lit(f"{y:04d}-01-01 00:00:00").cast("timestamp") for y in (year, year + 1))


def in_year(ts: Column, year: int) -> Column:
    """``ts`` lies in calendar ``year``.

    Written as a half-open range rather than ``year(ts) == year`` so that, on a
    typed timestamp column, the bound reaches the Parquet scan as a pushed
    filter and row groups of other years are skipped.
    """
    start, end = year_bounds(year)
    return (ts >= start) & (ts < end)


def valid_hhmm(t: Column) -> Column:
    """``t`` is a clock time ``100*h + m`` with ``0 <= h <= 23`` and ``0 <= m <= 59``."""
    return t.isNotNull() & (t >= 0) & (t <= 2359) & (t % 100 <= 59)


def event_timestamp(occurred: Column, hhmm: Column) -> Column:
    """Calendar day of ``occurred`` at the clock time ``hhmm``; NULL if either is unusable."""
    day = F.to_date(occurred)
    return F.when(
        valid_hhmm(hhmm) & day.isNotNull(),
        F.try_make_timestamp(
            F.year(day),
            F.month(day),
            F.dayofmonth(day),
            F.floor(hhmm / 100).cast("int"),
            (hhmm % 100).cast("int"),
            F.lit(0).cast("decimal(16,6)"),
        ),
    )
