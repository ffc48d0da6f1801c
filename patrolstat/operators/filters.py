"""Row filters of the incident reports.

Each keeps whole rows and every column. Predicates are plain comparisons on
stored columns wherever possible, so that Spark pushes them into the Parquet
scan (``PushedFilters``) and skips row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from patrolstat.functions.codes import starts_with_digits
from patrolstat.functions.dates import as_timestamp, in_year


def street_with_time(df: DataFrame, premise: str = "STREET", premise_col: str = "premis_desc", time_col: str = "time_occ") -> DataFrame:
    """Rows whose premise equals ``premise`` exactly (case and spaces count) and whose time is known."""
    return df.where((F.col(premise_col) == F.lit(premise)) & F.col(time_col).isNotNull())


def known_descent(df: DataFrame, col: str = "vict_descent", unknown: Sequence[str] = ("X",)) -> DataFrame:
    """Rows with a recorded descent: not NULL and not one of the ``unknown`` codes (exact match)."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(*unknown))


def valid_coordinates(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows whose latitude and longitude are both non-NULL and non-zero.

    A comparison with NULL is never true, so ``!= 0`` alone also drops NULLs.
    """
    return df.where((F.col(lat).cast("double") != 0) & (F.col(lon).cast("double") != 0))


def weapon_prefix(df: DataFrame, prefix: str = "1", col: str = "weapon_used_cd") -> DataFrame:
    """Rows whose weapon code, written as decimal text, starts with ``prefix``."""
    return df.where(starts_with_digits(F.col(col), prefix))


def occurred_in_year(df: DataFrame, year: int, col: str = "date_occ") -> DataFrame:
    """Rows whose occurrence timestamp (parsed if the column is text) lies in ``year``."""
    return df.where(in_year(as_timestamp(df, col), year))
