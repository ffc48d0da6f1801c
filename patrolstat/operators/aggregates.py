"""Counts, means, ranks and top-k.

Aggregations are ``groupBy().agg()``, which Spark runs as a partial aggregate
before the shuffle and a final one after it, so each task sends at most one
row per key. NULL keys form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Number of rows per key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_and_count(
    df: DataFrame,
    key: str | Sequence[str],
    value: str,
    scale: int = 3,
    mean_name: str = "average_distance",
    count_name: str = "incidents",
    weight: str | None = None,
) -> DataFrame:
    """Mean of ``value`` rounded half up to ``scale`` places, and the row count, per key.

    The mean is taken over unrounded values; NULL values are counted but not averaged. ``weight`` names a column
    saying how many rows each row stands for.
    """
    keys = [key] if isinstance(key, str) else list(key)
    n = F.lit(1) if weight is None else F.col(weight)
    known = F.sum(F.when(F.col(value).isNotNull(), n))
    return df.groupBy(*keys).agg(
        F.round(F.sum(F.col(value) * n) / known, scale).alias(mean_name),
        F.sum(n).cast("bigint").alias(count_name),
    )


def rank_within(df: DataFrame, by: Sequence[str], measure: str, name: str = "ranking") -> DataFrame:
    """Rank rows within each ``by`` group by descending ``measure``; ties share a rank, gaps follow."""
    w = Window.partitionBy(*by).orderBy(F.desc(measure))
    return df.withColumn(name, F.rank().over(w))


def top_n_per_group(df: DataFrame, by: Sequence[str], measure: str, n: int = 3, name: str = "ranking") -> DataFrame:
    """Rows ranked 1 to ``n`` within their group, ties included (so a group may keep more than ``n``).

    The literal bound lets Spark insert a ``WindowGroupLimit`` before the
    shuffle, so each task forwards only its local top rows per group.
    """
    return rank_within(df, by, measure, name).where(F.col(name) <= n)


def top_k(df: DataFrame, orders: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the total order ``orders`` (a distributed top-k, no full sort)."""
    return df.orderBy(*orders).limit(k)


def collect_sorted_set(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Per key, the ascending list of distinct non-NULL values of ``col`` (empty if none).

    The distinct values are built by partial aggregation, so a key with many
    rows but few distinct values stays small in every task.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_set(col)).alias(name))
