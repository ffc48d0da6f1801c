"""Lookup joins with a selectable physical strategy, semi joins and tagged unions.

:func:`enrich` joins a fact table to a lookup table on equal keys with SQL
semantics for every strategy: a key found twice in the lookup yields two rows,
and NULL never matches. The strategy decides only how Spark executes it:

``auto``
    Spark decides; with adaptive execution a side found small at run time is
    broadcast, and skewed partitions of a sort-merge join are split.
``broadcast``
    The lookup is replicated to every task, so the facts are never shuffled.
    The lookup's row count is checked first; beyond the bound the join falls back to a shuffled
    hash join instead of risking executor memory.
``merge``
    Sort-merge join: both sides are shuffled and sorted on the keys.
``shuffle_hash``
    Both sides are shuffled on the keys; each task builds a hash table of its
    share of the lookup.
``repartition``
    Both sides are explicitly hash-partitioned on the keys into ``partitions``
    partitions, then joined partition by partition without a further shuffle.
    Each fact row also gets a salt derived from a hash of its columns, and the
    lookup is replicated once per salt value, so a hot key is spread over
    ``salts`` tasks (by default as many as there are partitions) instead of
    landing in one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

JOIN_STRATEGIES = ("auto", "broadcast", "merge", "shuffle_hash", "repartition")

# Default bound on the rows of a lookup that is broadcast.
DEFAULT_MAX_LOOKUP_ROWS = 2_000_000

_SALT = "__join_salt"


def fits_rows(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows.

    A plain count, which for a Parquet table reads the footers only.
    """
    return df.count() <= max_rows


def _pairs(on) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    if isinstance(on, Mapping):
        return list(on.items())
    return [(k, k) for k in on]


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
    strategy: str = "auto",
    max_rows: int = DEFAULT_MAX_LOOKUP_ROWS,
    partitions: int | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on equal keys with the given physical ``strategy``.

    ``on`` is a column name, a list of names present on both sides, or a
    mapping ``{fact_column: lookup_column}`` for differently named keys (both
    columns are then kept). ``how`` is ``inner`` or ``left``.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {JOIN_STRATEGIES}")
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    pairs = _pairs(on)
    same_names = all(f == l for f, l in pairs)

    if strategy == "broadcast" and not fits_rows(lookup, max_rows):
        strategy = "shuffle_hash"

    if strategy == "repartition":
        return _salted_copartition_join(facts, lookup, pairs, how, partitions, salts, same_names)

    right = lookup
    if strategy == "broadcast":
        right = F.broadcast(lookup)
    elif strategy in ("merge", "shuffle_hash"):
        right = lookup.hint(strategy)

    if same_names:
        return facts.join(right, [f for f, _ in pairs], how)
    cond = _condition(facts, lookup, pairs)
    return facts.join(right, cond, how)


def _condition(left: DataFrame, right: DataFrame, pairs) -> Column:
    cond = None
    for f, l in pairs:
        term = left[f] == right[l]
        cond = term if cond is None else cond & term
    return cond


def _salted_copartition_join(facts, lookup, pairs, how, partitions, salts, same_names):
    spark = facts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    salts = salts or n
    fact_keys = [f for f, _ in pairs]
    look_keys = [l for _, l in pairs]
    salted_facts = facts.withColumn(_SALT, F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salts)))
    salted_lookup = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    left = salted_facts.repartition(n, *fact_keys, _SALT)
    right = salted_lookup.repartition(n, *look_keys, _SALT).hint("shuffle_hash")
    if same_names:
        joined = left.join(right, fact_keys + [_SALT], how)
    else:
        cond = _condition(left, right, pairs) & (left[_SALT] == right[_SALT])
        joined = left.join(right, cond, how).drop(right[_SALT])
    return joined.drop(_SALT)


def observed(lookup: DataFrame, facts: DataFrame, key: str | Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Rows of ``lookup`` whose key occurs in ``facts`` (left semi join).

    ``key`` is a column name or a list of names present on both sides, or a
    mapping ``{lookup_column: fact_column}``. Each lookup row appears at most
    once however many facts match; nothing is collected to the driver.
    """
    if isinstance(key, Mapping):
        return lookup.join(facts, _condition(lookup, facts, list(key.items())), "left_semi")
    keys = [key] if isinstance(key, str) else list(key)
    present = facts.select(*keys)
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return lookup.join(present, keys, "left_semi")


def members(facts: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Rows of ``facts`` whose key is in the small computed set ``cohort``.

    ``cohort`` must be small by construction (for example the result of a
    ``limit``); it is broadcast so that the facts are not shuffled.
    """
    return facts.join(F.broadcast(cohort.select(key).distinct()), key, "left_semi")


def union_tagged(parts: Mapping[str, DataFrame], tag: str = "tag") -> DataFrame:
    """Stack differently shaped tables by column name, adding a source tag; duplicates kept.

    Columns missing from a part are NULL in its rows.
    """
    result = None
    for name, df in parts.items():
        df = df.withColumn(tag, F.lit(name))
        result = df if result is None else result.unionByName(df, allowMissingColumns=True)
    return result
