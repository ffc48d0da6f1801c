"""Income cohort profile: victim descent counts in the richest and poorest ZIP
codes where incidents occurred.

Plan, all one lazy query with no driver round trip:

1. Facts (one year, descent recorded) reduced to counts per
   ``(descent, lat, lon)``; map-side partial aggregation collapses busy
   addresses before the shuffle.
2. Those counts join the geocode lookup on the exact point with the chosen
   physical strategy and are summed per ``(zip, descent)``. This small table
   feeds both later steps, and Spark reuses its exchange for both.
3. Candidates: income rows whose ZIP occurs in step 2 (semi join).
4. Top and bottom ``k`` candidates by income are distributed top-k operations
   (``TakeOrderedAndProject``), tagged and de-duplicated, so a ZIP in two
   slots counts once. The cohort table has at most ``2k`` rows by
   construction and is broadcast back to step 2.
5. Sum per ``(cohort, descent code)``, then label the codes, so two codes
   without a label stay separate rows.

:func:`income_cohort_profile_all_years` does the same per occurrence year,
with a per-year ranking window limited to ``k`` rows (``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from patrolstat.functions.dates import as_timestamp
from patrolstat.functions.labels import decode_labels
from patrolstat.operators.aggregates import top_k
from patrolstat.operators.filters import known_descent, occurred_in_year
from patrolstat.operators.joins import observed
from patrolstat.plans.extracts import stored_year, write_year_store
from patrolstat.plans.geocoding import (
    DUCK_CURRENCY,
    GEOCODE_FIRST_ZIP_SQL,
    income_parsed,
    point_counts,
    zip_pairs,
)
from patrolstat.plans.profiles import DUCK_DATE_OCC, DUCK_DESCENT_LABEL
from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import scratch_path


def _top_order() -> list[Column]:
    return [F.desc_nulls_last("income"), F.asc("zip"), F.asc("community")]


def _bottom_order() -> list[Column]:
    return [F.asc_nulls_first("income"), F.asc("zip"), F.asc("community")]


def zip_descent_counts(
    facts: DataFrame,
    geocode: DataFrame,
    strategy: str = "auto",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Fact rows per ``(keys..., zip, vict_descent)``, pairing each fact with every geocode row of its point."""
    counts = point_counts(facts.select(*keys, "vict_descent", "lat", "lon"), *keys, "vict_descent")
    pairs = zip_pairs(counts, geocode, strategy=strategy)
    return pairs.groupBy(*keys, "zip", "vict_descent").agg(F.sum("n").alias("n"))


def _tagged(df: DataFrame, tag: str, *keys: str) -> DataFrame:
    return df.select(*keys, F.lit(tag).alias("cohort"), "zip")


def income_cohort_profile(
    incidents: DataFrame,
    geocode: DataFrame,
    income: DataFrame,
    year: int = 2015,
    k: int = 3,
    strategy: str = "auto",
) -> DataFrame:
    """Victims per descent in the ``k`` highest- and ``k`` lowest-income observed ZIPs of ``year``.

    Columns ``cohort`` (``top`` or ``bottom``), ``descent`` (label) and
    ``total_victims``. ``strategy`` picks the physical join of facts and the
    geocode lookup (see :func:`patrolstat.operators.joins.enrich`); every
    strategy gives the same rows.
    """
    facts = occurred_in_year(known_descent(incidents.select("date_occ", "vict_descent", "lat", "lon")), year)
    zc = zip_descent_counts(facts, geocode, strategy)
    # Needing the count here too keeps both uses of the table equal, so that Spark reuses its exchange.
    candidates = observed(income_parsed(income), zc.where("n > 0"), "zip")
    cohorts = (
        _tagged(top_k(candidates, _top_order(), k), "top")
        .unionByName(_tagged(top_k(candidates, _bottom_order(), k), "bottom"))
        .distinct()
    )
    members = zc.join(F.broadcast(cohorts), "zip")
    totals = members.groupBy("cohort", "vict_descent").agg(F.sum("n").cast("bigint").alias("total_victims"))
    return totals.select("cohort", decode_labels(F.col("vict_descent")).alias("descent"), "total_victims").orderBy(
        F.desc("cohort"), F.desc("total_victims"), F.asc("descent")
    )


def _per_year_first(candidates: DataFrame, orders: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy("year").orderBy(*orders)
    return candidates.withColumn("__slot", F.row_number().over(w)).where(F.col("__slot") <= k)


def income_cohort_profile_all_years(
    incidents: DataFrame, geocode: DataFrame, income: DataFrame, k: int = 3, strategy: str = "auto"
) -> DataFrame:
    """The cohort profile of every occurrence year, cohorts chosen within the year; raw descent codes.

    Rows whose date does not parse belong to no year and are left out.
    """
    dated = known_descent(incidents.select("date_occ", "vict_descent", "lat", "lon")).select(
        F.year(as_timestamp(incidents, "date_occ")).alias("year"), "vict_descent", "lat", "lon"
    )
    facts = dated.where(F.col("year").isNotNull())
    zc = zip_descent_counts(facts, geocode, strategy, keys=("year",))
    candidates = zc.where("n > 0").select("year", "zip").distinct().join(income_parsed(income), "zip")
    cohorts = (
        _tagged(_per_year_first(candidates, _top_order(), k), "top", "year")
        .unionByName(_tagged(_per_year_first(candidates, _bottom_order(), k), "bottom", "year"))
        .distinct()
    )
    members = zc.join(cohorts, ["year", "zip"])
    return members.groupBy("year", "cohort", F.col("vict_descent").alias("descent_code")).agg(
        F.sum("n").cast("bigint").alias("total_victims")
    )


# Jobs over the tables of a folder.


def _tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in ("incidents", "geocode", "income")]


def income_cohort_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_cohort_profile(*_tables(spark, folder))


def income_cohort_profile_broadcast_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_cohort_profile(*_tables(spark, folder), strategy="broadcast")


def income_cohort_profile_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_cohort_profile(*_tables(spark, folder), strategy="merge")


def income_cohort_profile_shuffle_hash_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_cohort_profile(*_tables(spark, folder), strategy="shuffle_hash")


def income_cohort_profile_stored_job(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of 2015 from a store kept by occurrence year, of which only that year is read."""
    incidents, geocode, income = _tables(spark, folder)
    store = scratch_path(spark, "incidents-by-year")
    write_year_store(incidents, store)
    return income_cohort_profile(stored_year(spark, store, 2015), geocode, income)


def income_cohort_profile_all_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_cohort_profile_all_years(*_tables(spark, folder))


# DuckDB SQL stating each report's rows, over views named after the tables.

_DUCK_COHORT_FACTS = f"""
    SELECT vict_descent, lat, lon FROM incidents
    WHERE vict_descent IS NOT NULL AND vict_descent <> 'X'
      AND {DUCK_DATE_OCC} >= TIMESTAMP '2015-01-01' AND {DUCK_DATE_OCC} < TIMESTAMP '2016-01-01'
"""

INCOME_COHORT_PROFILE_SQL = f"""
WITH fz AS (
    SELECT f.vict_descent, g.zip
    FROM ({_DUCK_COHORT_FACTS}) f JOIN ({GEOCODE_FIRST_ZIP_SQL}) g ON f.lat = g.lat AND f.lon = g.lon
),
cand AS (
    SELECT zip, community, {DUCK_CURRENCY} AS income FROM income WHERE zip IN (SELECT zip FROM fz)
),
cohorts AS (
    SELECT DISTINCT cohort, zip FROM (
        (SELECT 'top' AS cohort, zip FROM cand ORDER BY income DESC NULLS LAST, zip, community LIMIT 3)
        UNION ALL
        (SELECT 'bottom' AS cohort, zip FROM cand ORDER BY income ASC NULLS FIRST, zip, community LIMIT 3)
    )
)
SELECT c.cohort, {DUCK_DESCENT_LABEL} AS descent, COUNT(*) AS total_victims
FROM fz JOIN cohorts c ON fz.zip = c.zip
GROUP BY c.cohort, fz.vict_descent
"""

INCOME_COHORT_PROFILE_BROADCAST_SQL = INCOME_COHORT_PROFILE_SQL
INCOME_COHORT_PROFILE_MERGE_SQL = INCOME_COHORT_PROFILE_SQL
INCOME_COHORT_PROFILE_SHUFFLE_HASH_SQL = INCOME_COHORT_PROFILE_SQL
INCOME_COHORT_PROFILE_STORED_SQL = INCOME_COHORT_PROFILE_SQL

INCOME_COHORT_PROFILE_ALL_YEARS_SQL = f"""
WITH fz AS (
    SELECT CAST(year(ts) AS INTEGER) AS year, f.vict_descent, g.zip
    FROM (SELECT {DUCK_DATE_OCC} AS ts, vict_descent, lat, lon FROM incidents
          WHERE vict_descent IS NOT NULL AND vict_descent <> 'X') f
    JOIN ({GEOCODE_FIRST_ZIP_SQL}) g ON f.lat = g.lat AND f.lon = g.lon
    WHERE ts IS NOT NULL
),
cand AS (
    SELECT y.year, i.zip, i.community, {DUCK_CURRENCY} AS income
    FROM (SELECT DISTINCT year, zip FROM fz) y JOIN income i ON i.zip = y.zip
),
cohorts AS (
    SELECT DISTINCT year, cohort, zip FROM (
        SELECT year, 'top' AS cohort, zip,
               ROW_NUMBER() OVER (PARTITION BY year ORDER BY income DESC NULLS LAST, zip, community) AS slot
        FROM cand
        UNION ALL
        SELECT year, 'bottom' AS cohort, zip,
               ROW_NUMBER() OVER (PARTITION BY year ORDER BY income ASC NULLS FIRST, zip, community) AS slot
        FROM cand
    ) WHERE slot <= 3
)
SELECT c.year, c.cohort, fz.vict_descent AS descent_code, COUNT(*) AS total_victims
FROM fz JOIN cohorts c ON fz.zip = c.zip AND fz.year = c.year
GROUP BY c.year, c.cohort, fz.vict_descent
"""
