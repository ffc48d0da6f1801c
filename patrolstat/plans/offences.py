"""What is reported and how cases end: the yearly trend of each offence, the
case-status mix per area, and the locations with the most incidents.

Each report first counts incidents per small key (offence and year, area and
status, location) with map-side partial aggregation, so a hot key costs one
partial row per task. The windows that follow run over those counts, whose
groups are bounded (years of one offence, statuses of one area); the
location report keeps its ``k`` rows with a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from patrolstat.functions.dates import as_timestamp
from patrolstat.operators.aggregates import top_k
from patrolstat.plans.profiles import DUCK_DATE_OCC
from patrolstat.sources.tables import read_table


def crime_type_yearly_trend(incidents: DataFrame) -> DataFrame:
    """Incidents per (offence description, occurrence year), with the count of the calendar year before.

    ``previous_year_incidents`` is 0 when the offence has no incident in the
    year before; ``change`` is the difference. Rows whose occurrence date does
    not parse belong to no year and are left out.
    """
    year = F.year(as_timestamp(incidents, "date_occ"))
    counts = (
        incidents.select("crm_cd_desc", year.alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("crm_cd_desc", "year")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    before = Window.partitionBy("crm_cd_desc").orderBy("year").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("incidents").over(before), F.lit(0)).cast("bigint")
    return counts.select(
        "crm_cd_desc",
        "year",
        "incidents",
        prev.alias("previous_year_incidents"),
        (F.col("incidents") - prev).alias("change"),
    )


def status_mix_by_area(incidents: DataFrame) -> DataFrame:
    """Per area name and case status: the incidents and their share of the area's incidents."""
    counts = incidents.groupBy("area_name", "status").agg(F.count(F.lit(1)).alias("incidents"))
    area = Window.partitionBy("area_name")
    return counts.select(
        "area_name", "status", "incidents", (F.col("incidents") / F.sum("incidents").over(area)).alias("share")
    )


def repeat_location_counts(incidents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` locations with the most incidents, ties by location text, with first and last occurrence day.

    Locations are compared as exact text. ``first_occurred`` and
    ``last_occurred`` are NULL for a location none of whose dates parse.
    """
    day = F.to_date(as_timestamp(incidents, "date_occ"))
    counts = (
        incidents.select("location", day.alias("day"))
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.min("day").alias("first_occurred"),
            F.max("day").alias("last_occurred"),
        )
    )
    orders = [F.desc("incidents"), F.asc("location")]
    top = top_k(counts, orders, k)
    return top.select(
        F.row_number().over(Window.orderBy(*orders)).alias("rank"),
        "location",
        "incidents",
        "first_occurred",
        "last_occurred",
    )


def crime_type_yearly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return crime_type_yearly_trend(read_table(spark, folder, "incidents"))


def status_mix_by_area_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_mix_by_area(read_table(spark, folder, "incidents"))


def repeat_location_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_location_counts(read_table(spark, folder, "incidents"))


# DuckDB SQL stating each report's rows, over views named after the tables.

_DUCK_YEARLY = f"""
SELECT crm_cd_desc, CAST(year({DUCK_DATE_OCC}) AS INTEGER) AS year, COUNT(*) AS incidents
FROM incidents WHERE {DUCK_DATE_OCC} IS NOT NULL GROUP BY 1, 2
"""

CRIME_TYPE_YEARLY_TREND_SQL = f"""
SELECT c.crm_cd_desc, c.year, c.incidents,
       COALESCE(p.incidents, 0) AS previous_year_incidents,
       c.incidents - COALESCE(p.incidents, 0) AS change
FROM ({_DUCK_YEARLY}) c
LEFT JOIN ({_DUCK_YEARLY}) p ON p.crm_cd_desc = c.crm_cd_desc AND p.year = c.year - 1
"""

STATUS_MIX_BY_AREA_SQL = """
SELECT area_name, status, COUNT(*) AS incidents,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY area_name) AS share
FROM incidents GROUP BY area_name, status
"""

REPEAT_LOCATION_COUNTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY incidents DESC, location) AS INTEGER) AS rank, *
FROM (
    SELECT location, COUNT(*) AS incidents,
           MIN(CAST({DUCK_DATE_OCC} AS DATE)) AS first_occurred,
           MAX(CAST({DUCK_DATE_OCC} AS DATE)) AS last_occurred
    FROM incidents GROUP BY location
    ORDER BY incidents DESC, location
    LIMIT 20
)
"""
