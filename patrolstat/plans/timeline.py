"""How incidents reach the record and when in the week they happen: the
reporting delay per area and the hour-by-weekday matrix.

Both are counts over a small, fixed set of groups (areas; 7 x 24 cells), so
each task ships at most one partial row per group through the shuffle,
however many incidents the table holds and however they are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.functions.dates import as_timestamp, valid_hhmm
from patrolstat.plans.profiles import DUCK_DATE_OCC
from patrolstat.sources.tables import read_table


def reporting_delay_by_area(incidents: DataFrame) -> DataFrame:
    """Per area name: whole days between occurrence and report.

    Columns: ``area_name``, ``incidents`` (all rows), ``dated_incidents``
    (both dates parse), ``mean_delay_days``, ``max_delay_days``,
    ``same_day`` (reported on the day it occurred), ``over_30_days`` and
    ``reported_before_occurrence`` (a negative delay, a data-entry error).
    """
    occ = F.to_date(as_timestamp(incidents, "date_occ"))
    rptd = F.to_date(as_timestamp(incidents, "date_rptd"))
    delays = incidents.select("area_name", F.datediff(rptd, occ).alias("delay"))
    d = F.col("delay")
    return delays.groupBy("area_name").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(d).alias("dated_incidents"),
        F.avg(d).alias("mean_delay_days"),
        F.max(d).alias("max_delay_days"),
        F.count_if(d == 0).alias("same_day"),
        F.count_if(d > 30).alias("over_30_days"),
        F.count_if(d < 0).alias("reported_before_occurrence"),
    )


def hour_weekday_matrix(incidents: DataFrame) -> DataFrame:
    """Incidents per (day of week, hour of day) of occurrence, for rows with a usable date and clock time.

    ``day_of_week`` runs from 1 (Sunday) to 7 (Saturday); ``hour`` from 0 to 23.
    Only cells with incidents appear.
    The hour is the recorded one, also where a time zone skips it.
    """
    day = as_timestamp(incidents, "date_occ")
    timed = incidents.where(day.isNotNull() & valid_hhmm(F.col("time_occ")))
    return timed.groupBy(
        F.dayofweek(day).alias("day_of_week"), F.floor(F.col("time_occ") / 100).cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("incidents"))


def reporting_delay_by_area_job(spark: SparkSession, folder: str) -> DataFrame:
    return reporting_delay_by_area(read_table(spark, folder, "incidents"))


def hour_weekday_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return hour_weekday_matrix(read_table(spark, folder, "incidents"))


# DuckDB SQL stating each report's rows, over views named after the tables.

_DUCK_DELAY = (
    f"CAST(CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) - CAST({DUCK_DATE_OCC} AS DATE) AS INTEGER)"
)

REPORTING_DELAY_BY_AREA_SQL = f"""
SELECT area_name,
       COUNT(*) AS incidents,
       COUNT(delay) AS dated_incidents,
       AVG(delay) AS mean_delay_days,
       MAX(delay) AS max_delay_days,
       COUNT(*) FILTER (WHERE delay = 0) AS same_day,
       COUNT(*) FILTER (WHERE delay > 30) AS over_30_days,
       COUNT(*) FILTER (WHERE delay < 0) AS reported_before_occurrence
FROM (SELECT area_name, {_DUCK_DELAY} AS delay FROM incidents)
GROUP BY area_name
"""

HOUR_WEEKDAY_MATRIX_SQL = f"""
SELECT CAST(dayofweek(CAST({DUCK_DATE_OCC} AS DATE)) + 1 AS INTEGER) AS day_of_week,
       CAST(time_occ // 100 AS INTEGER) AS hour,
       COUNT(*) AS incidents
FROM incidents
WHERE {DUCK_DATE_OCC} IS NOT NULL
  AND time_occ >= 0 AND time_occ <= 2359 AND time_occ % 100 <= 59
GROUP BY 1, 2
"""
