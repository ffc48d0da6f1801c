"""Expected incidents per area and month of a coming year, and days with unusually many reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from patrolstat.functions.dates import as_timestamp
from patrolstat.operators.aggregates import count_by
from patrolstat.plans.profiles import DUCK_DATE_OCC
from patrolstat.sources.tables import read_table

# Days before a day that make up its baseline.
BASELINE_DAYS = 28


def area_month_forecast(incidents: DataFrame, year: int = 2024) -> DataFrame:
    """Per area name and month of ``year``: the expected count, learned from earlier years only, and the actual one.

    The forecast is the area's monthly mean of the year before, times the
    share that the month has of a mean year over all areas. Areas without an
    incident before ``year`` have no rows.
    """
    day = as_timestamp(incidents, "date_occ")
    dated = incidents.select("area_name", F.year(day).alias("year"), F.month(day).alias("month")).where(F.col("year") <= year)
    counts = count_by(dated, "area_name", "year", "month", name="n")
    past = F.col("year") < year
    season = counts.where(past).groupBy("month").agg(F.sum("n").alias("n"))
    season = season.agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("season"), F.sum("n").alias("all"))
    this_year = F.collect_list(F.when(~past, F.struct("month", "n")))  # at most 12 entries
    areas = counts.groupBy("area_name").agg(
        F.count_if(past).alias("past"),
        F.coalesce(F.sum(F.when(F.col("year") == year - 1, F.col("n"))), F.lit(0)).alias("level"),
        F.map_from_entries(this_year).alias("actual"),
    )
    rows = areas.where("past > 0").crossJoin(season)  # one row
    rows = rows.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    at = lambda name: F.coalesce(F.try_element_at(name, F.col("month")), F.lit(0))
    return rows.select("area_name", "month", (F.col("level") * at("season") / F.col("all")).alias("forecast"), at("actual").alias("actual"))


def reports_per_day(incidents: DataFrame) -> DataFrame:
    """``reports`` per ``area_name`` and ``report_day``; rows without a usable report date are left out."""
    day = F.to_date(as_timestamp(incidents, "date_rptd"))
    return count_by(incidents.select("area_name", day.alias("report_day")).where("report_day is not null"), "area_name", "report_day", name="reports")


def surge_alerts(daily: DataFrame) -> DataFrame:
    """Days of ``daily`` (:func:`reports_per_day`) with more reports than usual in their area.

    More than usual is above the mean plus three standard deviations of the
    ``BASELINE_DAYS`` days before, days without reports included. The first
    ``BASELINE_DAYS`` days of the whole table give no alerts.
    """
    number = F.unix_date("report_day")
    before = Window.partitionBy("area_name").orderBy(number).rangeBetween(-BASELINE_DAYS, -1)
    past = lambda value: F.coalesce(F.sum(value).over(before), F.lit(0))
    days = daily.select("*", past(F.col("reports")).alias("total"), past(F.col("reports") * F.col("reports")).alias("squares"))
    first = daily.agg(F.min("report_day").alias("first_day"))
    # Whole numbers on both sides, so that a day exactly at the limit gives no alert.
    excess = BASELINE_DAYS * F.col("reports") - F.col("total")
    variance = BASELINE_DAYS * F.col("squares") - F.col("total") * F.col("total")
    found = days.crossJoin(first).where(F.datediff("report_day", "first_day") >= BASELINE_DAYS)  # one row
    found = found.where((excess > 0) & (excess * excess > 9 * variance))
    return found.select("area_name", "report_day", "reports", (F.col("total") / BASELINE_DAYS).alias("baseline_mean"))


def area_month_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return area_month_forecast(read_table(spark, folder, "incidents"))


_DUCK_REPORTED = DUCK_DATE_OCC.replace("date_occ", "date_rptd")

SURGE_ALERTS_SQL = f"""
WITH daily AS (
    SELECT area_name, CAST({_DUCK_REPORTED} AS DATE) AS report_day, COUNT(*) AS reports
    FROM incidents WHERE {_DUCK_REPORTED} IS NOT NULL GROUP BY 1, 2
), past AS (
    SELECT a.area_name, a.report_day, ANY_VALUE(a.reports) AS reports,
           COALESCE(SUM(b.reports), 0) AS s, COALESCE(SUM(b.reports * b.reports), 0) AS q
    FROM daily a LEFT JOIN daily b
      ON a.area_name IS NOT DISTINCT FROM b.area_name AND b.report_day BETWEEN a.report_day - 28 AND a.report_day - 1
    GROUP BY a.area_name, a.report_day
)
SELECT area_name, report_day, reports, s / 28 AS baseline_mean FROM past
WHERE report_day >= (SELECT MIN(report_day) FROM daily) + 28
  AND 28 * reports > s AND (28 * reports - s) * (28 * reports - s) > 9 * (28 * q - s * s)
"""
