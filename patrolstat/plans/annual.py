"""Yearly review of each area, read from a store kept by occurrence year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.functions.codes import starts_with_digits
from patrolstat.plans.extracts import stored_year, write_year_store
from patrolstat.plans.profiles import DUCK_DATE_OCC
from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import scratch_path


def annual_area_review(incidents: DataFrame) -> DataFrame:
    """Per area name of typed ``incidents`` of one year: how many there were, of which kinds, and the busiest month.

    Night is before 05:00 or from 21:00 by the recorded time. Of equally busy months the earliest is named.
    """
    time = F.col("time_occ")
    months = incidents.groupBy("area_name", F.month("date_occ").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("premis_desc") == "STREET").alias("street"),
        F.count_if((time < 500) | (time >= 2100)).alias("night"),
        F.count_if(starts_with_digits(F.col("weapon_used_cd"), "1")).alias("firearm"),
    )
    peak = F.max(F.struct("n", (-F.col("month")).alias("before")))
    areas = months.groupBy("area_name").agg(
        *(F.sum(c).cast("bigint").alias(name) for c, name in (
            ("n", "incidents"), ("street", "street_incidents"), ("night", "night_incidents"), ("firearm", "firearm_incidents")
        )),
        peak.alias("peak"),
    )
    return areas.select(
        "area_name", "incidents", "street_incidents", "night_incidents", "firearm_incidents",
        (-F.col("peak.before")).cast("int").alias("peak_month"), F.col("peak.n").alias("peak_month_incidents"),
    )


def annual_area_review_job(spark: SparkSession, folder: str) -> DataFrame:
    """The review of 2015: the incidents are stored by year, and only that year is read back."""
    store = scratch_path(spark, "incidents-by-year")
    write_year_store(read_table(spark, folder, "incidents"), store)
    return annual_area_review(stored_year(spark, store, 2015))


ANNUAL_AREA_REVIEW_SQL = f"""
WITH facts AS (
    SELECT area_name, month({DUCK_DATE_OCC}) AS month, premis_desc, time_occ, CAST(weapon_used_cd AS VARCHAR) AS weapon
    FROM incidents WHERE year({DUCK_DATE_OCC}) = 2015
), peaks AS (
    SELECT area_name, month, COUNT(*) AS n,
           ROW_NUMBER() OVER (PARTITION BY area_name ORDER BY COUNT(*) DESC, month) AS place
    FROM facts GROUP BY area_name, month
)
SELECT f.area_name, COUNT(*), COUNT(*) FILTER (WHERE premis_desc = 'STREET'),
       COUNT(*) FILTER (WHERE time_occ < 500 OR time_occ >= 2100), COUNT(*) FILTER (WHERE weapon LIKE '1%'),
       ANY_VALUE(p.month), ANY_VALUE(p.n)
FROM facts f JOIN peaks p ON f.area_name = p.area_name AND p.place = 1
GROUP BY f.area_name
"""
