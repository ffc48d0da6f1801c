"""When in the day incidents happen: street incidents by part of the day, by
victim descent, and the premise-by-segment matrix; the premise frequency table.

Every count is a ``groupBy().agg()`` over a handful of labels, so each task
ships at most a few dozen partial counts through the shuffle, whatever the
size of the table. The premise comparison is exact text (``'street'`` and
``'STREET '`` are other premises), which is an equality Spark pushes into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.functions.segments import day_segment
from patrolstat.operators.aggregates import count_by
from patrolstat.operators.filters import street_with_time
from patrolstat.sources.tables import read_table


def street_incidents(incidents: DataFrame, premise: str = "STREET") -> DataFrame:
    """Incident rows, all columns, on premise ``premise`` (exact text) with a known time of day."""
    return street_with_time(incidents, premise)


def with_day_segment(df: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` and ``time_segment``, the part of the day of ``time_occ``."""
    return df.select(*keep, day_segment(F.col("time_occ")).alias("time_segment"))


def day_segment_counts(incidents: DataFrame, premise: str = "STREET") -> DataFrame:
    """Street incidents with a known time, counted per part of the day, most frequent first."""
    street = street_with_time(incidents.select("premis_desc", "time_occ"), premise)
    return count_by(with_day_segment(street), "time_segment").orderBy(F.desc("count"), F.asc("time_segment"))


def descent_by_segment(incidents: DataFrame, premise: str = "STREET") -> DataFrame:
    """Street incidents with a known time per (part of the day, victim descent code)."""
    street = street_with_time(incidents.select("premis_desc", "time_occ", "vict_descent"), premise)
    return count_by(with_day_segment(street, "vict_descent"), "time_segment", "vict_descent").select(
        "time_segment", "vict_descent", "count"
    )


def segment_premise_matrix(incidents: DataFrame) -> DataFrame:
    """Incidents with a known time per (premise text, part of the day), for every premise."""
    timed = incidents.select("premis_desc", "time_occ").where(F.col("time_occ").isNotNull())
    return count_by(with_day_segment(timed, "premis_desc"), "premis_desc", "time_segment")


def premise_counts(incidents: DataFrame) -> DataFrame:
    """Incident rows per exact premise text (NULL is one group), most frequent first."""
    return count_by(incidents.select("premis_desc"), "premis_desc").orderBy(F.desc("count"), F.asc("premis_desc"))


# Jobs over the tables of a folder.


def street_incidents_job(spark: SparkSession, folder: str) -> DataFrame:
    return street_incidents(read_table(spark, folder, "incidents"))


def day_segment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return day_segment_counts(read_table(spark, folder, "incidents"))


def descent_by_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    return descent_by_segment(read_table(spark, folder, "incidents"))


def segment_premise_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_premise_matrix(read_table(spark, folder, "incidents"))


def premise_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return premise_counts(read_table(spark, folder, "incidents"))


# DuckDB SQL stating each report's rows, over views named after the tables.

_DUCK_SEGMENT = """
    CASE WHEN time_occ >= 500 AND time_occ < 1200 THEN 'Morning'
         WHEN time_occ >= 1200 AND time_occ < 1700 THEN 'Afternoon'
         WHEN time_occ >= 1700 AND time_occ < 2100 THEN 'Evening'
         ELSE 'Night' END
"""

STREET_INCIDENTS_SQL = """
SELECT * FROM incidents WHERE premis_desc = 'STREET' AND time_occ IS NOT NULL
"""

DAY_SEGMENT_COUNTS_SQL = f"""
SELECT {_DUCK_SEGMENT} AS time_segment, COUNT(*) AS count
FROM incidents WHERE premis_desc = 'STREET' AND time_occ IS NOT NULL
GROUP BY 1
"""

DESCENT_BY_SEGMENT_SQL = f"""
SELECT {_DUCK_SEGMENT} AS time_segment, vict_descent, COUNT(*) AS count
FROM incidents WHERE premis_desc = 'STREET' AND time_occ IS NOT NULL
GROUP BY 1, 2
"""

SEGMENT_PREMISE_MATRIX_SQL = f"""
SELECT premis_desc, {_DUCK_SEGMENT} AS time_segment, COUNT(*) AS count
FROM incidents WHERE time_occ IS NOT NULL
GROUP BY 1, 2
"""

PREMISE_COUNTS_SQL = """
SELECT premis_desc, COUNT(*) AS count FROM incidents GROUP BY 1
"""
