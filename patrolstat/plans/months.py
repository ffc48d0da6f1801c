"""When incidents occur: monthly and yearly series, month ranks, peak months, busiest days.

All of these count raw incident rows (re-sent duplicates included) by the
calendar of the occurrence date. Unparseable dates form a NULL group, which is
treated as a year of its own.

Plan shape of :func:`peak_months`: scan two columns at most, partial count per
``(year, month)`` before the shuffle, final count, then a window ranked per
year over at most 12 rows per year. The shuffle carries one row per month per
task whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from patrolstat.functions.codes import integer_text
from patrolstat.functions.dates import as_timestamp
from patrolstat.operators.aggregates import count_by, rank_within, top_n_per_group
from patrolstat.sources.tables import read_table


def with_calendar(df: DataFrame, col: str = "date_occ") -> DataFrame:
    """Add ``year`` and ``month`` (int) of the occurrence date; NULL if it does not parse."""
    ts = as_timestamp(df, col)
    return df.withColumns({"year": F.year(ts), "month": F.month(ts)})


def monthly_counts(incidents: DataFrame, date_col: str = "date_occ") -> DataFrame:
    """Incident rows per ``(year, month)`` of occurrence."""
    return count_by(with_calendar(incidents.select(date_col), date_col), "year", "month", name="crime_total")


def month_ranks(incidents: DataFrame, date_col: str = "date_occ") -> DataFrame:
    """Every month of each year ranked by descending count; ties share a rank."""
    return rank_within(monthly_counts(incidents, date_col), ["year"], "crime_total").select(
        "year", "month", "crime_total", "ranking"
    )


def peak_months(incidents: DataFrame, n: int = 3, date_col: str = "date_occ") -> DataFrame:
    """The ``n`` busiest months of each year, ties included, ordered by year then count descending."""
    ranked = top_n_per_group(monthly_counts(incidents, date_col), ["year"], "crime_total", n)
    return ranked.select("year", "month", "crime_total", "ranking").orderBy(
        F.asc("year"), F.desc("crime_total"), F.asc("month")
    )


# Spark SQL of the busiest-months report over the raw incidents, which are passed to it by name.
PEAK_MONTHS_SPARK_SQL = """
SELECT year, month, crime_total, ranking
FROM (
    SELECT year, month, COUNT(*) AS crime_total,
           RANK() OVER (PARTITION BY year ORDER BY COUNT(*) DESC) AS ranking
    FROM (
        SELECT year(try_to_timestamp(date_occ, 'MM/dd/yyyy hh:mm:ss a')) AS year,
               month(try_to_timestamp(date_occ, 'MM/dd/yyyy hh:mm:ss a')) AS month
        FROM {incidents}
    ) AS dated
    GROUP BY year, month
) AS ranked
WHERE ranking <= {n}
ORDER BY year ASC, crime_total DESC, month ASC
"""


def peak_months_sql(spark: SparkSession, incidents: DataFrame, n: int = 3) -> DataFrame:
    """:func:`peak_months` as one SQL statement over ``incidents``; the session's own views stay as they are."""
    return spark.sql(PEAK_MONTHS_SPARK_SQL, incidents=incidents, n=int(n))


def yearly_totals(incidents: DataFrame, date_col: str = "date_occ") -> DataFrame:
    """Incident rows per year of occurrence."""
    return count_by(with_calendar(incidents.select(date_col), date_col), "year", name="crime_total")


def busiest_days(incidents: DataFrame, k: int = 10, date_col: str = "date_occ") -> DataFrame:
    """The ``k`` calendar days with most incidents, ties by earlier day; rows without a day are left out.

    The count per day is a distributed aggregate; the top ``k`` is a
    ``TakeOrderedAndProject`` that keeps ``k`` rows per task, so only those
    reach the final single-partition numbering.
    """
    days = incidents.select(F.to_date(as_timestamp(incidents, date_col)).alias("day")).where(F.col("day").isNotNull())
    top = count_by(days, "day", name="incidents").orderBy(F.desc("incidents"), F.asc("day")).limit(k)
    w = Window.orderBy(F.desc("incidents"), F.asc("day"))
    return top.select(F.row_number().over(w).alias("rank"), "day", "incidents")


def peak_months_by_area(incidents: DataFrame, n: int = 3, date_col: str = "date_occ") -> DataFrame:
    """The ``n`` busiest months of each year within each area (area as integer), ties included."""
    dated = with_calendar(incidents.select(date_col, integer_text(F.col("area")).alias("area_no")), date_col)
    counts = count_by(dated, "area_no", "year", "month", name="crime_total")
    return top_n_per_group(counts, ["area_no", "year"], "crime_total", n).select(
        "area_no", "year", "month", "crime_total", "ranking"
    )


# Jobs over the tables of a folder.


def monthly_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_counts(read_table(spark, folder, "incidents"))


def month_ranks_job(spark: SparkSession, folder: str) -> DataFrame:
    return month_ranks(read_table(spark, folder, "incidents"))


def peak_months_job(spark: SparkSession, folder: str) -> DataFrame:
    return peak_months(read_table(spark, folder, "incidents"))


def peak_months_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    return peak_months_sql(spark, read_table(spark, folder, "incidents"))


def yearly_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_totals(read_table(spark, folder, "incidents"))


def busiest_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_days(read_table(spark, folder, "incidents"))


def peak_months_by_area_job(spark: SparkSession, folder: str) -> DataFrame:
    return peak_months_by_area(read_table(spark, folder, "incidents"))


# DuckDB SQL stating each report's rows, over views named after the tables;
# the test suite compares the Spark plans with them.

_DUCK_CALENDAR = """
    SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month
    FROM (SELECT try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS ts FROM incidents)
"""

MONTHLY_COUNTS_SQL = f"""
SELECT year, month, COUNT(*) AS crime_total FROM ({_DUCK_CALENDAR}) GROUP BY year, month
"""

MONTH_RANKS_SQL = f"""
SELECT year, month, crime_total,
       CAST(RANK() OVER (PARTITION BY year ORDER BY crime_total DESC) AS INTEGER) AS ranking
FROM ({MONTHLY_COUNTS_SQL})
"""

PEAK_MONTHS_SQL = f"""
SELECT * FROM ({MONTH_RANKS_SQL}) WHERE ranking <= 3
"""

YEARLY_TOTALS_SQL = f"""
SELECT year, COUNT(*) AS crime_total FROM ({_DUCK_CALENDAR}) GROUP BY year
"""

BUSIEST_DAYS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY incidents DESC, day ASC) AS INTEGER) AS rank, day, incidents
FROM (
    SELECT CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day, COUNT(*) AS incidents
    FROM incidents
    WHERE try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
    GROUP BY 1
)
QUALIFY rank <= 10
"""

PEAK_MONTHS_BY_AREA_SQL = """
SELECT * FROM (
    SELECT area_no, year, month, crime_total,
           CAST(RANK() OVER (PARTITION BY area_no, year ORDER BY crime_total DESC) AS INTEGER) AS ranking
    FROM (
        SELECT area_no, year, month, COUNT(*) AS crime_total
        FROM (
            SELECT CASE WHEN regexp_full_match(area, '[+-]?[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area_no,
                   CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month
            FROM (SELECT area, try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS ts FROM incidents)
        )
        GROUP BY area_no, year, month
    )
) WHERE ranking <= 3
"""
