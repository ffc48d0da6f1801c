"""Typed extracts of the raw incident export: typed views, event timestamps,
one-year and full Parquet conversions and a year-partitioned store.

The conversions are plain scans with column expressions, so they run at full
scan parallelism; only the optional ``files`` setting of the one-year extract
narrows the final write. The year filter is a timestamp range, which reaches
the Parquet scan as a pushed filter once the source is typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.functions.codes import integer_text
from patrolstat.functions.dates import as_timestamp, event_timestamp, in_year
from patrolstat.sources.parquet import write_parquet
from patrolstat.sources.tables import read_parquet, read_table
from patrolstat.sources.workspace import scratch_path


def _replace(df: DataFrame, columns: dict) -> DataFrame:
    """``df`` with the given columns replaced in place, keeping column order."""
    return df.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in df.columns])


def incidents_typed(incidents: DataFrame) -> DataFrame:
    """Both dates as timestamps (NULL where the text is no real date) and the area as an integer."""
    return _replace(
        incidents,
        {
            "date_occ": as_timestamp(incidents, "date_occ"),
            "date_rptd": as_timestamp(incidents, "date_rptd"),
            "area": integer_text(F.col("area")),
        },
    )


def incident_timestamps(incidents: DataFrame) -> DataFrame:
    """Per incident: the occurrence day at its HHMM clock time, and whole days until it was reported."""
    occ = F.to_date(as_timestamp(incidents, "date_occ"))
    rptd = F.to_date(as_timestamp(incidents, "date_rptd"))
    return incidents.select(
        "dr_no",
        event_timestamp(occ, F.col("time_occ")).alias("occurred_at"),
        F.datediff(rptd, occ).alias("reported_after_days"),
    )


def with_occurrence_timestamp(incidents: DataFrame) -> DataFrame:
    """All columns in order, with ``date_occ`` parsed to a timestamp."""
    return _replace(incidents, {"date_occ": as_timestamp(incidents, "date_occ")})


def extract_year(incidents: DataFrame, path: str, year: int | None = 2015, files: int | None = 1) -> DataFrame:
    """Write the incidents of ``year`` (all years if None), typed, to Parquet at ``path``; return what was written.

    Earlier output at ``path`` is replaced. ``files=1`` gives a single data
    file; only the write runs in that many tasks, the scan keeps its
    parallelism. The rows of a single file are kept in a scratch folder before
    that. Use ``files=None`` for large extracts.
    """
    typed = with_occurrence_timestamp(incidents)
    if year is not None:
        typed = typed.where(in_year(F.col("date_occ"), year))
    write_parquet(typed, path, mode="overwrite", files=files)
    return read_parquet(incidents.sparkSession, path)


def full_convert(incidents: DataFrame, path: str) -> DataFrame:
    """Write every incident row, typed, to Parquet at ``path`` (replacing earlier output); return it."""
    return extract_year(incidents, path, year=None, files=None)


def write_year_store(incidents: DataFrame, path: str) -> None:
    """Write typed incidents to ``path`` partitioned by occurrence year; rows with no date go to the NULL-year partition."""
    typed = with_occurrence_timestamp(incidents).withColumn("year", F.year("date_occ"))
    write_parquet(typed, path, mode="overwrite", partition_by=["year"])


def stored_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """The incidents of one year in the store at ``path``; no other year's folder is read."""
    return read_parquet(spark, path).where(F.col("year") == year)


def year_partitioned_store(incidents: DataFrame, path: str) -> DataFrame:
    """Write the year store (:func:`write_year_store`) to ``path``; return rows per written partition."""
    write_year_store(incidents, path)
    stored = read_parquet(incidents.sparkSession, path)
    return stored.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("rows"))


# Jobs over the tables of a folder; outputs go to fresh folders under the
# session's checkpoint directory.


def incidents_typed_job(spark: SparkSession, folder: str) -> DataFrame:
    return incidents_typed(read_table(spark, folder, "incidents"))


def incident_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    return incident_timestamps(read_table(spark, folder, "incidents"))


def etl_year_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract_year(read_table(spark, folder, "incidents"), scratch_path(spark, "incidents-2015"), year=2015)


def etl_full_convert_job(spark: SparkSession, folder: str) -> DataFrame:
    return full_convert(read_table(spark, folder, "incidents"), scratch_path(spark, "incidents-typed"))


def year_partitioned_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return year_partitioned_store(read_table(spark, folder, "incidents"), scratch_path(spark, "incidents-by-year"))


# DuckDB SQL stating each report's rows, over views named after the tables.

_DUCK_TS = "try_strptime({c}, '%m/%d/%Y %I:%M:%S %p')"
_DUCK_OCC = _DUCK_TS.format(c="date_occ")

INCIDENTS_TYPED_SQL = f"""
SELECT * REPLACE (
    {_DUCK_OCC} AS date_occ,
    {_DUCK_TS.format(c="date_rptd")} AS date_rptd,
    CASE WHEN regexp_full_match(area, '[+-]?[0-9]+') THEN TRY_CAST(area AS INTEGER) END AS area
) FROM incidents
"""

INCIDENT_TIMESTAMPS_SQL = f"""
SELECT dr_no,
       CASE WHEN time_occ >= 0 AND time_occ <= 2359 AND time_occ % 100 <= 59
            THEN CAST(CAST({_DUCK_OCC} AS DATE) AS TIMESTAMP)
                 + to_hours(CAST(time_occ // 100 AS BIGINT)) + to_minutes(CAST(time_occ % 100 AS BIGINT))
       END AS occurred_at,
       CAST(CAST({_DUCK_TS.format(c="date_rptd")} AS DATE) - CAST({_DUCK_OCC} AS DATE) AS INTEGER)
           AS reported_after_days
FROM incidents
"""

ETL_FULL_CONVERT_SQL = f"""
SELECT * REPLACE ({_DUCK_OCC} AS date_occ) FROM incidents
"""

ETL_YEAR_EXTRACT_SQL = f"""
SELECT * FROM ({ETL_FULL_CONVERT_SQL})
WHERE date_occ >= TIMESTAMP '2015-01-01' AND date_occ < TIMESTAMP '2016-01-01'
"""

YEAR_PARTITIONED_STORE_SQL = f"""
SELECT CAST(year({_DUCK_OCC}) AS INTEGER) AS year, COUNT(*) AS rows FROM incidents GROUP BY 1
"""
