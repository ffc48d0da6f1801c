"""Who and where: per-area counts and weapon codes, the victim descent profile,
the row filters the other reports start from, a data-quality summary and an
approximate count of distinct locations per area.

The filters keep whole rows and every column; their predicates are plain
comparisons on stored columns, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.functions.codes import integer_text
from patrolstat.functions.dates import as_timestamp, valid_hhmm
from patrolstat.functions.labels import DESCENT_LABELS, decode_labels
from patrolstat.operators.aggregates import collect_sorted_set, count_by
from patrolstat.operators.filters import known_descent, valid_coordinates, weapon_prefix
from patrolstat.sources.tables import read_table


def area_counts(incidents: DataFrame) -> DataFrame:
    """Incident rows per exact area text (NULL is one group)."""
    return count_by(incidents.select("area"), "area", name="incidents")


def area_weapon_codes(incidents: DataFrame) -> DataFrame:
    """Per area text, the ascending distinct non-NULL weapon codes (empty list if none).

    Distinct codes are gathered by partial aggregation, so even the busiest
    area sends each task's small set of codes, never its rows.
    """
    return collect_sorted_set(incidents.select("area", "weapon_used_cd"), "area", "weapon_used_cd", "weapon_codes")


def victim_descent_profile(incidents: DataFrame) -> DataFrame:
    """Incident rows per exact victim descent code, with the readable label of the code."""
    counts = count_by(incidents.select("vict_descent"), "vict_descent", name="total_victims")
    return counts.select(
        F.col("vict_descent").alias("descent_code"),
        decode_labels(F.col("vict_descent")).alias("descent"),
        "total_victims",
    )


def known_descent_incidents(incidents: DataFrame) -> DataFrame:
    """Incident rows whose victim descent is recorded (not NULL, not exactly ``'X'``)."""
    return known_descent(incidents)


def valid_coordinate_incidents(incidents: DataFrame) -> DataFrame:
    """Incident rows whose latitude and longitude are both present and non-zero."""
    return valid_coordinates(incidents)


def weapon_prefix_incidents(incidents: DataFrame, prefix: str = "1") -> DataFrame:
    """Incident rows whose weapon code, as decimal text, starts with ``prefix``."""
    return weapon_prefix(incidents, prefix)


def parse_failure_counts(incidents: DataFrame) -> DataFrame:
    """One row: total rows and how many fail each parse or validity rule, and repeated rows.

    Computed in one shuffle, which carries a digest of each row and the rules
    it fails in place of its columns. Each group of equal rows contributes its
    size to every rule that it fails. Repeated rows are the group sizes minus one.
    """
    n = F.col("rows")
    ts = as_timestamp(incidents, "date_occ")
    lat, lon = F.col("lat"), F.col("lon")
    rules = {
        "bad_date": ts.isNull(),
        "bad_time": ~valid_hhmm(F.col("time_occ")),
        "bad_area": integer_text(F.col("area")).isNull(),
        "bad_coordinates": lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0),
        "unknown_descent": F.col("vict_descent").isNull() | (F.col("vict_descent") == "X"),
    }
    # Only columns that hold a value are named in the JSON text, so rows that differ in which one is NULL stay apart.
    digest = F.sha2(F.to_json(F.struct(*incidents.columns)), 256).alias("digest")
    judged = incidents.select(digest, *(rule.alias(name) for name, rule in rules.items()))
    groups = judged.groupBy("digest", *rules).agg(F.count(F.lit(1)).alias("rows"))
    return groups.agg(
        F.sum(n).cast("bigint").alias("total_rows"),
        *[F.coalesce(F.sum(F.when(F.col(name), n)), F.lit(0)).cast("bigint").alias(name) for name in rules],
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
    ).select(
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        *rules,
        "repeated_rows",
    )


def approx_distinct_locations_by_area(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per area text, an estimate of the distinct ``(lat, lon)`` points with valid coordinates.

    A HyperLogLog++ sketch per area (relative standard deviation ``rsd``): each
    task sends one sketch per area, so a hot area costs no more than any other.
    """
    points = valid_coordinates(incidents.select("area", "lat", "lon"))
    return points.groupBy("area").agg(
        F.approx_count_distinct(F.struct("lat", "lon"), rsd).cast("bigint").alias("locations")
    )


# Jobs over the tables of a folder.


def area_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return area_counts(read_table(spark, folder, "incidents"))


def area_weapon_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    return area_weapon_codes(read_table(spark, folder, "incidents"))


def victim_descent_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return victim_descent_profile(read_table(spark, folder, "incidents"))


def known_descent_incidents_job(spark: SparkSession, folder: str) -> DataFrame:
    return known_descent_incidents(read_table(spark, folder, "incidents"))


def valid_coordinate_incidents_job(spark: SparkSession, folder: str) -> DataFrame:
    return valid_coordinate_incidents(read_table(spark, folder, "incidents"))


def weapon_prefix_incidents_job(spark: SparkSession, folder: str) -> DataFrame:
    return weapon_prefix_incidents(read_table(spark, folder, "incidents"))


def parse_failure_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_failure_counts(read_table(spark, folder, "incidents"))


def approx_distinct_locations_by_area_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_locations_by_area(read_table(spark, folder, "incidents"))


# DuckDB SQL stating each report's rows, over views named after the tables.

DUCK_DATE_OCC = "try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')"
DUCK_AREA_NO = "CASE WHEN regexp_full_match(area, '[+-]?[0-9]+') THEN TRY_CAST(area AS INTEGER) END"
DUCK_DESCENT_LABEL = (
    "CASE vict_descent "
    + " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in DESCENT_LABELS.items())
    + " ELSE 'Unknown' END"
)

AREA_COUNTS_SQL = """
SELECT area, COUNT(*) AS incidents FROM incidents GROUP BY area
"""

AREA_WEAPON_CODES_SQL = """
SELECT area,
       COALESCE(list_sort(list(DISTINCT weapon_used_cd) FILTER (WHERE weapon_used_cd IS NOT NULL)), [])
           AS weapon_codes
FROM incidents GROUP BY area
"""

VICTIM_DESCENT_PROFILE_SQL = f"""
SELECT vict_descent AS descent_code, {DUCK_DESCENT_LABEL} AS descent, COUNT(*) AS total_victims
FROM incidents GROUP BY vict_descent
"""

KNOWN_DESCENT_INCIDENTS_SQL = """
SELECT * FROM incidents WHERE vict_descent IS NOT NULL AND vict_descent <> 'X'
"""

VALID_COORDINATE_INCIDENTS_SQL = """
SELECT * FROM incidents WHERE lat <> 0 AND lon <> 0
"""

WEAPON_PREFIX_INCIDENTS_SQL = """
SELECT * FROM incidents WHERE starts_with(CAST(weapon_used_cd AS VARCHAR), '1')
"""

PARSE_FAILURE_COUNTS_SQL = f"""
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE {DUCK_DATE_OCC} IS NULL) AS bad_date,
       COUNT(*) FILTER (WHERE NOT COALESCE(time_occ >= 0 AND time_occ <= 2359 AND time_occ % 100 <= 59, FALSE))
           AS bad_time,
       COUNT(*) FILTER (WHERE ({DUCK_AREA_NO}) IS NULL) AS bad_area,
       COUNT(*) FILTER (WHERE lat IS NULL OR lon IS NULL OR lat = 0 OR lon = 0) AS bad_coordinates,
       COUNT(*) FILTER (WHERE vict_descent IS NULL OR vict_descent = 'X') AS unknown_descent,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM incidents)) AS repeated_rows
FROM incidents
"""
