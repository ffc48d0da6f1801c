"""Table loading.

Every table is a Parquet file (or folder) named after the table inside one
folder. The incident schema is spelled out once here so that text inputs can be
bound to it by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column names and types of the raw incident export, in file order.
INCIDENT_SCHEMA = (
    "dr_no BIGINT, date_rptd STRING, date_occ STRING, time_occ INT, area STRING, "
    "area_name STRING, rpt_dist_no INT, crm_cd INT, crm_cd_desc STRING, mocodes STRING, "
    "vict_age INT, vict_sex STRING, vict_descent STRING, premis_cd INT, premis_desc STRING, "
    "weapon_used_cd INT, weapon_desc STRING, status STRING, status_desc STRING, "
    "location STRING, cross_street STRING, lat DOUBLE, lon DOUBLE"
)

INCIDENT_COLUMNS = tuple(part.strip().split(" ")[0] for part in INCIDENT_SCHEMA.split(","))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema from its footers."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
