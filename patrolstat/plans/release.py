"""Release of the records to the public in which nobody stands out.

Every published combination of details is shared by several records. What is
too rare with all details gets another chance with fewer of them, and the
rest is withheld.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.functions.dates import as_timestamp
from patrolstat.plans.profiles import DUCK_DATE_OCC
from patrolstat.sources.csv import read_csv, write_csv
from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import scratch_path

LEAST_RECORDS = 5
DETAILS = ("year", "month", "area_name", "crm_cd_desc", "vict_sex", "age_band")
# Details that are left out in each round.
DROPPED = ((), ("month",), ("month", "vict_sex", "age_band"))
RELEASE_SCHEMA = "round int, year int, month int, area_name string, crm_cd_desc string, vict_sex string, age_band int, records bigint"
# Text for a missing value in the file, so that empty text stays what it is.
MISSING = "\\N"


def anonymous_release(incidents: DataFrame, least_records: int = LEAST_RECORDS) -> DataFrame:
    """``round``, the details and the number of ``records`` for each combination that at least ``least_records`` records share.

    Records whose combination is shared by fewer go to the next round, where the details in ``DROPPED`` are NULL.
    """
    day = as_timestamp(incidents, "date_occ")
    age = F.when(F.col("vict_age") >= 1, F.floor(F.col("vict_age") / 10).cast("int") * 10)
    left = incidents.select(
        "dr_no", F.year(day).alias("year"), F.month(day).alias("month"), "area_name", "crm_cd_desc", "vict_sex", age.alias("age_band")
    ).distinct()
    released = None
    for number, dropped in enumerate(DROPPED, 1):
        own = [F.lit(None).cast(left.schema[name].dataType).alias(name) if name in dropped else F.col(name) for name in DETAILS]
        shared = left.select("dr_no", *own).groupBy(*DETAILS).agg(F.count_distinct("dr_no").alias("records"))
        shared = shared.where(F.col("records") >= least_records).select(F.lit(number).alias("round"), *DETAILS, "records")
        released = shared if released is None else released.unionByName(shared)
        if number < len(DROPPED):
            out = shared.select(*(F.col(name).alias(f"out_{name}") for name in DETAILS))
            same = [F.col(name).eqNullSafe(F.col(f"out_{name}")) for name in DETAILS if name not in dropped]
            left = left.join(out, same, "left_anti")
    return released


def write_release(incidents: DataFrame, path: str, least_records: int = LEAST_RECORDS) -> None:
    """Write the release as CSV with a header to ``path``, in place of an earlier one; nothing else is written anywhere."""
    write_csv(anonymous_release(incidents, least_records), path, null_value=MISSING, line_sep="\n")


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a release written by :func:`write_release`."""
    return read_csv(spark, path, schema=RELEASE_SCHEMA, null_value=MISSING, line_sep="\n")


def anonymous_release_job(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "release")
    write_release(read_table(spark, folder, "incidents"), path)
    return read_release(spark, path)


def _round(number: int, source: str, dropped: tuple[str, ...]) -> str:
    """Facts of ``source`` with the number of records that share their details in one round."""
    details = ", ".join(f"NULL AS {name}" if name in dropped else name for name in DETAILS)
    kept = ", ".join(name for name in DETAILS if name not in dropped)
    return f"""
shared{number} AS (SELECT {number} AS round, {details}, COUNT(DISTINCT dr_no) AS records FROM {source} GROUP BY {kept} HAVING records >= 5),
left{number} AS (SELECT * FROM {source} f WHERE NOT EXISTS (SELECT 1 FROM shared{number} s
    WHERE {' AND '.join(f's.{name} IS NOT DISTINCT FROM f.{name}' for name in kept.split(', '))}))"""


ANONYMOUS_RELEASE_SQL = f"""
WITH facts AS (
    SELECT DISTINCT dr_no, year({DUCK_DATE_OCC}) AS year, month({DUCK_DATE_OCC}) AS month, area_name, crm_cd_desc, vict_sex,
           CASE WHEN vict_age >= 1 THEN vict_age // 10 * 10 END AS age_band
    FROM incidents
), {_round(1, "facts", DROPPED[0])}, {_round(2, "left1", DROPPED[1])}, {_round(3, "left2", DROPPED[2])}
SELECT * FROM shared1 UNION ALL SELECT * FROM shared2 UNION ALL SELECT * FROM shared3
"""
