"""Official totals of records with every subtotal, in one pass over the incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from patrolstat.functions.dates import as_timestamp
from patrolstat.plans.profiles import DUCK_DATE_OCC
from patrolstat.sources.tables import read_table

KEYS = ("area_name", "crm_cd", "year")


def official_totals(incidents: DataFrame) -> DataFrame:
    """``records``, the number of different report numbers, for each combination of area, offence and year and all their totals.

    ``level`` names the columns that a row is about, joined by ``+``, or is
    ``total``; it tells a total over all years from the records without a
    usable date. A record counts once in every row it belongs to, so totals
    can be lower than the sum of their parts. Most records belong to one
    combination only: their first copy is simply counted. Only the numbers of
    the others have to be told apart in each total.
    """
    year = F.year(as_timestamp(incidents, "date_occ")).alias("year")
    record, combination = Window.partitionBy("dr_no").orderBy(*KEYS), F.struct(*KEYS)
    every = record.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    facts = incidents.select("dr_no", "area_name", "crm_cd", year).withColumns({
        "copy": F.row_number().over(record), "one": F.first(combination).over(every).eqNullSafe(F.last(combination).over(every)),
    })
    alone = F.count_if(F.col("one") & (F.col("copy") == 1) & F.col("dr_no").isNotNull())
    records = alone + F.count_distinct(F.when(~F.col("one"), F.col("dr_no")))
    named = F.concat_ws("+", *(F.when(F.grouping(key) == 0, key) for key in KEYS))
    totals = facts.cube(*KEYS).agg(F.when(named == "", "total").otherwise(named).alias("level"), records.alias("records"))
    return totals.select("level", *KEYS, "records")


def official_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return official_totals(read_table(spark, folder, "incidents"))


OFFICIAL_TOTALS_SQL = f"""
WITH facts AS (SELECT dr_no, area_name, crm_cd, CAST(year({DUCK_DATE_OCC}) AS INTEGER) AS year FROM incidents)
SELECT COALESCE(NULLIF(concat_ws('+', CASE WHEN GROUPING(area_name) = 0 THEN 'area_name' END,
                                 CASE WHEN GROUPING(crm_cd) = 0 THEN 'crm_cd' END,
                                 CASE WHEN GROUPING(year) = 0 THEN 'year' END), ''), 'total') AS level,
       area_name, crm_cd, year, COUNT(DISTINCT dr_no) AS records
FROM facts GROUP BY CUBE (area_name, crm_cd, year)
"""
