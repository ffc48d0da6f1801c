import datetime as dt

import pytest
from pyspark.sql import functions as F

from patrolstat.plans import months
from tests.conftest import as_multiset, assert_same_rows, folder

CASES = {
    "monthly_counts": (months.monthly_counts_job, months.MONTHLY_COUNTS_SQL),
    "month_ranks": (months.month_ranks_job, months.MONTH_RANKS_SQL),
    "peak_months": (months.peak_months_job, months.PEAK_MONTHS_SQL),
    "peak_months_sql": (months.peak_months_sql_job, months.PEAK_MONTHS_SQL),
    "yearly_totals": (months.yearly_totals_job, months.YEARLY_TOTALS_SQL),
    "busiest_days": (months.busiest_days_job, months.BUSIEST_DAYS_SQL),
    "peak_months_by_area": (months.peak_months_by_area_job, months.PEAK_MONTHS_BY_AREA_SQL),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, name, data):
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder(data)), duck(data).execute(sql).fetchall())


def test_schema(spark):
    df = months.peak_months_job(spark, folder("sf0.001"))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        ("year", "int"),
        ("month", "int"),
        ("crime_total", "bigint"),
        ("ranking", "int"),
    ]


def test_ties_keep_gaps_and_null_group(spark):
    # Monthly counts 9, 7, 5, 5, 2 in 2015 and two unparseable dates.
    rows = []
    for month, n in zip((1, 2, 3, 4, 5), (9, 7, 5, 5, 2)):
        rows += [(f"{month:02d}/10/2015 12:00:00 AM",)] * n
    rows += [("02/31/2015 12:00:00 AM",), ("bad",)]
    df = spark.createDataFrame(rows, "date_occ string")
    got = [tuple(r) for r in months.peak_months(df).collect()]
    assert got == [(None, None, 2, 1), (2015, 1, 9, 1), (2015, 2, 7, 2), (2015, 3, 5, 3), (2015, 4, 5, 3)]


def test_typed_dates_give_the_same_report(spark):
    raw = spark.read.parquet(folder("sf0.001") + "/incidents.parquet")
    typed = raw.withColumn("date_occ", F.try_to_timestamp("date_occ", F.lit("MM/dd/yyyy hh:mm:ss a")))
    assert as_multiset(months.peak_months(raw).collect()) == as_multiset(months.peak_months(typed).collect())


def test_busiest_days_order(spark):
    df = months.busiest_days_job(spark, folder("sf0.01"))
    rows = df.collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(isinstance(r["day"], dt.date) for r in rows)


def test_sql_form_leaves_views_alone(spark):
    spark.range(3).createOrReplaceTempView("incidents")
    try:
        incidents = spark.createDataFrame([("01/05/2015 12:00:00 AM",)], "date_occ string")
        assert [tuple(r) for r in months.peak_months_sql(spark, incidents).collect()] == [(2015, 1, 1, 1)]
        assert spark.table("incidents").count() == 3
    finally:
        spark.catalog.dropTempView("incidents")
