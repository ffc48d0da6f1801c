"""The monthly forecast per area: better than last year's count, and blind to the year that it forecasts."""

import duckdb
import pytest
from pyspark.sql import functions as F

from patrolstat.plans.forecasts import area_month_forecast
from patrolstat.plans.profiles import DUCK_DATE_OCC
from tests.conftest import folder

COUNTS = f"""
SELECT area_name, CAST(month({DUCK_DATE_OCC}) AS INTEGER) AS month, COUNT(*) AS n
FROM '{{}}/incidents.parquet' WHERE year({DUCK_DATE_OCC}) = {{}} GROUP BY 1, 2
"""


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "sf0.1"])
def test_beats_the_same_month_of_last_year(spark, data):
    before, actual = ({row[:2]: row[2] for row in duckdb.sql(COUNTS.format(folder(data), year)).fetchall()} for year in (2023, 2024))
    rows = area_month_forecast(spark.read.parquet(folder(data) + "/incidents.parquet")).collect()
    assert len(rows) == 12 * len({row["area_name"] for row in rows})
    assert all(row["actual"] == actual.get((row["area_name"], row["month"]), 0) and row["forecast"] >= 0 for row in rows)
    error = sum(abs(row["forecast"] - row["actual"]) for row in rows)
    assert error <= sum(abs(before.get((row["area_name"], row["month"]), 0) - row["actual"]) for row in rows)


def test_forecast_ignores_its_own_year(spark):
    incidents = spark.read.parquet(folder("sf0.001") + "/incidents.parquet")
    earlier = incidents.where(~F.coalesce(F.substring("date_occ", 7, 4) >= "2024", F.lit(False)))
    whole, part = ({(r["area_name"], r["month"]): r["forecast"] for r in area_month_forecast(rows).collect()} for rows in (incidents, earlier))
    assert whole == part
