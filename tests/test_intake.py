"""Deliveries to the store kept by year, under any name, and the removal of scratch data."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from patrolstat.plans import intake
from patrolstat.plans.extracts import write_year_store
from patrolstat.plans.intake import add_delivery, delivery_counts
from patrolstat.sources import drop_scratch, read_table, scratch_path
from patrolstat.sources.workspace import materialise
from tests.conftest import folder


def test_deliveries_may_have_numbers_as_names(spark, tmp_path):
    incidents = read_table(spark, folder("sf0.001"), "incidents").limit(50)
    store = str(tmp_path / "store")
    assert add_delivery(incidents, store, "007") and not add_delivery(incidents, store, "007")
    assert add_delivery(incidents, store, "7")
    rows = delivery_counts(spark, store, "007").collect()
    assert sum(row.rows_added for row in rows) == 50 == sum(row.rows_before for row in rows)


def test_scratch_data_goes_in_one_step(spark):
    kept = scratch_path(spark, "a")
    materialise(spark.range(3), "numbers")
    scratch = os.path.dirname(kept)
    assert os.listdir(scratch)
    drop_scratch(spark)
    assert not os.path.exists(scratch) and os.path.exists(os.path.dirname(scratch))
    assert materialise(spark.range(3), "numbers").count() == 3


@pytest.mark.parametrize("write", [write_year_store, lambda incidents, store: add_delivery(incidents, store, "first")])
def test_rows_are_not_sorted_to_write_them_by_year(spark, tmp_path, monkeypatch, write):
    name, seen, parquet = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(name)

    def written(writer, path):
        seen.append(int(spark.conf.get(name)))
        parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", written)
    write(read_table(spark, folder("sf0.001"), "incidents"), str(tmp_path / "store"))
    assert seen[0] > 20 and spark.conf.get(name) == before


@pytest.mark.parametrize("most", [0, 100])
def test_repeated_rows_are_counted_whether_few_or_many(spark, tmp_path, monkeypatch, most):
    """Made-up rows: one comes three times, one twice without a date, and two differ in a missing text only."""
    monkeypatch.setattr(intake, "MOST_REPEATED", most)
    day = "01/02/2015 12:00:00 AM"
    rows = [(1, "a", day)] * 3 + [(2, "a", None)] * 2 + [(3, None, day), (3, "a", day)]
    incidents = spark.createDataFrame(rows, "dr_no long, location string, date_occ string").selectExpr(
        "*", f"'{day}' as date_rptd", "100 as time_occ", "'07' as area", "34.0D as lat", "-118.0D as lon"
    )
    found = intake.clean_incident_load(incidents, f"{tmp_path}/accepted", f"{tmp_path}/quarantine")
    assert sorted(map(tuple, found.collect())) == [(1, 3, []), (2, 2, ["date"]), (3, 1, []), (3, 1, [])]


def test_rows_are_read_once_each_to_find_repeats_set_odd_ones_apart_and_accept_the_rest(spark, tmp_path):
    """Made-up rows: a usable and an unusable one come twice, one is empty, and two share a number."""
    day, read = "01/02/2015 12:00:00 AM", spark.sparkContext.accumulator(0)
    rows = [(1, "07", day, 100, 34.0)] * 2 + [(2, "07", day, 2500, 34.0)] * 2 + [(None,) * 5, (3, "7", day, 100, 34.0), (3, "x", day, 100, 0.0)]

    def received(row):
        read.add(1)
        return row

    schema = "dr_no long, area string, date_occ string, time_occ int, lat double"
    incidents = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(received), schema).selectExpr("*", "date_occ as date_rptd", "lat as lon")
    intake.clean_incident_load(incidents, f"{tmp_path}/accepted", f"{tmp_path}/quarantine")
    accepted = spark.read.parquet(f"{tmp_path}/accepted").select("dr_no", "area", "copies").collect()
    assert sorted(map(tuple, accepted)) == [(1, 7, 2), (3, 7, 1)]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").select("dr_no", "area", "copies", "reasons").collect()
    assert sorted(map(tuple, quarantine), key=str) == [
        (2, "07", 2, ["time"]), (3, "x", 1, ["area", "coordinates"]), (None, None, 1, ["area", "coordinates", "date", "time"])
    ]
    assert read.value == 3 * len(rows)
