"""Physical steps that reports promise, accuracy of the estimates, and time zones."""

import contextlib
import io
import os
import time

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter, functions as F

from patrolstat.functions.dates import in_year
from patrolstat.functions.geodesic_udf import geodesic_km
from patrolstat.plans import cohorts, extracts, profiles, stations, timeline
from patrolstat.sources import read_table, scratch_path, write_parquet
from patrolstat.streaming import read_snapshot
from tests.conftest import folder


def executed_plan(df):
    df.collect()
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue().split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job,node",
    [
        (cohorts.income_cohort_profile_broadcast_job, "BroadcastHashJoin"),
        (cohorts.income_cohort_profile_merge_job, "SortMergeJoin"),
        (cohorts.income_cohort_profile_shuffle_hash_job, "ShuffledHashJoin"),
        (stations.station_distance_report_broadcast_job, "BroadcastHashJoin"),
        (stations.station_distance_report_repartition_job, "ShuffledHashJoin"),
    ],
)
def test_requested_join_runs(spark, job, node):
    assert node in executed_plan(job(spark, folder("sf0.001")))


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "merge", "shuffle_hash"])
def test_cohorts_scan_incidents_once(spark, strategy):
    tables = [read_table(spark, folder("sf0.001"), name) for name in ("incidents", "geocode", "income")]
    plan = executed_plan(cohorts.income_cohort_profile(*tables, strategy=strategy))
    assert len([line for line in plan.splitlines() if "FileScan parquet" in line and "date_occ" in line]) == 1


def test_store_reads_one_year_only(spark):
    store = scratch_path(spark, "store")
    extracts.write_year_store(read_table(spark, folder("sf0.001"), "incidents"), store)
    assert "PartitionFilters: [isnotnull(year" in executed_plan(extracts.stored_year(spark, store, 2015))


def test_year_extract_is_one_file_and_replaces_earlier_output(spark):
    incidents = read_table(spark, folder("sf0.001"), "incidents")
    path = scratch_path(spark, "extract")
    first = extracts.extract_year(incidents, path, year=2015).count()
    assert extracts.extract_year(incidents, path, year=2015).count() == first
    assert len(spark.read.parquet(path).inputFiles()) == 1


@pytest.mark.parametrize("rows", [0, 20_000])
def test_single_file_is_joined_from_compressed_columns(spark, tmp_path, monkeypatch, rows):
    written, save = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda writer, *args: written.append(writer._df) or save(writer, *args))
    df = spark.range(0, 20_000, 1, 4).where(F.col("id") < rows).select("id", F.concat(F.lit("STREET "), F.col("id") % 50).alias("location"))
    write_parquet(df, str(tmp_path / "rows"), files=1)
    assert [part.rdd.getNumPartitions() for part in written] == [4, 1]
    assert "Exchange" not in written[-1]._jdf.queryExecution().executedPlan().toString()
    stored = spark.read.parquet(str(tmp_path / "rows"))
    (file,) = (tmp_path / "rows").glob("*.parquet")
    assert sum(os.path.getsize(name.removeprefix("file://")) for name in written[-1].inputFiles()) < 2 * file.stat().st_size + 4_000
    assert stored.dtypes == df.dtypes and sorted(stored.collect()) == df.collect()


def test_year_bounds_follow_the_session_zone(spark):
    stamps = spark.sql("SELECT explode(array('2014-12-31 23:59:59','2015-01-01 00:00:00','2015-12-31 23:59:59','2016-01-01 00:00:00')) AS t")
    zone = os.environ["TZ"]
    try:
        os.environ["TZ"] = "America/Los_Angeles"
        time.tzset()
        kept = stamps.where(in_year(F.col("t").cast("timestamp"), 2015)).collect()
    finally:
        os.environ["TZ"] = zone
        time.tzset()
    assert sorted(row.t for row in kept) == ["2015-01-01 00:00:00", "2015-12-31 23:59:59"]


def test_skipped_hour_keeps_its_recorded_time(spark):
    rows = spark.createDataFrame([("03/08/2015 12:00:00 AM", 230)], "date_occ string, time_occ int")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [tuple(row) for row in timeline.hour_weekday_matrix(rows).collect()] == [(1, 2, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_near_points_are_exact():
    rng = np.random.default_rng(5)
    lat, lon = rng.uniform(33, 35, 500), rng.uniform(-119, -117, 500)
    far = rng.uniform(1e-4, 1.5e-3, 500)
    angle = rng.uniform(0, 2 * np.pi, 500)
    lat2, lon2 = lat + far * np.sin(angle), lon + far * np.cos(angle)
    # Over such distances the ellipsoid is flat to within 1e-9 with the radii of curvature at the middle latitude.
    a, e2 = 6378.137, 6.69437999014e-3
    middle = np.radians((lat + lat2) / 2)
    w = 1 - e2 * np.sin(middle) ** 2
    north, east = np.radians(lat2 - lat) * a * (1 - e2) / w**1.5, np.radians(lon2 - lon) * a * np.cos(middle) / w**0.5
    assert np.allclose(geodesic_km(lat, lon, lat2, lon2), np.hypot(north, east), rtol=1e-9, atol=0)


def test_estimates_are_close(spark, duck):
    con = duck("sf0.01")
    exact = dict(con.execute("SELECT area, COUNT(DISTINCT (lat, lon)) FROM incidents WHERE lat <> 0 AND lon <> 0 GROUP BY area").fetchall())
    found = profiles.approx_distinct_locations_by_area_job(spark, folder("sf0.01")).collect()
    assert len(found) == len(exact) and all(abs(row.locations - exact[row.area]) <= max(1, 0.05 * exact[row.area]) for row in found)
    tables = [read_table(spark, folder("sf0.01"), name) for name in ("incidents", "stations")]
    distances = stations.station_distances(*tables).select("division", "distance_km").toPandas()
    for row in stations.approx_median_distance_by_division(*tables).collect():
        own = distances.distance_km[distances.division == row.division]
        below, upto = (own < row.median_km).mean(), (own <= row.median_km).mean()
        assert below - 0.001 - 1 / len(own) <= 0.5 <= upto + 0.001 + 1 / len(own)


def test_rows_that_differ_in_which_column_is_null_are_no_repeats(spark):
    row = {name: None for name in ("date_occ", "time_occ", "area", "lat", "lon", "vict_descent")}
    schema = "date_occ string, time_occ int, area string, lat double, lon double, vict_descent string, premis_desc string, status string"
    rows = [(*row.values(), "A", None), (*row.values(), None, "A"), (*row.values(), None, "A")]
    assert profiles.parse_failure_counts(spark.createDataFrame(rows, schema)).first().repeated_rows == 1


def test_readers_skip_an_incomplete_snapshot(spark):
    sink = scratch_path(spark, "snapshots")
    spark.range(3).write.parquet(f"{sink}/batch-000000000001")
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{sink}/batch-000000000002")
    assert read_snapshot(spark, sink).count() == 3
