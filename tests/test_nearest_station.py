"""Nearest station against a brute-force search over every station, with
stations sharing coordinates (ties go to the smaller division text) and
incidents spread over the globe as well as clustered among the stations.
The points are made up for the test."""

import numpy as np

from patrolstat.functions.geodesic_udf import geodesic_km
from patrolstat.plans.stations import nearest_station, station_site_ranking


def test_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    n, m = 800, 30
    lat = np.concatenate([rng.uniform(-89, 89, n // 2), 34 + rng.uniform(0, 0.3, n // 2)])
    lon = np.concatenate([rng.uniform(-180, 180, n // 2), -118.4 + rng.uniform(0, 0.3, n // 2)])
    ys = np.concatenate([34 + rng.uniform(0, 0.3, m - 4), [1.0, 1.0, 45.0, 45.0]])
    xs = np.concatenate([-118.4 + rng.uniform(0, 0.3, m - 4), [10.0, 10.0, -100.0, -100.0]])
    divisions = [f"D{i:02d}" for i in range(m)]
    # Two pairs of stations share coordinates; the later division text comes first in the table.
    divisions[-4], divisions[-3] = "Z1", "Y1"
    stations = spark.createDataFrame(
        [(i + 1, divisions[i], float(ys[i]), float(xs[i])) for i in range(m)], "prec int, division string, y double, x double"
    )
    incidents = spark.createDataFrame(
        [(i, f"{(i % m) + 1:02d}", float(lat[i]), float(lon[i])) for i in range(n)],
        "dr_no long, area string, lat double, lon double",
    )
    got = {r["dr_no"]: (r["nearest_division"], r["nearest_km"], r["own_area"]) for r in nearest_station(incidents, stations).collect()}

    dist = np.stack([geodesic_km(lat, lon, np.full(n, y), np.full(n, x)) for y, x in zip(ys, xs)], axis=1)
    assert len(got) == n
    for i in range(n):
        best = dist[i].min()
        winners = sorted(divisions[j] for j in range(m) if dist[i, j] == best)
        division, km, own = got[i]
        assert km == best
        assert division == winners[0]
        assert own == (divisions.index(division) == i % m)


def test_site_ranking_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    n = 400
    lat, lon = 34 + rng.uniform(0, 0.3, n).round(3), -118.4 + rng.uniform(0, 0.3, n).round(3)
    district = rng.integers(0, 12, n)
    posts = [(34.05, -118.35), (34.2, -118.2), (34.2, -118.2)]
    stations = spark.createDataFrame([(None, f"D{i}", *post) for i, post in enumerate(posts)], "prec int, division string, y double, x double")
    rows = [(int(d), float(a), float(b)) for d, a, b in zip(district, lat, lon)] + [(99, 0.0, 1.0), (99, None, None)]
    got = station_site_ranking(spark.createDataFrame(rows, "rpt_dist_no int, lat double, lon double"), stations).collect()

    present = np.min([geodesic_km(lat, lon, np.full(n, y), np.full(n, x)) for y, x in posts], axis=0)
    assert sorted(row["rpt_dist_no"] for row in got) == sorted(set(district.tolist()))
    assert [row["saved_km"] for row in got] == sorted((row["saved_km"] for row in got), reverse=True)
    for row in got:
        own = district == row["rpt_dist_no"]
        assert np.allclose((row["site_lat"], row["site_lon"]), (lat[own].mean(), lon[own].mean()), rtol=1e-12)
        gain = present - geodesic_km(lat, lon, np.full(n, row["site_lat"]), np.full(n, row["site_lon"]))
        assert row["nearer_incidents"] == (gain > 0).sum()
        assert np.isclose(row["saved_km"], gain[gain > 0].sum(), rtol=1e-9)


def test_many_stations_are_searched_by_a_join_with_the_same_result(spark, monkeypatch):
    rng = np.random.default_rng(5)
    posts = [(i, f"D{i % 7}", float(y), float(x)) for i, (y, x) in enumerate(zip(34 + rng.uniform(0, 1, 40), -118 + rng.uniform(0, 1, 40)))]
    stations = spark.createDataFrame(posts, "prec int, division string, y double, x double")
    rows = [(i, "03", float(y), float(x)) for i, (y, x) in enumerate(zip(33 + rng.uniform(0, 3, 200), -119 + rng.uniform(0, 3, 200)))]
    incidents = spark.createDataFrame(rows, "dr_no long, area string, lat double, lon double")
    table = sorted(nearest_station(incidents, stations).collect())
    monkeypatch.setattr("patrolstat.plans.stations.LOCAL_STATIONS", 10)
    assert sorted(nearest_station(incidents, stations).collect()) == table
