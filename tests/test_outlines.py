"""Outlines of areas and neighbourhoods of stations against brute force, and a store of which a reader skips most, on made-up points."""

import datetime as dt
import glob
import random

import numpy as np
import pyarrow.parquet as pq

from patrolstat.functions.geodesic_udf import geodesic_km
from patrolstat.plans.outlines import misplaced_incidents
from patrolstat.plans.surroundings import boxes_around, near_incidents, station_surroundings, write_by_place


def holds(corners, point):
    """Whether the smallest convex shape around ``corners`` holds a point: no line leaves it with all corners on the other side."""
    (y, x), others = point, [c for c in corners if c != point]
    if len(others) < len(corners):
        return True
    for a in others:
        for sign in (1, -1):
            # All corners strictly to one side of, or straight ahead on, the ray from the point through a corner.
            side = [sign * ((a[0] - y) * (b[1] - x) - (a[1] - x) * (b[0] - y)) for b in others]
            ahead = [(a[0] - y) * (b[0] - y) + (a[1] - x) * (b[1] - x) > 0 for b in others]
            if all(s > 0 or (s == 0 and f) for s, f in zip(side, ahead)):
                return False
    return True


def test_outlines_match_convex_shapes(spark):
    rng = random.Random(4)
    areas, rows = {}, []
    sizes = {"A": 12, "B": 8, "LINE": 2, "POINT": 1, "NONE": 0}
    for area, size in sizes.items():
        corners = [(rng.randrange(340000, 340040), rng.randrange(-1180040, -1180000)) for _ in range(size)]
        areas[area] = corners
        rows += [(1000 * len(rows) + k, area, y / 10000, x / 10000) for y, x in corners for k in range(3)]
        rows += [(k, area, rng.randrange(340000, 340040) / 10000, rng.randrange(-1180040, -1180000) / 10000) for k in range(120)]
    confirmed = {}
    for dr_no, area, lat, lon in set(rows):
        confirmed.setdefault((area, round(lat * 10000), round(lon * 10000)), set()).add(dr_no)
    corners = {area: [(y, x) for (a, y, x), held in confirmed.items() if a == area and len(held) >= 3] for area in areas}
    expected = {}
    for dr_no, area, lat, lon in set(rows):
        found = sorted(a for a in areas if corners[a] and holds(corners[a], (round(lat * 10000), round(lon * 10000))))
        if corners[area] and area not in found:
            expected[dr_no, area, lat, lon] = found
    incidents = spark.createDataFrame(rows + rows[:50] + [(1, "A", 0.0, 5.0), (1, "A", None, 5.0)], "dr_no long, area_name string, lat double, lon double")
    assert {tuple(r)[:4]: r.found_in for r in misplaced_incidents(incidents).collect()} == expected and len(expected) > 100


def scattered(spark, n):
    rng = np.random.default_rng(5)
    rows = [(i, int(i % 3), "01/02/2020 12:00:00 AM" if i % 5 else None, float(y), float(x)) for i, (y, x) in enumerate(zip(34 + rng.uniform(0, 0.4, n), -118 + rng.uniform(0, 0.4, n)))]
    return rows, spark.createDataFrame(rows, "dr_no long, crm_cd int, date_occ string, lat double, lon double")


def test_neighbourhoods_match_all_distances(spark, tmp_path):
    rows, incidents = scattered(spark, 6000)
    posts = [("A", 34.1, -117.9), ("A", 34.11, -117.9), ("B", 34.3, -117.7), ("FAR", -80.0, 179.999)]
    write_by_place(incidents, str(tmp_path / "store"), files=3)
    stations = spark.createDataFrame(posts, "division string, y double, x double")
    found = {(r.division, r.crm_cd): (r.incidents, r.last_day) for r in station_surroundings(spark, str(tmp_path / "store"), stations, km=2.0).collect()}
    expected = {}
    lat, lon = (np.array([r[k] for r in rows]) for k in (3, 4))
    for division, y, x in posts:
        for k in np.flatnonzero(geodesic_km(lat, lon, np.full(len(lat), y), np.full(len(lat), x)) <= 2.0):
            n, day = expected.get((division, rows[k][1]), (0, None))
            expected[division, rows[k][1]] = (n + 1, dt.date(2020, 1, 2) if rows[k][2] else day)
    assert found == expected and len(expected) == 6


def test_a_filtered_read_skips_row_groups(spark, tmp_path):
    _, incidents = scattered(spark, 60_000)
    store = str(tmp_path / "store")
    write_by_place(incidents, store, files=4, row_group_bytes=40_000)
    place = spark.createDataFrame([(34.2, -117.8)], "lat double, lon double")
    ((south, north, west, east),) = boxes_around(place, 1.0)
    met = total = 0
    for file in glob.glob(f"{store}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        names = [meta.schema.column(k).name for k in range(meta.num_columns)]
        for g in range(meta.num_row_groups):
            lat, lon = (meta.row_group(g).column(names.index(name)).statistics for name in ("lat", "lon"))
            total += 1
            met += lat.max >= south and lat.min <= north and lon.max >= west and lon.min <= east
    assert total >= 20 and met <= total / 4
    near = near_incidents(spark, store, place, 1.0)
    assert "PushedFilters: [Or" in near._jdf.queryExecution().toString() or "GreaterThanOrEqual(lat" in near._jdf.queryExecution().toString()
    assert 0 < near.count() < 1000


def test_many_places_share_boxes(spark):
    places = spark.range(5000).selectExpr("30 + id % 70 / 100 as lat", "10 + id / 5000 as lon")
    boxes = boxes_around(places, 1.0)
    assert 0 < len(boxes) <= 100
    assert all(any(s < r.lat < n and w < r.lon < e for s, n, w, e in boxes) for r in places.sample(0.05, seed=1).collect())
    assert boxes_around(places.limit(0), 1.0) == []
