"""Location repair against brute force over every ZIP point. The addresses and points are made up for the test."""

from collections import Counter

import numpy as np
import pytest

from patrolstat.functions.geodesic_udf import geodesic_km
from patrolstat.plans.locations import incident_location_repair

INCIDENT = "dr_no long, location string, area_name string, lat double, lon double"
GEOCODE = "lat double, lon double, zip_raw string"


def _repaired(spark, incidents, geocode):
    found = incident_location_repair(spark.createDataFrame(incidents, INCIDENT), spark.createDataFrame(geocode, GEOCODE))
    return [tuple(row) for row in found.collect()]


def test_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    points = [(round(34 + a, 4), round(-118.3 + b, 4)) for a, b in rng.uniform(0, 0.2, (60, 2)).tolist()]
    points += [(-60.0, 179.9999), (89.9, 10.0), (34.0, 61.7)]
    incidents = []
    for n in range(600):
        lat, lon = points[int(rng.integers(len(points)))] if n % 5 else [(None, None), (0.0, 0.0), (34.1, 0.0), (None, -118.3)][n // 5 % 4]
        incidents.append((n, f"{int(rng.integers(40))} MAIN ST", f"AREA {n % 2}", lat, lon))
    incidents += [(700, "NOWHERE", "AREA 0", None, None), (701, "TIE", "A", 34.2, -118.2), (702, "TIE", "A", 34.1, -118.1), (703, "TIE", "A", 0.0, 1.0)]
    incidents += incidents[:20]
    geocode = [(*points[i], f"9{i:04d}") for i in range(0, 60, 3)]
    geocode += [(*points[0], "90000-1234"), (*points[3], "11111;22222"), (*points[1], "9000"), (*points[4], "900001"), (*points[7], None), (*points[2], "")]
    geocode += [(-60.0, -179.9999, "70000"), *geocode[:5]]

    zips = [(lat, lon, text[:5]) for lat, lon, text in geocode if text and len(text) >= 5 and text[:5].isdigit() and text[5:6] in ("", ";", "-")]
    usual = {}
    for _, place, area, lat, lon in incidents:
        if lat and lon:
            usual.setdefault((place, area), Counter())[lat, lon] += 1
    want = []
    for n, place, area, lat, lon in incidents:
        if not (lat and lon):
            counts = usual.get((place, area))
            lat, lon = min(counts, key=lambda point: (-counts[point], point)) if counts else (None, None)
        if lat is None:
            want.append((n, None, None, None, None))
            continue
        km = geodesic_km(np.full(len(zips), lat), np.full(len(zips), lon), *np.array([z[:2] for z in zips]).T)
        want.append((n, lat, lon, min(z[2] for z, d in zip(zips, km) if d <= km.min() + 1e-6), pytest.approx(km.min(), abs=1e-9)))
    got = _repaired(spark, incidents, geocode)
    assert sorted(got, key=lambda row: row[0]) == sorted(want, key=lambda row: row[0])


def test_no_zip_points(spark):
    assert _repaired(spark, [(1, "A", "B", 34.0, -118.0)], [(34.0, -118.0, "none")]) == [(1, 34.0, -118.0, None, None)]
