"""Ellipsoidal distance: the native expression against the vectorised solver,
a published worked example, and the edge rows (nulls, identical points,
nearly antipodal pairs)."""

import numpy as np
import pytest

from patrolstat.functions.geodesic import with_distance
from patrolstat.functions.geodesic_udf import geodesic_km, geodesic_km_udf

SCHEMA = "a double, b double, c double, d double"


def _dms(d, m, s):
    return d + m / 60 + s / 3600


def test_vincenty_worked_example(spark):
    # Flinders Peak to Buninyong, the example of Vincenty's 1975 paper: 54972.271 m.
    row = (-_dms(37, 57, 3.72030), _dms(144, 25, 29.52440), -_dms(37, 39, 10.15610), _dms(143, 55, 35.38390))
    df = spark.createDataFrame([row], SCHEMA)
    got = with_distance(df, "a", "b", "c", "d").first()["distance_km"]
    assert got == pytest.approx(54.972271, abs=1e-6)
    udf = df.select(geodesic_km_udf("a", "b", "c", "d").alias("k")).first()["k"]
    assert udf == pytest.approx(54.972271, abs=1e-6)


def test_native_matches_vectorised_solver(spark):
    rng = np.random.default_rng(11)
    n = 5000
    lat1, lon1 = rng.uniform(-89, 89, n), rng.uniform(-180, 180, n)
    # Second points within 120 degrees of longitude: far from the antipode.
    lat2, lon2 = rng.uniform(-89, 89, n), lon1 + rng.uniform(-120, 120, n)
    rows = [tuple(float(v) for v in r) for r in zip(lat1, lon1, lat2, lon2)]
    got = np.array([r[0] for r in with_distance(spark.createDataFrame(rows, SCHEMA), "a", "b", "c", "d")
                    .select("distance_km").collect()])
    want = geodesic_km(lat1, lon1, lat2, lon2)
    assert np.max(np.abs(got - want)) < 1e-6


def test_edge_rows(spark):
    rows = [
        (34.05, -118.25, 34.05, -118.25),  # identical points
        (None, -118.25, 34.0, -118.0),  # missing latitude
        (95.0, 0.0, 0.0, 0.0),  # latitude beyond the pole
        (float("nan"), 0.0, 1.0, 1.0),  # not a number
        (0.0, 0.0, 0.0, 90.0),  # along the equator
        (90.0, 0.0, -90.0, 0.0),  # pole to pole
    ]
    got = [r[0] for r in with_distance(spark.createDataFrame(rows, SCHEMA), "a", "b", "c", "d")
           .select("distance_km").collect()]
    assert got[0] == 0.0
    assert got[1] is None and got[2] is None and got[3] is None
    assert got[4] == pytest.approx(6378.137 * np.pi / 2, rel=1e-12)
    assert got[5] == pytest.approx(20003.931458, abs=1e-5)


def test_nearly_antipodal_pairs(spark):
    df = spark.createDataFrame([(0.5, 0.0, -0.5, 179.7)], SCHEMA)
    with pytest.raises(Exception, match="did not converge"):
        with_distance(df, "a", "b", "c", "d").collect()
    got = df.select(geodesic_km_udf("a", "b", "c", "d").alias("k")).first()["k"]
    # Equator-crossing geodesics cannot exceed half the meridian plus the equatorial detour.
    assert 19990 < got < 20004
    # Symmetric in its endpoints.
    back = df.select(geodesic_km_udf("c", "d", "a", "b").alias("k")).first()["k"]
    assert back == pytest.approx(got, abs=1e-6)
