"""Ellipsoidal distance for any pair of points, as a vectorised pandas UDF.

:func:`geodesic_km` works on NumPy arrays. Each pair is first solved by
Vincenty's inverse iteration run to convergence. Pairs where that iteration
fails, the nearly antipodal ones, are solved by bisection on the starting
azimuth instead: after ordering the points so that the first lies south of the
equator, the second is no further from the equator and the longitude
difference is in ``[0, pi]``, the longitude reached at the second point's
latitude grows monotonically with the azimuth over ``[0, pi]`` (C. F. F.
Karney, "Algorithms for geodesics", J. Geodesy 87, 2013). Both solvers use
Vincenty's series for longitude and length, written for arcs measured from
the equator crossing.

Spark hands the function Arrow batches, so the Python cost is per batch, not
per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from patrolstat.functions.geodesic import WGS84_A_KM, WGS84_B_KM, WGS84_F

_EP2 = (WGS84_A_KM**2 - WGS84_B_KM**2) / WGS84_B_KM**2


def _series_a_b(cos2_alpha):
    u2 = cos2_alpha * _EP2
    big_a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    big_b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    return big_a, big_b


def _length(sigma, sin_sigma, cos_sigma, cos_2sm, cos2_alpha):
    big_a, big_b = _series_a_b(cos2_alpha)
    delta = big_b * sin_sigma * (
        cos_2sm
        + big_b
        / 4
        * (
            cos_sigma * (-1 + 2 * cos_2sm**2)
            - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos_2sm**2)
        )
    )
    return WGS84_B_KM * big_a * (sigma - delta)


def _lambda_correction(sigma, sin_sigma, cos_sigma, cos_2sm, sin_alpha, cos2_alpha):
    c = WGS84_F / 16 * cos2_alpha * (4 + WGS84_F * (4 - 3 * cos2_alpha))
    return (1 - c) * WGS84_F * sin_alpha * (
        sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm**2))
    )


def _reduced(lat_rad):
    s = (1 - WGS84_F) * np.sin(lat_rad)
    c = np.cos(lat_rad)
    h = np.hypot(s, c)
    return s / h, c / h


def _vincenty(su1, cu1, su2, cu2, big_l, max_iter=200, tol=1e-13):
    lam = big_l.copy()
    done = np.zeros(lam.shape, dtype=bool)
    out = np.full(lam.shape, np.nan)
    settled = np.zeros(lam.shape, dtype=bool)
    for _ in range(max_iter):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        cs = su1 * su2 + cu1 * cu2 * cl
        sigma = np.arctan2(ss, cs)
        with np.errstate(divide="ignore", invalid="ignore"):
            sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / ss)
            c2a = 1 - sa * sa
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / c2a)
        new = big_l + _lambda_correction(sigma, ss, cs, c2sm, sa, c2a)
        # One more pass after a pair settles: the tolerance alone is coarse against the angle between near points.
        last = settled & ~done
        out = np.where(last, _length(sigma, ss, cs, c2sm, c2a), out)
        done |= last
        settled |= np.abs(new - lam) <= tol
        lam = np.where(done, lam, new)
        if done.all():
            break
    done &= np.abs(lam) <= np.pi
    return out, done


def _bisection(lat1, lat2, big_l, steps=64):
    """Distance by bisection on the azimuth; inputs as arrays of radians."""
    # Order the points: |lat1| >= |lat2|, lat1 <= 0, longitude difference in [0, pi].
    swap = np.abs(lat1) < np.abs(lat2)
    p1 = np.where(swap, lat2, lat1)
    p2 = np.where(swap, lat1, lat2)
    flip = p1 > 0
    p1 = np.where(flip, -p1, p1)
    p2 = np.where(flip, -p2, p2)
    lam12 = np.abs(big_l)
    sb1, cb1 = _reduced(p1)
    sb2, cb2 = _reduced(p2)
    # A start on the equator is taken as just south of it, so that a path
    # leaving southwards starts half a revolution before the next northward crossing.
    sb1 = np.where(sb1 == 0, -0.0, sb1)
    cb2 = np.maximum(cb2, 1e-300)
    equatorial = (p1 == 0) & (p2 == 0) & (lam12 <= (1 - WGS84_F) * np.pi)

    def state(alpha1):
        sa1, ca1 = np.sin(alpha1), np.cos(alpha1)
        sa0 = sa1 * cb1
        c2a = 1 - sa0 * sa0
        sigma1 = np.arctan2(sb1, ca1 * cb1)
        ca2 = np.sqrt(np.maximum(ca1**2 * cb1**2 + (cb2**2 - cb1**2), 0.0)) / cb2
        sigma2 = np.arctan2(sb2, ca2 * cb2)
        omega12 = np.arctan2(sa0 * np.sin(sigma2), np.cos(sigma2)) - np.arctan2(
            sa0 * np.sin(sigma1), np.cos(sigma1)
        )
        sigma = sigma2 - sigma1
        cos_2sm = np.cos(sigma1 + sigma2)
        ss, cs = np.sin(sigma), np.cos(sigma)
        lam = omega12 - _lambda_correction(sigma, ss, cs, cos_2sm, sa0, c2a)
        return lam, (sigma, ss, cs, cos_2sm, c2a)

    lo = np.zeros_like(lam12)
    hi = np.full_like(lam12, np.pi)
    for _ in range(steps):
        mid = (lo + hi) / 2
        lam, _ = state(mid)
        below = lam < lam12
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    _, (sigma, ss, cs, cos_2sm, c2a) = state((lo + hi) / 2)
    dist = _length(sigma, ss, cs, cos_2sm, c2a)
    return np.where(equatorial, WGS84_A_KM * lam12, dist)


def geodesic_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Geodesic length in km on the WGS-84 ellipsoid between arrays of points in degrees.

    NaN where an input is missing or not finite, or a latitude lies beyond 90 degrees.
    """
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype="float64") for x in (lat1, lon1, lat2, lon2))
    ok = np.isfinite(lat1) & np.isfinite(lon1) & np.isfinite(lat2) & np.isfinite(lon2)
    ok &= (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90)
    out = np.full(lat1.shape, np.nan)
    if not ok.any():
        return out
    r1, r2 = np.radians(lat1[ok]), np.radians(lat2[ok])
    dl = np.radians(lon2[ok] - lon1[ok])
    big_l = np.arctan2(np.sin(dl), np.cos(dl))
    su1, cu1 = _reduced(r1)
    su2, cu2 = _reduced(r2)
    dist, done = _vincenty(su1, cu1, su2, cu2, big_l)
    if not done.all():
        rest = ~done
        dist[rest] = _bisection(r1[rest], r2[rest], big_l[rest])
    out[ok] = dist
    return out


@F.pandas_udf(DoubleType())
def geodesic_km_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    """Spark column function: geodesic length in km for any pair, antipodes included."""
    values = geodesic_km(
        lat1.to_numpy("float64", na_value=np.nan),
        lon1.to_numpy("float64", na_value=np.nan),
        lat2.to_numpy("float64", na_value=np.nan),
        lon2.to_numpy("float64", na_value=np.nan),
    )
    return pd.Series(values).where(~np.isnan(values), None)
