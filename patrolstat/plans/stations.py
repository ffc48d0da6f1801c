"""Stations: incidents paired with the station(s) of their own area, the
distance report and its variants, the nearest station, and per-division
monthly counts.

An incident's area is text (``'07'``); it pairs with every stations row whose
``prec`` equals that text read as an integer, so a precinct listed twice gives
two pairs and a NULL or non-integer area gives none.

Plan shape of :func:`station_distance_report` with the default strategy: scan
of five columns with the coordinate filters pushed into Parquet, a broadcast
hash join against the station lookup (its size is checked first), the
distance by a vectorised UDF over Arrow batches (or, with
``method="native"``, as built-in expressions inside whole-stage codegen),
then a partial aggregate per division. Incidents are first counted per point,
so that the distance of a busy address is solved once, and a hot area or
address sends one row per point and task through the shuffle.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.functions.codes import integer_text
from patrolstat.functions.dates import as_timestamp
from patrolstat.functions.geodesic import WGS84_A_KM, WGS84_F, with_distance
from patrolstat.functions.geodesic_udf import geodesic_km, geodesic_km_udf
from patrolstat.operators.aggregates import count_by, mean_and_count
from patrolstat.operators.filters import valid_coordinates, weapon_prefix
from patrolstat.operators.joins import enrich, fits_rows, union_tagged
from patrolstat.operators.proximity import nearest_label, targets_in_reach
from patrolstat.plans.profiles import DUCK_AREA_NO, DUCK_DATE_OCC
from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import materialise

STATION_COLUMNS = ["prec", "division", "y", "x"]

# Stations that go to every task as a table.
LOCAL_STATIONS = 10_000
# Stations that nearest_station compares with a batch of points at a time, which bounds a task's memory.
STATION_BLOCK = 256


def with_area_no(incidents: DataFrame) -> DataFrame:
    """Add ``area_no``: the area text read as an integer, NULL if it is not one."""
    return incidents.withColumn("area_no", integer_text(F.col("area")))


def station_pairs(
    facts: DataFrame, stations: DataFrame, strategy: str = "auto", partitions: int | None = None
) -> DataFrame:
    """Each fact (with ``area_no``) paired with every station row whose ``prec`` equals it (inner join)."""
    return enrich(
        facts, stations.select(*STATION_COLUMNS), {"area_no": "prec"}, how="inner", strategy=strategy, partitions=partitions
    )


# How distances are computed unless a caller asks otherwise. The vectorised
# UDF is the default: it solves every pair, nearly antipodal ones included, and
# measured as fast as the built-in expressions even when the JVM compiles
# those (they fuse into one generated method above the JIT's default size
# limit, where they run about ten times slower).
DEFAULT_DISTANCE_METHOD = "udf"


def _distance(pairs: DataFrame, method: str = DEFAULT_DISTANCE_METHOD) -> DataFrame:
    if method == "native":
        return with_distance(pairs, "lat", "lon", "y", "x", out="distance_km")
    if method == "udf":
        return pairs.withColumn("distance_km", geodesic_km_udf("lat", "lon", "y", "x"))
    raise ValueError("method must be 'native' or 'udf'")


def firearm_facts(incidents: DataFrame, prefix: str = "1") -> DataFrame:
    """Incidents with valid coordinates whose weapon code starts with ``prefix``, with ``area_no``."""
    facts = incidents.select("area", "date_occ", "weapon_used_cd", "lat", "lon")
    return with_area_no(valid_coordinates(weapon_prefix(facts, prefix)))


def station_distances(
    incidents: DataFrame,
    stations: DataFrame,
    prefix: str = "1",
    strategy: str = "auto",
    method: str = DEFAULT_DISTANCE_METHOD,
    partitions: int | None = None,
) -> DataFrame:
    """Firearm incidents paired with their area's stations, with ``distance_km`` to each."""
    pairs = station_pairs(firearm_facts(incidents, prefix), stations, strategy, partitions)
    return _distance(pairs, method)


def _mean_distances(
    facts: DataFrame,
    stations: DataFrame,
    *keys: str,
    strategy: str = "auto",
    method: str = DEFAULT_DISTANCE_METHOD,
    partitions: int | None = None,
) -> DataFrame:
    """Mean distance and number of pairs per (keys..., division), solving each point and station once."""
    points = count_by(facts, *keys, "area_no", "lat", "lon", name="n")
    dist = _distance(station_pairs(points, stations, strategy, partitions), method)
    return mean_and_count(dist, [*keys, "division"], "distance_km", weight="n")


def station_distance_report(
    incidents: DataFrame,
    stations: DataFrame,
    prefix: str = "1",
    strategy: str = "auto",
    method: str = DEFAULT_DISTANCE_METHOD,
    partitions: int | None = None,
) -> DataFrame:
    """Per division: mean distance (rounded half up to 3 places) and number of incident-station pairs.

    ``strategy`` is the physical join (``auto``, ``broadcast``, ``repartition``
    and the others of :func:`patrolstat.operators.joins.enrich`); ``method`` is
    ``udf`` (vectorised Python over Arrow batches, valid for any pair of
    points) or ``native`` (built-in expressions, which raise an error on nearly
    antipodal pairs). All give the same rows. Most pairs first.
    """
    report = _mean_distances(
        firearm_facts(incidents, prefix), stations, strategy=strategy, method=method, partitions=partitions
    )
    return report.orderBy(F.desc("incidents"), F.asc("division"))


def distance_by_weapon_class(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """The distance report per (weapon class, division); the class is the first character of the code."""
    facts = with_area_no(
        valid_coordinates(incidents.select("area", "weapon_used_cd", "lat", "lon")).where(
            F.col("weapon_used_cd").isNotNull()
        )
    ).withColumn("weapon_class", F.substring(F.col("weapon_used_cd").cast("string"), 1, 1))
    return _mean_distances(facts, stations, "weapon_class")


def station_distance_by_year(incidents: DataFrame, stations: DataFrame, prefix: str = "1") -> DataFrame:
    """The distance report per (occurrence year, division); unparseable dates form a NULL year."""
    facts = firearm_facts(incidents, prefix)
    facts = facts.withColumn("year", F.year(as_timestamp(facts, "date_occ")))
    return _mean_distances(facts, stations, "year").select(
        "year", "division", "average_distance", "incidents"
    )


def approx_median_distance_by_division(
    incidents: DataFrame, stations: DataFrame, prefix: str = "1", accuracy: int = 10_000
) -> DataFrame:
    """Per division: exact pair count and an approximate median distance.

    ``percentile_approx`` keeps a bounded quantile summary per division and
    task (rank error about ``1/accuracy`` of the group), so no group's
    distances are ever gathered in one place.
    """
    dist = station_distances(incidents, stations, prefix)
    return dist.groupBy("division").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.percentile_approx("distance_km", 0.5, accuracy).alias("median_km"),
    )


def incident_station_distance(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Every incident with valid coordinates, any weapon, paired with its area's stations, with the distance."""
    facts = with_area_no(valid_coordinates(incidents.select("dr_no", "area", "lat", "lon")))
    dist = _distance(station_pairs(facts, stations))
    return dist.select("dr_no", "prec", "division", "distance_km")


def incidents_with_station(incidents: DataFrame, stations: DataFrame, strategy: str = "auto") -> DataFrame:
    """Every incident paired with the station rows of its own area (inner join on ``area_no = prec``)."""
    facts = with_area_no(incidents.select("dr_no", "area"))
    return station_pairs(facts, stations, strategy).select("dr_no", "area_no", "prec", "division", "y", "x")


def division_monthly_counts(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Incident-station pairs per (division, year, month of occurrence)."""
    facts = with_area_no(incidents.select("area", "date_occ"))
    ts = as_timestamp(facts, "date_occ")
    facts = facts.select("area_no", F.year(ts).alias("year"), F.month(ts).alias("month"))
    pairs = station_pairs(facts, stations)
    return pairs.groupBy("division", "year", "month").agg(F.count(F.lit(1)).alias("incidents"))


def tagged_area_union(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Incidents and stations stacked under one integer area key with a source tag; duplicates kept."""
    facts = incidents.select(
        integer_text(F.col("area")).alias("area_key"), "dr_no", "lat", "lon"
    )
    posts = stations.select(
        F.col("prec").cast("int").alias("area_key"),
        F.col("y").alias("lat"),
        F.col("x").alias("lon"),
        "division",
    )
    stacked = union_tagged({"incident": facts, "station": posts})
    return stacked.select(
        "area_key",
        "tag",
        F.col("dr_no").cast("bigint"),
        F.col("lat").cast("double"),
        F.col("lon").cast("double"),
        F.col("division").cast("string"),
    )


# Bounds on the geodesic length from the central angle between the same
# latitudes and longitudes taken as points of the unit sphere: on the
# ellipsoid a length element is at least the smallest radius of curvature
# (meridional, at the equator) and at most the largest (at the poles) times
# the spherical one. Widened by 1e-9 for rounding in both computations.
_E2 = WGS84_F * (2 - WGS84_F)
_R_LOW_KM = WGS84_A_KM * (1 - _E2) * (1 - 1e-9)
_R_HIGH_KM = WGS84_A_KM / math.sqrt(1 - _E2) * (1 + 1e-9)
# A station is skipped only if it is provably farther by more than this
# (1 cm), far above the error of Vincenty's formula (about 0.1 mm), so the
# skipped station could not come out nearer in the computed distances either.
_SLACK_KM = 1e-5


def _central_angle(lat, lon, y, x):
    """Central angle in radians between ``(lat, lon)`` arrays and one point ``(y, x)``, all in degrees."""
    p1, p2 = np.radians(lat), math.radians(y)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * math.cos(p2) * np.sin(np.radians(x - lon) / 2) ** 2
    return 2 * np.arcsin(np.sqrt(np.clip(h, 0.0, 1.0)))


def _nearer(stations: pd.DataFrame, batches):
    """mapInPandas body: improve each row's running nearest station with the given stations.

    ``stations`` is sorted by division, so among equal distances the first
    one seen has the smallest division text. A station whose lower distance bound exceeds
    the row's best upper bound (or its best distance so far) can neither win
    nor tie, so its exact distance is computed only for the other rows.
    """
    blocks = [list(stations[k : k + STATION_BLOCK].itertuples(index=False)) for k in range(0, len(stations), STATION_BLOCK)]
    for pdf in batches:
        lat = pdf["lat"].to_numpy("float64", na_value=np.nan)
        lon = pdf["lon"].to_numpy("float64", na_value=np.nan)
        best_km = pdf["nearest_km"].to_numpy("float64", na_value=np.inf)
        best_div = pdf["nearest_division"].to_numpy(dtype=object)
        best_prec = pdf["nearest_prec"].astype("Float64").to_numpy("float64", na_value=np.nan)
        for posts in blocks:
            angles = [_central_angle(lat, lon, y, x) for _, _, y, x in posts]
            bound = best_km.copy()
            for theta in angles:
                bound = np.fmin(bound, _R_HIGH_KM * theta)
            for (prec, division, y, x), theta in zip(posts, angles):
                candidate = _R_LOW_KM * theta - _SLACK_KM <= bound
                d = np.full(lat.shape, np.nan)
                if candidate.any():
                    n = int(candidate.sum())
                    d[candidate] = geodesic_km(lat[candidate], lon[candidate], np.full(n, y), np.full(n, x))
                tie = d == best_km
                if tie.any():
                    tie &= np.array([b is None or division < b for b in best_div], dtype=bool)
                better = (d < best_km) | tie
                best_km = np.where(better, d, best_km)
                best_div = np.where(better, division, best_div)
                best_prec = np.where(better, np.nan if prec is None or pd.isna(prec) else float(prec), best_prec)
        out = pdf.copy()
        out["nearest_km"] = pd.Series(best_km, index=pdf.index).where(np.isfinite(best_km), None)
        out["nearest_division"] = best_div
        out["nearest_prec"] = pd.array(np.where(np.isnan(best_prec), None, best_prec), dtype="Int32")
        yield out


def with_nearest(points: DataFrame, stations: DataFrame) -> DataFrame:
    """``points`` (``lat``, ``lon``) with the nearest station's division, distance in km and ``prec``.

    A station table of at most ``LOCAL_STATIONS`` short rows goes to every task,
    which measures its points against it block by block and keeps a running
    minimum, so no point-station pair is ever a row. Beyond that, points meet
    the stations around them in a join.
    """
    posts = stations.select(F.col("prec").cast("int").alias("prec"), "division", "y", "x")
    if not fits_rows(posts, LOCAL_STATIONS):
        label = F.struct("division", "prec").alias("label")
        found = nearest_label(points, posts.select(F.col("y").alias("lat"), F.col("x").alias("lon"), label), slack_km=0.0)
        return found.select(
            "lat", "lon", F.col("label.division").alias("nearest_division"), F.col("km").alias("nearest_km"), F.col("label.prec").alias("nearest_prec")
        )
    points = points.select(
        "lat",
        "lon",
        F.lit(None).cast("string").alias("nearest_division"),
        F.lit(None).cast("double").alias("nearest_km"),
        F.lit(None).cast("int").alias("nearest_prec"),
    )
    table = posts.orderBy("division", "prec", "y", "x").toPandas()
    return points.mapInPandas(partial(_nearer, table), points.schema)


def nearest_station(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """For each incident with valid coordinates: the nearest station row and whether it is of the own area.

    The nearest station is found once for each distinct point
    (:func:`with_nearest`). Incidents then look their point up.
    """
    facts = with_area_no(valid_coordinates(incidents.select("dr_no", "area", "lat", "lon")))
    nearest = with_nearest(facts.select("lat", "lon").distinct(), stations)
    own = F.coalesce(F.col("nearest_prec") == F.col("area_no"), F.lit(False))
    return facts.join(nearest, ["lat", "lon"]).select("dr_no", "nearest_division", "nearest_km", own.alias("own_area"))


def station_site_ranking(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """What one more station in the middle of each reporting district's incidents would save, most first.

    ``nearer_incidents`` of all districts would have the site as their nearest
    station, and ``saved_km`` is how much nearer they would be in all. Points
    meet only the sites that lie nearer than their present station.
    """
    facts = count_by(valid_coordinates(incidents.select("rpt_dist_no", "lat", "lon")), "rpt_dist_no", "lat", "lon", name="n")
    mean = lambda name: (F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name)
    sites = materialise(facts.groupBy("rpt_dist_no").agg(mean("lat"), mean("lon")), "station-sites")
    points = facts.groupBy("lat", "lon").agg(F.sum("n").alias("n"))
    reach = F.coalesce("nearest_km", F.lit(math.inf)).alias("reach_km")
    known = points.join(with_nearest(points, stations), ["lat", "lon"]).select("lat", "lon", "n", reach)
    gains = targets_in_reach(known, sites).groupBy("rpt_dist_no")
    gains = gains.agg(F.sum("n").alias("nearer"), F.sum(F.col("n") * (F.col("reach_km") - F.col("km"))).alias("saved"))
    ranking = sites.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"}).join(gains, "rpt_dist_no", "left").select(
        "rpt_dist_no", "site_lat", "site_lon",
        F.coalesce("nearer", F.lit(0)).alias("nearer_incidents"), F.coalesce("saved", F.lit(0.0)).alias("saved_km"),
    )
    return ranking.orderBy(F.desc("saved_km"), "rpt_dist_no")


# Jobs over the tables of a folder.


def _tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in ("incidents", "stations")]


def station_distance_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_distance_report(*_tables(spark, folder))


def station_distance_report_broadcast_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_distance_report(*_tables(spark, folder), strategy="broadcast")


def station_distance_report_repartition_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_distance_report(*_tables(spark, folder), strategy="repartition")


def station_distance_report_udf_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_distance_report(*_tables(spark, folder), method="udf")


def station_distance_report_native_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_distance_report(*_tables(spark, folder), method="native")


def incident_station_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    return incident_station_distance(*_tables(spark, folder))


def nearest_station_job(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_station(*_tables(spark, folder))


def station_site_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_site_ranking(*_tables(spark, folder))


def distance_by_weapon_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return distance_by_weapon_class(*_tables(spark, folder))


def station_distance_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_distance_by_year(*_tables(spark, folder))


def incidents_with_station_job(spark: SparkSession, folder: str) -> DataFrame:
    return incidents_with_station(*_tables(spark, folder))


def approx_median_distance_by_division_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_median_distance_by_division(*_tables(spark, folder))


def division_monthly_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return division_monthly_counts(*_tables(spark, folder))


def tagged_area_union_job(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_area_union(*_tables(spark, folder))


# DuckDB SQL stating each report's rows, over views named after the tables.
# The distance is Vincenty's inverse formula on WGS-84 in a fixed number of
# passes, each stage a materialised CTE so that no stage is expanded inline.


def _duck_geodesic(source: str, keep: list[str], passes: int = 8) -> str:
    """A WITH query adding ``distance_km`` from (lat1, lon1) to (lat2, lon2) of ``source`` to ``keep``."""
    # Literals in exponent form, which DuckDB reads as DOUBLE rather than DECIMAL.
    f = f"{WGS84_F:.17e}"
    a = "6.378137e3"
    b = f"({a} * (1 - {f}))"
    k = ", ".join(keep)
    base = f"{k}, ok, L, su1, cu1, su2, cu2"

    def reduced(lat: str, tag: str) -> str:
        s = f"((1 - {f}) * sin(radians({lat})))"
        c = f"cos(radians({lat}))"
        h = f"sqrt({s} * {s} + {c} * {c})"
        return f"{s} / {h} AS su{tag}, {c} / {h} AS cu{tag}"

    ok = " AND ".join(f"{c} IS NOT NULL AND isfinite({c})" for c in ("lat1", "lon1", "lat2", "lon2"))
    ok += " AND abs(lat1) <= 90 AND abs(lat2) <= 90"
    stages = [
        f"s0 AS MATERIALIZED (SELECT {k}, COALESCE({ok}, FALSE) AS ok, "
        f"atan2(sin(radians(lon2 - lon1)), cos(radians(lon2 - lon1))) AS L, "
        f"{reduced('lat1', '1')}, {reduced('lat2', '2')} FROM ({source}))",
        f"p0 AS MATERIALIZED (SELECT {base}, L AS lam FROM s0)",
    ]

    def sigma(src: str, dst: str) -> list[str]:
        return [
            f"{dst}a AS MATERIALIZED (SELECT {base}, lam, "
            f"sqrt((cu2 * sin(lam)) * (cu2 * sin(lam)) + (cu1 * su2 - su1 * cu2 * cos(lam)) "
            f"* (cu1 * su2 - su1 * cu2 * cos(lam))) AS ss, "
            f"su1 * su2 + cu1 * cu2 * cos(lam) AS cs, sin(lam) AS sl FROM {src})",
            f"{dst}b AS MATERIALIZED (SELECT {base}, lam, ss, cs, atan2(ss, cs) AS sigma, "
            f"CASE WHEN ss = 0 THEN 0e0 ELSE cu1 * cu2 * sl / ss END AS sa FROM {dst}a)",
            f"{dst}c AS MATERIALIZED (SELECT {base}, lam, ss, cs, sigma, sa, 1 - sa * sa AS c2a FROM {dst}b)",
            f"{dst}d AS MATERIALIZED (SELECT *, CASE WHEN c2a = 0 THEN 0e0 "
            f"ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM {dst}c)",
        ]

    for i in range(passes):
        stages += sigma(f"p{i}", f"t{i}")
        cc = f"({f} / 16 * c2a * (4 + {f} * (4 - 3 * c2a)))"
        new_lam = (
            f"L + (1 - {cc}) * {f} * sa * (sigma + {cc} * ss * (c2sm + {cc} * cs * (-1 + 2 * c2sm * c2sm)))"
        )
        stages.append(f"p{i + 1} AS MATERIALIZED (SELECT {base}, {new_lam} AS lam FROM t{i}d)")
    stages += sigma(f"p{passes}", "fin")
    u2 = f"(c2a * ({a} * {a} - {b} * {b}) / ({b} * {b}))"
    stages.append(f"fu AS MATERIALIZED (SELECT *, {u2} AS u2 FROM find)")
    stages.append(
        "fab AS MATERIALIZED (SELECT *, "
        "1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))) AS AA, "
        "u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2))) AS BB FROM fu)"
    )
    delta = (
        "BB * ss * (c2sm + BB / 4 * (cs * (-1 + 2 * c2sm * c2sm) "
        "- BB / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))"
    )
    final = f"SELECT {k}, CASE WHEN ok THEN {b} * AA * (sigma - ({delta})) END AS distance_km FROM fab"
    return "WITH " + ",\n".join(stages) + "\n" + final


_DUCK_PAIRS = f"""
    SELECT i.*, s.prec, s.division, s.y AS lat2, s.x AS lon2, i.lat AS lat1, i.lon AS lon1
    FROM (SELECT *, {DUCK_AREA_NO} AS area_no FROM incidents WHERE lat <> 0 AND lon <> 0) i
    JOIN stations s ON s.prec = i.area_no
"""

_DUCK_FIREARM_DISTANCES = _duck_geodesic(
    _DUCK_PAIRS + " WHERE starts_with(CAST(i.weapon_used_cd AS VARCHAR), '1')", ["division", "date_occ"]
)

STATION_DISTANCE_REPORT_SQL = f"""
SELECT division, round(avg(distance_km), 3) AS average_distance, COUNT(*) AS incidents
FROM ({_DUCK_FIREARM_DISTANCES}) GROUP BY division
"""

STATION_DISTANCE_REPORT_BROADCAST_SQL = STATION_DISTANCE_REPORT_SQL
STATION_DISTANCE_REPORT_REPARTITION_SQL = STATION_DISTANCE_REPORT_SQL
STATION_DISTANCE_REPORT_NATIVE_SQL = STATION_DISTANCE_REPORT_SQL
STATION_DISTANCE_REPORT_UDF_SQL = STATION_DISTANCE_REPORT_SQL

STATION_DISTANCE_BY_YEAR_SQL = f"""
SELECT CAST(year({DUCK_DATE_OCC}) AS INTEGER) AS year, division,
       round(avg(distance_km), 3) AS average_distance, COUNT(*) AS incidents
FROM ({_DUCK_FIREARM_DISTANCES}) GROUP BY 1, 2
"""

DISTANCE_BY_WEAPON_CLASS_SQL = f"""
SELECT weapon_class, division, round(avg(distance_km), 3) AS average_distance, COUNT(*) AS incidents
FROM ({_duck_geodesic(
    _DUCK_PAIRS.replace("i.*,", "i.*, substr(CAST(i.weapon_used_cd AS VARCHAR), 1, 1) AS weapon_class,")
    + " WHERE i.weapon_used_cd IS NOT NULL",
    ["weapon_class", "division"],
)})
GROUP BY 1, 2
"""

INCIDENT_STATION_DISTANCE_SQL = _duck_geodesic(_DUCK_PAIRS, ["dr_no", "prec", "division"])

INCIDENTS_WITH_STATION_SQL = f"""
SELECT i.dr_no, i.area_no, s.prec, s.division, s.y, s.x
FROM (SELECT dr_no, {DUCK_AREA_NO} AS area_no FROM incidents) i JOIN stations s ON s.prec = i.area_no
"""

DIVISION_MONTHLY_COUNTS_SQL = f"""
SELECT s.division, CAST(year(i.ts) AS INTEGER) AS year, CAST(month(i.ts) AS INTEGER) AS month, COUNT(*) AS incidents
FROM (SELECT {DUCK_AREA_NO} AS area_no, {DUCK_DATE_OCC} AS ts FROM incidents) i
JOIN stations s ON s.prec = i.area_no
GROUP BY 1, 2, 3
"""

TAGGED_AREA_UNION_SQL = f"""
SELECT {DUCK_AREA_NO} AS area_key, 'incident' AS tag, dr_no, lat, lon, CAST(NULL AS VARCHAR) AS division
FROM incidents
UNION ALL
SELECT prec, 'station', CAST(NULL AS BIGINT), y, x, division FROM stations
"""

_DUCK_ALL_STATION_DISTANCES = _duck_geodesic(
    f"""
    SELECT i.rid, i.dr_no, i.area_no, s.prec, s.division, i.lat AS lat1, i.lon AS lon1, s.y AS lat2, s.x AS lon2
    FROM (SELECT row_number() OVER () AS rid, dr_no, lat, lon, {DUCK_AREA_NO} AS area_no
          FROM incidents WHERE lat <> 0 AND lon <> 0) i
    CROSS JOIN stations s
    """,
    ["rid", "dr_no", "area_no", "prec", "division"],
)

NEAREST_STATION_SQL = f"""
SELECT dr_no, division AS nearest_division, distance_km AS nearest_km, COALESCE(prec = area_no, FALSE) AS own_area
FROM ({_DUCK_ALL_STATION_DISTANCES})
QUALIFY ROW_NUMBER() OVER (PARTITION BY rid ORDER BY distance_km, division) = 1
"""
