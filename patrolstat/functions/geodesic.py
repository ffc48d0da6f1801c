"""Ellipsoidal distance as built-in Spark expressions.

The length of the geodesic between two points on the WGS-84 ellipsoid, by
Vincenty's inverse formula (T. Vincenty, Survey Review 23(176), 1975). The
longitude on the auxiliary sphere is a fixed point of Vincenty's map; the
iteration is unrolled into a fixed number of passes, each a separate
``select`` of named intermediate columns, since one nested expression would
repeat every earlier pass inside every later one. After every two passes,
Aitken's delta-squared extrapolation jumps towards the fixed point, so two
rounds (four evaluations of the map) reach a tolerance of 1e-12 radians for
all but nearly antipodal pairs, where plain iteration needs many more passes.

The pass count is kept small on purpose: the whole computation is fused into
one generated Java method, and the JVM does not JIT-compile methods above
8000 bytes of bytecode. More passes push the method over that limit and make
the native path slower than the vectorised Python one. All of it stays in
whole-stage codegen, with no Python worker involved.

Rows that have not converged raise an error naming the vectorised function
:func:`patrolstat.functions.geodesic_udf.geodesic_km_udf`, which handles
every pair, nearly antipodal ones included.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# WGS-84 ellipsoid: equatorial radius in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_B_KM = WGS84_A_KM * (1 - WGS84_F)

_P = "__geo_"
# Double literals for the SQL text (a plain decimal literal would be DECIMAL).
_F = f"{WGS84_F!r}D"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _reduced_sql(lat: str, tag: str) -> list[str]:
    """sin and cos of the reduced latitude, ``tan U = (1 - f) tan(lat)``, as SQL columns."""
    s = f"((1 - {_F}) * sin(radians({lat})))"
    c = f"cos(radians({lat}))"
    h = f"sqrt({s} * {s} + {c} * {c})"
    return [f"coalesce({s} / {h}, 0D) AS {_P}su{tag}", f"coalesce({c} / {h}, 0D) AS {_P}cu{tag}"]


def _pass_sql(lam: str, tag: str) -> list[str]:
    """Terms of the pass at longitude ``lam`` on the auxiliary sphere, as SQL columns suffixed ``tag``."""
    p = _P
    sl, cl, ss, cs, sa, c2a = (f"{p}{t}{tag}" for t in ("sl", "cl", "ss", "cs", "sa", "c2a"))
    return [
        f"sin({lam}) AS {sl}",
        f"cos({lam}) AS {cl}",
        f"hypot({p}cu2 * {sl}, {p}cu1su2 - {p}su1cu2 * {cl}) AS {ss}",
        f"{p}su1su2 + {p}cu1cu2 * {cl} AS {cs}",
        f"atan2({ss}, {cs}) AS {p}sigma{tag}",
        # Guarded divisions: identical points (ss = 0) and lines along the equator (c2a = 0).
        f"coalesce(CASE WHEN {ss} = 0 THEN 0D ELSE {p}cu1cu2 * {sl} / {ss} END, 0D) AS {sa}",
        f"1 - {sa} * {sa} AS {c2a}",
        f"coalesce(CASE WHEN {c2a} = 0 THEN 0D ELSE {cs} - 2 * {p}su1su2 / {c2a} END, 0D) AS {p}c2sm{tag}",
    ]


def _mapped_sql(tag: str) -> str:
    """Vincenty's map applied to the pass ``tag``: the next longitude on the auxiliary sphere."""
    p = _P
    c2a, sa, ss, cs, c2sm, sigma = (f"{p}{t}{tag}" for t in ("c2a", "sa", "ss", "cs", "c2sm", "sigma"))
    cc = f"({_F} / 16 * {c2a} * (4 + {_F} * (4 - 3 * {c2a})))"
    return (
        f"{p}L + (1 - {cc}) * {_F} * {sa} * ({sigma} + {cc} * {ss} * ({c2sm} + {cc} * {cs} "
        f"* (-1 + 2 * {c2sm} * {c2sm})))"
    )


def _aitken_sql(x: str, y: str, z: str) -> str:
    """Aitken's extrapolation of the iterates ``x``, ``y = g(x)``, ``z = g(y)``; ``z`` where it is undefined."""
    d = f"({z} - 2 * {y} + {x})"
    guess = f"({x} - ({y} - {x}) * ({y} - {x}) / {d})"
    return f"coalesce(CASE WHEN {d} = 0 THEN {z} WHEN abs({guess}) < double('inf') THEN {guess} ELSE {z} END, {z})"


def with_distance(
    df: DataFrame,
    lat1: str,
    lon1: str,
    lat2: str,
    lon2: str,
    out: str = "distance_km",
    rounds: int = 2,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Add column ``out``: geodesic length in km from ``(lat1, lon1)`` to ``(lat2, lon2)``.

    Coordinates are in degrees. The distance is NULL when an input is NULL or
    not finite, or a latitude lies beyond 90 degrees; 0 for identical points.

    Each round evaluates Vincenty's map twice and extrapolates. Each pass is
    one projection whose columns refer to the named columns before them
    (lateral column aliases), so no pass is expanded inside the next. The
    terms are SQL expression text, which Spark parses in one call per pass.
    """
    p = _P
    keep = [_q(c) for c in df.columns]
    la1, lo1, la2, lo2 = (_q(c) for c in (lat1, lon1, lat2, lon2))
    valid = " AND ".join(f"({c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) < double('inf'))" for c in (la1, lo1, la2, lo2))
    valid += f" AND abs({la1}) <= 90 AND abs({la2}) <= 90"
    # Invalid rows are computed on zeros and set to NULL at the end. With
    # non-nullable inputs, and divisions wrapped in coalesce, no intermediate
    # column is nullable, so the generated code carries no null checks.
    ok = f"COALESCE({valid}, false)"
    la1, lo1, la2, lo2 = (f"IF({p}ok, coalesce({c}, 0D), 0D)" for c in (la1, lo1, la2, lo2))
    dlon = f"radians({lo2} - {lo1})"
    carried = [f"{p}{n}" for n in ("ok", "L", "su1su2", "cu1cu2", "cu1su2", "su1cu2", "cu2")]
    frame = df.selectExpr(
        *keep,
        f"{ok} AS {p}ok",
        f"atan2(sin({dlon}), cos({dlon})) AS {p}L",
        *_reduced_sql(la1, "1"),
        *_reduced_sql(la2, "2"),
        f"{p}L AS {p}x0",
    ).selectExpr(
        *keep,
        f"{p}ok",
        f"{p}L",
        f"{p}su1 * {p}su2 AS {p}su1su2",
        f"{p}cu1 * {p}cu2 AS {p}cu1cu2",
        f"{p}cu1 * {p}su2 AS {p}cu1su2",
        f"{p}su1 * {p}cu2 AS {p}su1cu2",
        f"{p}cu2",
        f"{p}x0",
    )
    for r in range(rounds):
        x, y, z = f"{p}x{r}", f"{p}y{r}", f"{p}z{r}"
        frame = frame.selectExpr(*keep, *carried, x, *_pass_sql(x, f"{r}a"), f"{_mapped_sql(f'{r}a')} AS {y}")
        frame = frame.selectExpr(*keep, *carried, x, y, *_pass_sql(y, f"{r}b"), f"{_mapped_sql(f'{r}b')} AS {z}")
        frame = frame.selectExpr(*keep, *carried, f"{_aitken_sql(x, y, z)} AS {p}x{r + 1}")

    lam, new = f"{p}x{rounds}", f"{p}next"
    c2a, ss, cs, c2sm, sigma = (f"{p}{t}f" for t in ("c2a", "ss", "cs", "c2sm", "sigma"))
    ep2 = f"{(WGS84_A_KM**2 - WGS84_B_KM**2) / WGS84_B_KM**2!r}D"
    u2, big_a, big_b = f"{p}u2", f"{p}A", f"{p}B"
    delta = (
        f"{big_b} * {ss} * ({c2sm} + {big_b} / 4 * ({cs} * (-1 + 2 * {c2sm} * {c2sm}) "
        f"- {big_b} / 6 * {c2sm} * (-3 + 4 * {ss} * {ss}) * (-3 + 4 * {c2sm} * {c2sm})))"
    )
    converged = f"abs({new} - {lam}) <= {tolerance!r} AND abs({lam}) <= {math.pi!r}D"
    message = (
        "geodesic iteration did not converge (nearly antipodal points); use geodesic_km_udf for such pairs"
    )
    result = (
        f"CASE WHEN NOT {p}ok THEN CAST(NULL AS DOUBLE) "
        f"WHEN {converged} THEN {WGS84_B_KM!r}D * {big_a} * ({sigma} - ({delta})) "
        f"ELSE CAST(raise_error('{message}') AS DOUBLE) END"
    )
    return frame.selectExpr(
        *keep,
        *carried,
        lam,
        *_pass_sql(lam, "f"),
        f"{_mapped_sql('f')} AS {new}",
        f"{c2a} * {ep2} AS {u2}",
        f"1 + {u2} / 16384 * (4096 + {u2} * (-768 + {u2} * (320 - 175 * {u2}))) AS {big_a}",
        f"{u2} / 1024 * (256 + {u2} * (-128 + {u2} * (74 - 47 * {u2}))) AS {big_b}",
        f"{result} AS {_q(out)}",
    ).select(*df.columns, out)
