"""Incidents outside the outline of their recorded area, and the areas that they do lie in.

An outline is the convex hull of an area's confirmed points. Only the outermost
points of each map row matter for it, so hulls are drawn from short lists. They
are kept as one span per map row, which turns "which areas hold this point?" into an
equality join on the row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patrolstat.operators.filters import valid_coordinates
from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import materialise

# Different records at a point that confirm it for their area.
CONFIRMING_RECORDS = 3
# Map rows and columns per degree.
PER_DEGREE = 10_000


def map_number(degrees: Column) -> Column:
    """A coordinate as a whole number of map rows or columns."""
    return F.round(degrees * PER_DEGREE).cast("bigint")


def _bulge(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The convex curve from below through the given points, rounded up to whole numbers at every row between the first and last."""
    chain: list[tuple[int, int]] = []
    for y, x in zip(rows.tolist(), values.tolist()):
        while len(chain) > 1:
            (y0, x0), (y1, x1) = chain[-2:]
            if (x1 - x0) * (y - y0) < (x - x0) * (y1 - y0):
                break
            chain.pop()
        chain.append((y, x))
    corners = np.array(chain)
    every = np.arange(corners[0, 0], corners[-1, 0] + 1)
    k = np.clip(np.searchsorted(corners[:, 0], every, side="right") - 1, 0, max(0, len(corners) - 2))
    begin, end = corners[k], corners[np.minimum(k + 1, len(corners) - 1)]
    run = np.maximum(end[:, 0] - begin[:, 0], 1)
    return begin[:, 1] - (begin[:, 1] - end[:, 1]) * (every - begin[:, 0]) // run


def outline_spans(rows: np.ndarray, west: np.ndarray, east: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last map column inside the hull for every map row, given the outermost points of ascending ``rows``."""
    return np.arange(rows[0], rows[-1] + 1), _bulge(rows, west), -_bulge(rows, -east)


def area_outlines(facts: DataFrame) -> DataFrame:
    """``area_name``, ``map_row``, ``west``, ``east``: the map columns inside each area's outline, by row."""
    records = facts.groupBy("area_name", "map_row", "map_col").agg(F.count_distinct("dr_no").alias("records"))
    outermost = records.where(F.col("records") >= CONFIRMING_RECORDS).groupBy("area_name", "map_row")
    outermost = outermost.agg(F.min("map_col").alias("west"), F.max("map_col").alias("east"))
    corners = outermost.groupBy("area_name").agg(F.sort_array(F.collect_list(F.struct("map_row", "west", "east"))).alias("corners"))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for area, corners in batch.itertuples(index=False):
                points = np.array([(c["map_row"], c["west"], c["east"]) for c in corners], dtype=np.int64)
                rows, west, east = outline_spans(*points.T)
                yield pd.DataFrame({"area_name": area, "map_row": rows, "west": west, "east": east})

    return corners.mapInPandas(draw, "area_name string, map_row bigint, west bigint, east bigint")


def misplaced_incidents(incidents: DataFrame) -> DataFrame:
    """Distinct ``dr_no``, ``area_name``, ``lat``, ``lon`` outside the outline of their own area, with the areas ``found_in``.

    Points on an outline are inside. Areas without confirmed points have no
    outline, and their incidents are left out. Each distinct point is looked up once.
    """
    facts = valid_coordinates(incidents.select("dr_no", "area_name", "lat", "lon")).distinct()
    facts = facts.select("*", map_number(F.col("lat")).alias("map_row"), map_number(F.col("lon")).alias("map_col"))
    outlines = materialise(area_outlines(facts), "area-outlines")
    points = facts.select("map_row", "map_col").distinct()
    held = points.join(outlines, "map_row").where(F.col("map_col").between(F.col("west"), F.col("east")))
    held = held.groupBy("map_row", "map_col").agg(F.sort_array(F.collect_set("area_name")).alias("found_in"))
    known = facts.join(outlines.select("area_name").distinct(), "area_name", "left_semi").join(held, ["map_row", "map_col"], "left")
    found_in = F.coalesce("found_in", F.array().cast("array<string>"))
    found = known.select("dr_no", "area_name", "lat", "lon", found_in.alias("found_in"))
    return found.where(~F.array_contains("found_in", F.col("area_name")))


def misplaced_incidents_job(spark: SparkSession, folder: str) -> DataFrame:
    return misplaced_incidents(read_table(spark, folder, "incidents"))
