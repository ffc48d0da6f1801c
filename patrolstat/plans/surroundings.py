"""What happens around the stations, read from a store of incidents ordered by place.

Neighbouring incidents lie in the same row groups of the store, whose smallest
and largest coordinates let a reader skip all others. A neighbourhood
therefore costs about as much as the incidents in it, however large the city.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patrolstat.functions.dates import as_timestamp
from patrolstat.operators.filters import valid_coordinates
from patrolstat.operators.proximity import targets_in_reach
from patrolstat.sources.parquet import write_parquet
from patrolstat.sources.tables import read_parquet, read_table
from patrolstat.sources.workspace import scratch_path

# Boxes that a reader asks the store for at most; neighbouring stations share one beyond that.
MOST_BOXES = 100
# A degree of latitude, and one of longitude at the equator, is at least this long.
KM_PER_DEGREE = 110.5
PLACE_BITS = 20


def place_order(lat: Column, lon: Column) -> Column:
    """A number by which nearby points are mostly close together: the bits of both coordinates in turn."""
    rows, cols = (F.floor((value + offset) / 360 * 2**PLACE_BITS).cast("long") for value, offset in ((lat, 90), (lon, 180)))
    bits = [F.shiftleft(F.shiftright(axis, k).bitwiseAND(1), 2 * k + i) for k in range(PLACE_BITS) for i, axis in enumerate((rows, cols))]
    return reduce(Column.bitwiseOR, bits)


def write_by_place(incidents: DataFrame, path: str, files: int | None = None, row_group_bytes: int | None = None) -> None:
    """Write the incidents with a usable point to ``path``, ordered by place across all files."""
    placed = valid_coordinates(incidents).withColumn("place", place_order(F.col("lat"), F.col("lon")))
    placed = placed.repartitionByRange(files, "place", "dr_no") if files else placed.repartitionByRange("place", "dr_no")
    write_parquet(placed, path, sort_within=["place"], row_group_bytes=row_group_bytes)


def boxes_around(points: DataFrame, km: float) -> list[tuple[float, float, float, float]]:
    """At most ``MOST_BOXES`` boxes (south, north, west, east) that hold everything within ``km`` of the points (``lat``, ``lon``)."""
    points = points.where("abs(lat) <= 90 and abs(lon) <= 180")
    high = km / KM_PER_DEGREE
    # Towards the poles a degree of longitude gets shorter; across them or the date line all longitudes count.
    widest = F.radians(F.abs("lat") + high)
    wide = F.when(F.abs("lat") + high < 89, high / F.cos(widest)).otherwise(360.0)
    over = (F.col("lon") - wide < -180) | (F.col("lon") + wide > 180)
    boxes = points.select(
        "lat", "lon", (F.col("lat") - high).alias("south"), (F.col("lat") + high).alias("north"),
        F.when(over, -180.0).otherwise(F.col("lon") - wide).alias("west"), F.when(over, 180.0).otherwise(F.col("lon") + wide).alias("east"),
    )
    width = 1e-4
    while True:
        merged = boxes.groupBy(F.floor((F.col("lat") + 90) / width), F.floor((F.col("lon") + 180) / width)).agg(
            F.min("south").alias("south"), F.max("north").alias("north"), F.min("west").alias("west"), F.max("east").alias("east")
        )
        found = merged.select("south", "north", "west", "east").limit(MOST_BOXES + 1).collect()
        if len(found) <= MOST_BOXES or width > 360:
            return [tuple(box) for box in found]
        width *= 8


def near_incidents(spark: SparkSession, store: str, places: DataFrame, km: float) -> DataFrame:
    """Incidents of the store that lie in a box around one of ``places``; only row groups that can hold some are read."""
    inside = [F.col("lat").between(s, n) & F.col("lon").between(w, e) for s, n, w, e in boxes_around(places, km)]
    return read_parquet(spark, store).where(reduce(Column.__or__, inside, F.lit(False)))


def station_surroundings(spark: SparkSession, store: str, stations: DataFrame, km: float = 1.0) -> DataFrame:
    """Per division and offence the ``incidents`` at most ``km`` from a station, and the ``last_day`` on which one occurred.

    ``store`` was written by :func:`write_by_place`. An incident near several
    stations counts for each. Incidents are counted per point before they meet the stations.
    """
    posts = stations.select("division", F.col("y").alias("lat"), F.col("x").alias("lon"))
    found = near_incidents(spark, store, posts, km)
    day = F.to_date(as_timestamp(found, "date_occ"))
    points = found.select("crm_cd", "lat", "lon", day.alias("day")).groupBy("crm_cd", "lat", "lon").agg(F.count("*").alias("n"), F.max("day").alias("day"))
    # The next larger number, since the limit itself is near enough.
    pairs = targets_in_reach(points.withColumn("reach_km", F.lit(math.nextafter(km, math.inf))), posts)
    return pairs.groupBy("division", "crm_cd").agg(F.sum("n").alias("incidents"), F.max("day").alias("last_day"))


def station_surroundings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The surroundings of all stations, after writing the incidents to a fresh store ordered by place."""
    store = scratch_path(spark, "incidents-by-place")
    write_by_place(read_table(spark, folder, "incidents").select("dr_no", "crm_cd", "date_occ", "lat", "lon"), store)
    return station_surroundings(spark, store, read_table(spark, folder, "stations"))
