"""Repair of incident locations: a point and a ZIP code also where the report or the geocode lookup has none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.operators.aggregates import count_by
from patrolstat.operators.filters import valid_coordinates
from patrolstat.operators.proximity import nearest_label
from patrolstat.sources.tables import read_table

# A ZIP code at the start, alone or followed by its extension or by further codes.
LEADING_ZIP = r"^[0-9]{5}(?:\z|[;-])"


def with_repaired_point(incidents: DataFrame) -> DataFrame:
    """``dr_no``, ``lat``, ``lon`` of every incident, an unusable point replaced by the usual one of its address.

    The usual point is the most frequent usable one among incidents with the
    same ``location`` and ``area_name``, the lowest in case of a tie. Where
    there is none, both coordinates are NULL. Only rows in need of repair are
    joined with the addresses.
    """
    facts = incidents.select("dr_no", "location", "area_name", "lat", "lon")
    usable = F.coalesce((F.col("lat") != 0) & (F.col("lon") != 0), F.lit(False))
    counts = count_by(valid_coordinates(facts), "location", "area_name", "lat", "lon", name="n")
    usual = counts.groupBy("location", "area_name").agg(F.min(F.struct(-F.col("n"), "lat", "lon")).alias("usual"))
    repaired = facts.where(~usable).drop("lat", "lon").join(usual, ["location", "area_name"], "left")
    repaired = repaired.select("dr_no", F.col("usual.lat").alias("lat"), F.col("usual.lon").alias("lon"))
    return facts.where(usable).select("dr_no", "lat", "lon").unionByName(repaired)


def incident_location_repair(incidents: DataFrame, geocode: DataFrame) -> DataFrame:
    """Every incident with its repaired point, the ZIP code of the nearest geocoded point and the distance to that.

    The nearest ZIP code is looked for once per distinct point. Runs jobs while it is built.
    """
    facts = with_repaired_point(incidents)
    zips = geocode.where(F.col("zip_raw").rlike(LEADING_ZIP)).select("lat", "lon", F.substring("zip_raw", 1, 5).alias("label"))
    # Repaired points are points of other incidents, so the usable ones are all there are.
    nearest = nearest_label(valid_coordinates(incidents.select("lat", "lon")), zips)
    found = facts.join(nearest, ["lat", "lon"], "left")
    return found.select("dr_no", "lat", "lon", F.col("label").alias("zip"), F.col("km").alias("zip_km"))


def incident_location_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    return incident_location_repair(read_table(spark, folder, "incidents"), read_table(spark, folder, "geocode"))
