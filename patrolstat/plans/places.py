"""Numbers of different places over any span of days, from one stored summary per area and day.

Distinct counts can't be added up. A summary (a HyperLogLog sketch) of each day
can be merged with others, however, and tells the number of different places in
all of them with an error of under one per cent as a rule. Incidents are read
once, when the summaries are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patrolstat.functions.dates import as_timestamp
from patrolstat.operators.filters import valid_coordinates
from patrolstat.sources.parquet import write_parquet
from patrolstat.sources.tables import read_parquet, read_table
from patrolstat.sources.workspace import scratch_path

# Binary logarithm of a summary's slots; the standard error is about 1.04 / sqrt(slots), here 0.8%.
SKETCH_LG_SLOTS = 14


def daily_places(incidents: DataFrame) -> DataFrame:
    """``area_name``, ``day`` and a summary ``places`` of the different points with incidents."""
    facts = valid_coordinates(incidents.select("area_name", "date_occ", "lat", "lon"))
    day = F.to_date(as_timestamp(facts, "date_occ"))
    place = F.concat_ws(" ", "lat", "lon")
    facts = facts.select("area_name", day.alias("day"), place.alias("place")).where("day is not null")
    return facts.groupBy("area_name", "day").agg(F.hll_sketch_agg("place", SKETCH_LG_SLOTS).alias("places"))


def write_daily_places(incidents: DataFrame, store: str) -> None:
    """Write the summaries of all incidents to ``store``, ordered by day so that a span of days reads little."""
    write_parquet(daily_places(incidents).repartitionByRange("day"), store, sort_within=["day"])


def distinct_places(summaries: DataFrame, first_day: dt.date | Column, last_day: dt.date | Column) -> DataFrame:
    """Per area the estimated number of different ``places`` from ``first_day`` to ``last_day``, both included."""
    span = summaries.where(F.col("day").between(first_day, last_day)).groupBy("area_name")
    return span.agg(F.hll_sketch_estimate(F.hll_union_agg("places")).alias("places"))


def rolling_distinct_places(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per area and month the estimated number of different ``places`` in the ``months`` up to and including it.

    Every month from an area's first to its last one has a row. Days are merged
    to months first, and each month then takes part in those that follow.
    """
    monthly = summaries.groupBy("area_name", F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("places").alias("places"))
    spans = monthly.groupBy("area_name").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = spans.select("area_name", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k)))
    merged = monthly.select("area_name", later.alias("month"), "places").groupBy("area_name", "month")
    merged = merged.agg(F.hll_sketch_estimate(F.hll_union_agg("places")).alias("places"))
    return every.join(merged, ["area_name", "month"], "left").select("area_name", "month", F.coalesce("places", F.lit(0)).alias("places"))


def rolling_distinct_places_job(spark: SparkSession, folder: str) -> DataFrame:
    """The places of twelve months up to each month, from freshly written summaries."""
    store = scratch_path(spark, "daily-places")
    write_daily_places(read_table(spark, folder, "incidents"), store)
    return rolling_distinct_places(read_parquet(spark, store))
