"""Correction history of re-sent reports: which status a record had from which day to which.

The history is a table of versions. Each version keeps the days on which its
status was received, so that receipts arriving later, out of order or twice
lead to the same history as if all had come at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from patrolstat.sources.parquet import write_parquet
from patrolstat.sources.tables import read_parquet

# Records are worked out in tasks of about so many receipts, which bounds their memory.
RECEIPTS_PER_TASK = 250_000


def _by_record(rows: DataFrame, receipts: int) -> DataFrame:
    """``rows`` brought together by record, in as many tasks as that number of ``receipts`` needs."""
    return rows.repartition(receipts // RECEIPTS_PER_TASK + 1, "dr_no")


def status_versions(receipts: DataFrame) -> DataFrame:
    """Versions of each record from its ``receipts`` (``dr_no``, ``status``, ``received`` day).

    A version lasts from the day its status is received (``valid_from``) until a
    different one is (``valid_to``, exclusive; NULL for the latest). Of several
    statuses of one day the last in text order counts. ``received`` lists the
    days on which a version's status came in.
    """
    daily = receipts.where(F.col("received").isNotNull()).groupBy("dr_no", "received").agg(F.max("status").alias("status"))
    record = Window.partitionBy("dr_no").orderBy("received")
    opens = F.coalesce(~F.lag("status").over(record).eqNullSafe(F.col("status")), F.lit(True)) | (F.row_number().over(record) == 1)
    numbered = daily.withColumn("opens", opens).withColumn("version", F.count_if("opens").over(record))
    versions = numbered.groupBy("dr_no", "version").agg(
        F.first("status").alias("status"), F.min("received").alias("valid_from"), F.sort_array(F.collect_list("received")).alias("received")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("dr_no").orderBy("valid_from"))
    return versions.select("dr_no", "status", "valid_from", valid_to.alias("valid_to"), "received")


def start_history(receipts: DataFrame, path: str) -> None:
    """Write the versions of all ``receipts`` to ``path``, ordered by the day they begin so that early days read less."""
    write_parquet(status_versions(_by_record(receipts, receipts.count())), path, sort_within=["valid_from"])


def extend_history(spark: SparkSession, path: str, receipts: DataFrame, new_path: str) -> None:
    """Write the history at ``path`` with further ``receipts`` brought in to ``new_path``.

    Only records with new receipts are worked out again; the others are copied.
    """
    history = read_parquet(spark, path)
    size = receipts.count() + (history.agg(F.sum(F.size("received"))).first()[0] or 0)
    history, receipts = _by_record(history, size), _by_record(receipts.select("dr_no", "status", "received"), size)
    changed = receipts.select("dr_no").distinct()
    again = history.join(changed, "dr_no", "left_semi").select("dr_no", "status", F.explode("received").alias("received"))
    versions = status_versions(_by_record(again.unionByName(receipts), size))
    write_parquet(history.join(changed, "dr_no", "left_anti").unionByName(versions), new_path, sort_within=["valid_from"])


def status_as_of(history: DataFrame, day: dt.date | Column) -> DataFrame:
    """``dr_no`` and ``status`` of every record received by ``day``, as the figures of that day had it."""
    day = day if isinstance(day, Column) else F.lit(day)
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select("dr_no", "status")
