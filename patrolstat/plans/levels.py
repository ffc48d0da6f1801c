"""Shifts in the monthly level of incidents per area, by an exact search over all ways to cut the series."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.functions.dates import as_timestamp
from patrolstat.operators.aggregates import count_by
from patrolstat.sources.tables import read_table


def level_stretches(counts: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end (exclusive) of the stretches of lowest cost in a series of whole numbers.

    The cost is the squared deviation from each stretch's mean, plus a price per
    stretch that grows with the noise between neighbours. At equal cost there
    are fewer stretches, and then earlier cuts.
    """
    n = len(counts)
    price = float(np.mean(np.diff(counts) ** 2)) * math.log(n) if n > 1 else 0.0
    sums, squares = (np.concatenate([[0], np.cumsum(values)]) for values in (counts, counts * counts))
    cost, stretches, cut = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for begin in range(n - 1, -1, -1):
        ends = np.arange(begin + 1, n + 1)
        length, total = ends - begin, sums[ends] - sums[begin]
        own = (length * (squares[ends] - squares[begin]) - total * total) / length
        all_costs = own + price + cost[ends]
        lowest = all_costs.min()
        best = ends[all_costs <= lowest + 1e-9 * max(1.0, lowest)]
        best = best[stretches[best] == stretches[best].min()]
        cut[begin] = best[0]
        cost[begin], stretches[begin] = all_costs[best[0] - begin - 1], stretches[best[0]] + 1
    found, begin = [], 0
    while begin < n:
        found.append((begin, int(cut[begin])))
        begin = int(cut[begin])
    return found


def area_level_shifts(incidents: DataFrame) -> DataFrame:
    """Per area the stretches of months with an even level: ``first_month``, ``last_month``, ``mean_incidents``.

    All series run from the earliest to the latest month of any area. A series
    has one number per month, so an area's fits into one row.
    """
    month = F.trunc(as_timestamp(incidents, "date_occ"), "month")
    counts = count_by(incidents.select("area_name", month.alias("month")).where("month is not null"), "area_name", "month", name="n")
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = F.expr("cast(months_between(month, first) as int)").alias("at")
    series = counts.crossJoin(F.broadcast(span)).groupBy("area_name", "first").agg(  # one row
        F.collect_list(F.struct(months, F.col("n"))).alias("counts"), F.expr("any_value(cast(months_between(last, first) as int))").alias("last_at")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for area, first, counts, last in batch.itertuples(index=False):
                values = np.zeros(last + 1, dtype=np.int64)
                for entry in counts:
                    values[entry["at"]] = entry["n"]
                rows += [(area, first, begin, end - 1, float(values[begin:end].mean())) for begin, end in level_stretches(values)]
            yield pd.DataFrame(rows, columns=["area_name", "first", "begin", "end", "mean_incidents"])

    found = series.mapInPandas(cut, "area_name string, first date, begin int, end int, mean_incidents double")
    return found.select("area_name", F.add_months("first", F.col("begin")).alias("first_month"), F.add_months("first", F.col("end")).alias("last_month"), "mean_incidents")


def area_level_shifts_job(spark: SparkSession, folder: str) -> DataFrame:
    return area_level_shifts(read_table(spark, folder, "incidents"))
