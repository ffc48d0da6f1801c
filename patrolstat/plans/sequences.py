"""Offences that follow each other at the same address: sequential patterns with a limit on the time between steps.

Patterns are grown one offence at a time. Only those are counted whose parts,
without the first and without the last offence, were frequent themselves. A
place keeps the days of each offence as the bits of one number, so that all
ways in which a pattern can go on there are found by a few shifts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patrolstat.functions.dates import as_timestamp
from patrolstat.operators.filters import valid_coordinates
from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import materialise

# Days between one offence of a sequence and the next, at most.
MOST_DAYS = 90
# Places that a sequence must occur at, in per cent.
LEAST_PER_CENT = 1

Sequence = tuple[int, ...]


def following_days(days: int, most: int = MOST_DAYS) -> int:
    """The days (bits) that come 1 to ``most`` days after one of ``days``."""
    reached, width = days << 1, 1
    while width < most:
        step = min(width, most - width)
        reached |= reached << step
        width += step
    return reached


def _tree(sequences: list[Sequence]) -> dict:
    """The sequences as nested dictionaries by offence; the key None holds a sequence's number."""
    root: dict = {}
    for k, sequence in enumerate(sequences):
        node = root
        for code in sequence:
            node = node.setdefault(code, {})
        node[None] = k
    return root


def _occurring(node: dict, reached: int, days: dict[int, int]) -> Iterator[int]:
    """Numbers of the sequences below ``node`` that can go on in the days ``reached``."""
    if None in node:
        yield node[None]
    for code in node.keys() & days.keys():
        if ends := reached & days[code]:
            yield from _occurring(node[code], following_days(ends), days)


def places_per_sequence(places: DataFrame, sequences: list[Sequence]) -> list[int]:
    """Number of ``places`` (``facts``: offence codes and days) at which each sequence occurs."""
    tree = _tree(sequences)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(sequences), dtype=np.int64)
        for batch in batches:
            for facts in batch.column("facts").to_pylist():
                days: dict[int, int] = defaultdict(int)
                first = min(fact["day"] for fact in facts)
                for fact in facts:
                    days[fact["crm_cd"]] |= 1 << fact["day"] - first
                for k in _occurring(tree, -1, days):  # every day is open to the first offence
                    found[k] += 1
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"k": some, "n": found[some]})

    rows = places.mapInArrow(count, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).collect()  # one for each sequence at most
    counts = dict(map(tuple, rows))
    return [counts.get(k, 0) for k in range(len(sequences))]


def offence_sequences(incidents: DataFrame, least_per_cent: float = LEAST_PER_CENT) -> DataFrame:
    """Sequences of two or more ``offences`` with the number of ``places`` where they occur, and how often the last one followed.

    ``next_share`` is the share of places with the sequence up to its last
    offence at which that one came too. One job runs for each length of sequence. What a
    place holds is bounded by days times offences, and the frequent sequences, of which there are
    at most as many as the result has rows, pass through the driver.
    """
    spark = incidents.sparkSession
    facts = valid_coordinates(incidents.select("crm_cd", "date_occ", "lat", "lon"))
    day = F.unix_date(F.to_date(as_timestamp(facts, "date_occ")))
    facts = facts.select("lat", "lon", "crm_cd", day.alias("day")).where("day is not null").distinct()
    places = facts.groupBy("lat", "lon").agg(F.collect_list(F.struct("crm_cd", "day")).alias("facts")).select("facts")
    places = materialise(places, "places")
    least = places.count() * least_per_cent / 100
    codes = places.select(F.explode(F.array_distinct("facts.crm_cd")).alias("code")).groupBy("code").count().where(F.col("count") >= least)
    known: dict[Sequence, int] = {(code,): n for code, n in codes.collect()}
    last, rows = list(known), []
    while last:
        begun = defaultdict(list)
        for sequence in last:
            begun[sequence[:-1]].append(sequence[-1])
        longer = [(*sequence, code) for sequence in last for code in begun.get(sequence[1:], ())]
        counts = zip(longer, places_per_sequence(places, longer)) if longer else ()
        frequent = {sequence: n for sequence, n in counts if n >= max(least, 1)}
        rows += [(list(sequence), n, n / known[sequence[:-1]]) for sequence, n in frequent.items()]
        known, last = known | frequent, list(frequent)
    return spark.createDataFrame(rows, "offences array<int>, places long, next_share double")


def offence_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    return offence_sequences(read_table(spark, folder, "incidents"))
