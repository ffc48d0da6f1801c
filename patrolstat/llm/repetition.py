"""Periodic runs of words: stretches that repeat one passage at least three times in a row.

The search catches squares (a passage followed by its copy) as online detection does.
Each completed block of a power of two words is a catcher. It waits for the word that
completes a copy of the block at a distance of one to two block lengths, so that the
catchers of all sizes together see every distance. A caught copy shows a period.
Catches of one period in consecutive blocks belong to the same repetition; less than a
block to either side is then left to compare until its squares are merged into one run.

Whether the last 2^k words equal a block takes one comparison, because every stretch of
2^k words has a name made from the names of its halves. All comparisons of one block
size are one array operation, so a text of n words takes about n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.corpus import text_chunks

#: A run has at least this many words and repeats its period at least this often.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The smallest catchers. They also watch the distances below their size: any run holds one of them with its copy.
FIRST_BLOCK = 8
#: Words compared at a time while runs are extended; bounds the arrays.
COMPARED_WORDS = 1_000_000

RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
REPETITION = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])
REPETITION_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class CaughtRuns:
    """Runs caught so far, and which of them hold a given stretch of words."""

    def __init__(self):
        self.found = np.empty((0, 3), dtype=np.int64)  # begin, end, period
        self.add(self.found)

    def add(self, runs: np.ndarray) -> None:
        every = np.concatenate([self.found, runs])
        self.found = every[np.lexsort((every[:, 2], every[:, 0]))]
        # For each run, that which reaches farthest among those that begin no later; one more answers for earlier words.
        ends = self.found[:, 1]
        farthest = np.maximum.accumulate(ends)
        leads = np.maximum.accumulate(np.where(ends == farthest, np.arange(len(ends)), 0))
        self.reach = np.vstack([self.found[leads], [[-1, -1, -1]]])

    def holding(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each stretch a run that holds all of it, or -1s."""
        run = self.reach[np.searchsorted(self.found[:, 0], begin, side="right") - 1]
        return np.where((run[:, 1] >= end)[:, None], run, -1)


def catches(names: np.ndarray, block: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and distance of every block with a copy ``least`` to ``2 * block - 1`` words on; ``names`` has one per stretch."""
    begins, distances = [], []
    for low in range(least // block * block, 2 * block, block):  # copies beginning within the block, then in the next one
        later = names[low:]
        whole = len(later) // block * block
        same = later[:whole].reshape(-1, block) == names[: len(later) : block][: whole // block, None]
        row, column = np.nonzero(same)
        rest = np.flatnonzero(later[whole:] == names[whole]) if whole < len(later) else np.empty(0, dtype=np.int64)
        begins += [row * block, np.full(len(rest), whole)]
        distances += [column + low, rest + low]
    begin, distance = np.concatenate(begins), np.concatenate(distances)
    return begin[distance >= least], distance[distance >= least]


def same_words(words: np.ndarray, begin: np.ndarray, distance: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``begin`` on, going by ``step``, equal the word ``distance`` later; up to ``most``."""
    equal = np.zeros(len(begin), dtype=np.int64)
    rows = max(1, COMPARED_WORDS // most)
    for first in range(0, len(begin), rows):
        part = slice(first, first + rows)
        at = begin[part, None] + step * np.arange(most)
        other = at + distance[part, None]
        inside = (at >= 0) & (other < len(words))
        differ = ~inside | (words[np.where(inside, at, 0)] != words[np.where(inside, other, 0)])
        equal[part] = np.where(differ.any(axis=1), differ.argmax(axis=1), most)
    return equal


def periodic_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Begin, end and smallest period of all runs in a sequence of word numbers, by begin and period.

    ``longest`` bounds the length of a run, if known, and saves looking for longer periods.
    """
    caught, names, block = CaughtRuns(), words.astype(np.uint64), 1
    longest = len(words) if longest is None else longest
    while LEAST_PERIODS * block <= longest and len(names):
        if block >= FIRST_BLOCK:
            begin, distance = catches(names, block, 1 if block == FIRST_BLOCK else block)
            # Within a run caught before, a longer distance is a multiple of its period.
            new = caught.holding(begin, begin + distance + block)[:, 0] < 0
            begin, distance = begin[new], distance[new]
            # A block and its copy in two runs of one period: only where these begin or end alike can a longer period hold both.
            own, other = caught.holding(begin, begin + block), caught.holding(begin + distance, begin + distance + block)
            alike = (own[:, :2] + distance[:, None] == other[:, :2]).any(axis=1)
            new = alike | (own[:, 2] != other[:, 2]) | (own[:, 2] < 0)
            begin, distance = begin[new], distance[new]

            order = np.lexsort((begin, distance))
            begin, distance = begin[order], distance[order]
            opens = np.ones(len(begin), dtype=bool)
            opens[1:] = (np.diff(begin) != block) | (np.diff(distance) != 0)
            closes = np.append(opens[1:], True)[: len(begin)]
            first, last, period = begin[opens], begin[closes] + block, distance[opens]
            needed = np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            hopeful = last - first + period + 2 * block > needed
            first, last, period, needed = first[hopeful], last[hopeful], period[hopeful], needed[hopeful]
            first = first - same_words(words, first - 1, period, -1, block)
            last = last + same_words(words, last, period, 1, block) + period
            runs = np.stack([first, last, period], axis=1)[last - first >= needed]
            # Of several periods of one stretch, all multiples of the smallest, that one comes first.
            _, smallest = np.unique(runs[:, :2], axis=0, return_index=True)
            caught.add(runs[smallest])
        names = names[:-block] * np.uint64(0x9E3779B97F4A7C15) + (names[block:] ^ names[block:] >> np.uint64(31))
        names = (names ^ names >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        block *= 2
    return caught.found


def repetition_of_texts(texts: list[bytes | None]) -> Iterator[tuple[int, list[dict[str, int]], bytes]]:
    """Number of words, runs and collapsed text of each UTF-8 text. The texts are searched as one sequence."""
    split = [(text or b"").split() for text in texts]
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    number = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    # A number of its own after each text keeps runs from crossing it.
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    words = np.empty(begins[-1], dtype=np.int64)
    words[begins[1:] - 1] = len(number) + np.arange(len(split))
    inside = np.ones(len(words), dtype=bool)
    inside[begins[1:] - 1] = False
    words[inside] = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=sizes.sum())

    found = periodic_runs(words, int(sizes.max(initial=0)))
    owner = np.searchsorted(begins, found[:, 0], side="right") - 1
    found = found - begins[owner][:, None] * np.array([1, 1, 0])
    bounds = np.searchsorted(owner, np.arange(len(split) + 1))
    for own, low, high in zip(split, bounds, bounds[1:]):
        runs = found[low:high].tolist()
        kept = own
        if runs:
            repeats = np.zeros(len(own) + 1, dtype=np.int64)
            for begin, end, period in runs:
                repeats[begin + period] += 1
                repeats[end] -= 1
            kept = [own[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
        yield len(own), [{"start": b, "length": e - b, "period": p} for b, e, p in runs], b" ".join(kept)


def word_repetition(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, its periodic ``runs`` by start and period, and the text ``collapsed`` to one period of each.

    Words are what ASCII white space separates. A run is a stretch with a smallest period (words that far apart are equal),
    at least ``LEAST_WORDS`` long and ``LEAST_PERIODS`` periods, that no further word extends. ``collapsed`` leaves out the
    words that lie in some run beyond its first period, and joins the others by single spaces. Null and blank texts have no
    words and an empty ``collapsed``. Every row gives one row, repeated ones and those without id too. Other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()
            for begin, end in text_chunks([text or b"" for text in texts]):
                found = zip(ids[begin:end], repetition_of_texts(texts[begin:end]))
                rows = [{"doc_id": i, "n_words": n, "runs": runs, "collapsed": text} for i, (n, runs, text) in found]
                yield pa.RecordBatch.from_pylist(rows, schema=REPETITION)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, REPETITION_SCHEMA)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run that repeats most often, and checksums of all runs and of the collapsed text.

    Ties go to the earliest start, then the shortest period; documents without a run have nulls there.
    """
    found = word_repetition(docs)

    def more_often(best, run):
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    listed = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    most = F.when(F.size("runs") > 0, F.aggregate("runs", F.get("runs", F.lit(0)), more_often))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
