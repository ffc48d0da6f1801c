"""Benchmark decontamination: documents that hold a test item, edited copies included.

Items are known by their rare word n-grams: those that few items share, and in any
case the rarest that an item has. A passage that holds enough of an item's seeds close
together is a candidate. A Smith-Waterman alignment of its words then scores how much of
the item it holds, so that replaced, added and lost words lower the score but don't
hide the copy.

The seeds of a bounded number of items go to every task, which looks up its texts
while it has them at hand; larger benchmarks take several passes. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.corpus import text_chunks, word_hashes
from patrolstat.sources import read_table
from patrolstat.sources.workspace import materialise

#: Longest n-grams; items of one word have that as their seed, all others n-grams of two words and more.
SEED_WORDS = 3
#: Items that a seed may be shared by, and the number of its rarest n-grams that an item keeps however common they are.
RARE_ITEMS = 5
LEAST_KEPT = 6
#: Share of an item's seeds that a passage must hold to be aligned. Copies with a third of the words replaced keep more.
LEAST_SEEDS = 0.12
#: Share of an item that must align: matched words, less half a word for each other, added or lost one.
LEAST_SCORE = 0.5
PENALTY = 0.5
#: Words of all items that are looked for in one pass over the documents.
WORDS_PER_PASS = 1_000_000
#: Binary logarithm of the bits in the filter that n-grams are looked up in first.
FILTER_LG_BITS = 24

SEEDS = pa.schema([("text_id", pa.int64()), ("seed", pa.int64()), ("n_words", pa.int64())])
FOUND = pa.schema(
    [("doc_id", pa.int64()), ("text_id", pa.int64()), ("seeds", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]
)
FOUND_SCHEMA = "doc_id long, text_id long, seeds long, score double, first_word long, last_word long"


def word_grams(words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all runs of one, two and up to ``SEED_WORDS`` words within a text, and where each begins."""
    runs, at = words, np.arange(len(words))
    for k in range(SEED_WORDS):
        if k:
            at = at[: np.searchsorted(at, len(words) - k)]
            at = at[owner[at] == owner[at + k]]
            runs = runs.copy()
            runs[at] = runs[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + k]
        mixed = (runs[at] ^ (runs[at] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        yield mixed ^ (mixed >> np.uint64(29)), at


def item_seeds(texts: DataFrame) -> DataFrame:
    """``text_id``, ``seed``, ``n_words``: the rare n-grams of each item's text (``text_id``, ``text``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_id, text in zip(*(batch.column(name).to_pylist() for name in ("text_id", "text"))):
                words, owner = word_hashes([text])
                grams = [seeds for seeds, _ in word_grams(words, owner)]
                seeds = np.unique(np.concatenate(grams[1:] if len(words) > 1 else grams[:1])).view(np.int64)
                yield pa.RecordBatch.from_pydict({"text_id": [text_id] * len(seeds), "seed": seeds, "n_words": [len(words)] * len(seeds)}, schema=SEEDS)

    seeds = texts.select("text_id", "text").mapInArrow(find, "text_id long, seed long, n_words long")
    holders = seeds.groupBy("seed").agg(F.count("*").alias("items"))
    rank = F.row_number().over(Window.partitionBy("text_id").orderBy("items", "seed"))
    ranked = seeds.join(holders, "seed").withColumn("rank", rank)
    return ranked.where((F.col("items") <= RARE_ITEMS) | (F.col("rank") <= LEAST_KEPT)).select("text_id", "seed", "n_words")


class ItemIndex:
    """Items by seed, with their words, for one pass over the documents."""

    def __init__(self, seeds: pd.DataFrame, words: dict[int, np.ndarray]):
        self.text_ids = np.array(sorted(words), dtype=np.int64)
        self.words = [words[text_id] for text_id in self.text_ids.tolist()]
        self.n_words = np.array([len(own) for own in self.words], dtype=np.int64)
        item = np.searchsorted(self.text_ids, seeds["text_id"].to_numpy())
        # Seeds that a passage must hold, and the words among which they must lie.
        self.needed = np.maximum(1, np.floor(LEAST_SEEDS * np.bincount(item, minlength=len(self.words)))).astype(np.int64)
        self.reach = 2 * self.n_words + SEED_WORDS
        values = seeds["seed"].to_numpy().view(np.uint64)
        order = np.argsort(values, kind="stable")
        self.item = item[order]
        self.seeds, self.first, self.count = np.unique(values[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << FILTER_LG_BITS, dtype=bool)
        self.filter[self.slot(self.seeds)] = True

    @staticmethod
    def slot(seeds: np.ndarray) -> np.ndarray:
        return (seeds >> np.uint64(64 - FILTER_LG_BITS)).astype(np.int64)

    def hits(self, words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, place and seed of every seed in the texts, by text, item and place."""
        places, seeds = [], []
        for grams, at in word_grams(words, owner):
            likely = self.filter[self.slot(grams)]
            grams, at = grams[likely], at[likely]
            k = np.minimum(np.searchsorted(self.seeds, grams), max(0, len(self.seeds) - 1))
            same = self.seeds[k] == grams
            places.append(at[same])
            seeds.append(k[same])
        place, seed = np.concatenate(places), np.concatenate(seeds)
        n = self.count[seed]
        ends = np.cumsum(n)
        item = self.item[np.repeat(self.first[seed] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]
        place, seed = np.repeat(place, n), np.repeat(seed, n)
        order = np.lexsort((place, item, owner[place]))
        return item[order], place[order], seed[order]

    def passages(self, words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, begin and end of every passage that holds enough seeds of an item, and how many different ones."""
        item, place, seed = self.hits(words, owner)
        first = np.arange(len(item))
        last = first + self.needed[item] - 1
        first, last = first[last < len(item)], last[last < len(item)]
        close = (item[first] == item[last]) & (owner[place[first]] == owner[place[last]]) & (place[last] - place[first] <= self.reach[item[first]])
        first, last = first[close], last[close]
        begin, end = place[first] - self.reach[item[first]], place[last] + self.reach[item[first]]
        # Overlapping passages of one item make one.
        opens = np.ones(len(first), dtype=bool)
        opens[1:] = (item[first[1:]] != item[first[:-1]]) | (owner[place[first[1:]]] != owner[place[first[:-1]]]) | (begin[1:] > end[:-1])
        closes = np.append(opens[1:], True)[: len(opens)]
        for a, b, low, high in zip(first[opens].tolist(), last[closes].tolist(), begin[opens].tolist(), end[closes].tolist()):
            text = int(owner[place[a]])
            low, high = max(low, int(np.searchsorted(owner, text))), min(high, int(np.searchsorted(owner, text, side="right")))
            yield text, int(item[a]), low, high, len(np.unique(seed[a : b + 1]))


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: its share of the item's words, and the words of the text that it spans."""
    steps = PENALTY * np.arange(len(text) + 1)
    score, begin = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = np.concatenate([[0.0], score[:-1] + np.where(text == word, 1.0, -PENALTY)])
        lost = score - PENALTY
        own = np.maximum(np.maximum(diagonal, lost), 0.0)
        origin = np.where(own == 0, np.arange(len(own)), np.where(diagonal >= lost, np.concatenate([[0], begin[:-1]]), begin))
        # Words added in the text: the best cell to the left, less the penalty for each step.
        lifted = own + steps
        highest = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == highest, np.arange(len(own)), 0))
        score, begin = highest - steps, origin[source]
        end = int(score.argmax())
        if score[end] > best[0]:
            best = (float(score[end]), int(begin[end]), end)
    return best[0] / max(1, len(item)), best[1], best[2]


def may_reach(item: np.ndarray, text: np.ndarray, least_score: float) -> bool:
    """Whether the item's words lie densely enough in the text for ``align`` to give ``least_score``; never wrongly false."""
    # Each word of an aligned span adds 1 at most, and costs the penalty if the item doesn't have it.
    sums = np.concatenate([[0.0], np.cumsum(np.where(np.isin(text, item), 1.0, -PENALTY))])
    longest = int(len(item) * (1 + max(0.0, 1 - least_score) / PENALTY)) + 1
    lowest = pd.Series(sums).rolling(longest + 1, min_periods=1).min().to_numpy()
    return bool((sums - lowest).max() >= least_score * len(item) - 1e-6)


def contaminated_documents(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``seeds``, ``score`` (0 to 1), ``first_word``, ``last_word`` for every item that a document holds.

    ``last_word`` is exclusive, and ``seeds`` counts the item's different seeds around the best passage. Whole texts are
    searched. Rows without id or text, and items without words, have no result; repeated rows of a document or an item
    give one result each; empty tables give none. How many documents hold an item doesn't matter, so widely copied
    items and edited copies of them are found.
    """
    items = items.select(F.col("item_id").cast("long"), "text", F.xxhash64("text").alias("text_id")).where("item_id is not null and text is not null")
    texts = items.select("text_id", "text").dropDuplicates(["text_id"])
    seeds = materialise(item_seeds(texts), "item-seeds")
    n_words = seeds.groupBy("text_id").agg(F.first("n_words").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    passes = max(1, -(-n_words // WORDS_PER_PASS))
    own = F.pmod(F.xxhash64("text_id"), F.lit(passes))
    found = [search_pass(docs, texts.where(own == i), seeds.where(own == i), least_score) for i in range(passes)]
    found = reduce(DataFrame.unionByName, found).join(items.select("item_id", "text_id").distinct(), "text_id")
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("score"), "first_word", "last_word", "text_id")
    return found.withColumn("nth", F.row_number().over(best)).where("nth = 1").select("doc_id", "item_id", "seeds", "score", "first_word", "last_word")


def search_pass(docs: DataFrame, texts: DataFrame, seeds: DataFrame, least_score: float) -> DataFrame:
    """The passages of all documents that hold one of about ``WORDS_PER_PASS`` words of items' ``texts``."""
    words = {row["text_id"]: word_hashes([row["text"]])[0] for row in texts.join(seeds.select("text_id").distinct(), "text_id").collect()}
    index = ItemIndex(seeds.select("text_id", "seed").toPandas(), words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for begin, end in text_chunks(texts):
                words, owner = word_hashes(texts[begin:end])
                found = []
                for text, item, low, high, n in index.passages(words, owner):
                    if may_reach(index.words[item], words[low:high], least_score):
                        score, first, last = align(index.words[item], words[low:high])
                        if score >= least_score:
                            low -= int(np.searchsorted(owner, text))
                            found.append((doc_ids[begin + text], int(index.text_ids[item]), n, score, low + first, low + last))
                columns = zip(*found) if found else [[]] * len(FOUND)
                yield pa.RecordBatch.from_pydict(dict(zip(FOUND.names, map(list, columns))), schema=FOUND)

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    return rows.mapInArrow(search, FOUND_SCHEMA) if words else rows.sparkSession.createDataFrame([], FOUND_SCHEMA)


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a benchmark item."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
