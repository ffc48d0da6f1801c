"""Language identification with one Bloom filter whose every slot is a bit mask of languages.

Each language is known by its frequent character n-grams. A lookup ANDs the
masks of an n-gram's slots, which gives all languages containing it at once. A
text's hits per language, corrected for the filter's false positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.corpus import code_points, id_remainder, letter_fold, text_chunks
from patrolstat.sources import read_table

GRAM = 4
SLOTS_LOG2 = 20
#: Odd multipliers of the filter's hash functions.
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: Share of a language's n-grams that one needs to stand for it; at most 1 / LEAST_SHARE can.
LEAST_SHARE = 2e-5
UNKNOWN = "und"


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letter n-grams of all texts, 0 where a position has none, and where each text begins."""
    codes, starts = code_points(texts, GRAM)
    letters = letter_fold()[codes]
    n = len(letters) - GRAM + 1
    grams = letters[:n].copy()
    for k in range(1, GRAM):
        grams *= np.uint32(0x01000193)
        grams += letters[k : k + n]
    space = letters == 32
    # A word of one letter has a gram of its own, whatever word follows.
    lone = space[:n] & ~space[1 : n + 1] & space[2 : n + 2]
    grams[lone] += np.uint32(32) - letters[GRAM - 1 : GRAM - 1 + n][lone]
    grams[space[1 : n + 1]] = 0
    return grams, starts


def frequent_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``gram``: the n-grams that make up at least ``LEAST_SHARE`` of all n-grams of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({"text": batch.column(0).to_pylist(), "lang": batch.column(1).to_pylist()})
            for own, texts in rows.groupby("lang")["text"]:
                texts = texts.tolist()
                for begin, end in text_chunks(texts):
                    grams, n = np.unique(text_grams(texts[begin:end])[0], return_counts=True)
                    known = grams != 0
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [own] * int(known.sum()), "gram": grams[known].astype(np.int64), "n": n[known].astype(np.int64)}
                    )

    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    return counts.join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total")).select("lang", "gram")


class LanguageFilter:
    """The bit-sliced filter: ``masks[word, slot]`` has one bit per language, 64 languages to a word."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        kind = np.uint8 if len(self.languages) <= 8 else np.uint64
        self.bits = kind().itemsize * 8
        self.masks = np.zeros((-(-len(self.languages) // self.bits) or 1, 1 << SLOTS_LOG2), dtype=kind)
        for k, lang in enumerate(self.languages):
            for slots in self.slots(grams[lang].astype(np.uint32)):
                self.masks[k // self.bits, slots] |= kind(1 << k % self.bits)
        filled = np.array([np.mean(self.has(self.masks, k)) for k in range(len(self.languages))])
        self.false_rate = filled ** len(HASHES)

    def has(self, masks: np.ndarray, k: int) -> np.ndarray:
        return (masks[k // self.bits] >> masks.dtype.type(k % self.bits)) & masks.dtype.type(1)

    @staticmethod
    def slots(grams: np.ndarray) -> Iterator[np.ndarray]:
        mixed = grams ^ (grams >> np.uint32(15))
        for factor in HASHES:
            yield (mixed * np.uint32(factor)) >> np.uint32(32 - SLOTS_LOG2)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """For each text with a letter the language with the most corrected hits and its share of all languages' hits."""
        grams, starts = text_grams(texts)
        known = grams != 0
        found = None
        for slots in self.slots(grams):
            found = self.masks[:, slots] if found is None else found & self.masks[:, slots]
        found[:, ~known] = 0
        n = np.add.reduceat(known, starts, dtype=np.int64)
        hits = np.stack([np.add.reduceat(self.has(found, k), starts, dtype=np.int64) for k in range(len(self.languages))])
        true = np.clip((hits - n * self.false_rate[:, None]) / (1 - self.false_rate[:, None] + 1e-12), 0, None)
        best = true.argmax(axis=0)
        total = true.sum(axis=0)
        share = np.where(total > 0, true.max(axis=0) / np.maximum(total, 1e-12), 0.0)
        lettered = np.fromiter((any(map(str.isalpha, text)) for text in texts), dtype=bool, count=len(texts))
        return [self.languages[k] if m else UNKNOWN for k, m in zip(best, lettered)], np.where(lettered, share, 0.0)


def fit(docs: DataFrame) -> LanguageFilter:
    """The filter learned from all rows of ``docs`` that have a text and a ``lang``."""
    rows = frequent_grams(docs).toPandas()  # at most 1 / LEAST_SHARE rows a language
    return LanguageFilter({lang: own["gram"].to_numpy() for lang, own in rows.groupby("lang")})


def predicted_language(languages: LanguageFilter, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each text.

    A null text, one without letters, or any text when no language was learned, is ``und`` with score 0. Equal hits
    go to the language that sorts first, and so do texts whose letters no language knows.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            batch = batch.fillna("").tolist()
            langs, scores = [], []
            for begin, end in text_chunks(batch):
                if languages.languages:
                    own, shares = languages.predict(batch[begin:end])
                else:
                    own, shares = [UNKNOWN] * (end - begin), np.zeros(end - begin)
                langs.extend(own)
                scores.extend(shares)
            yield pd.DataFrame({"lang_pred": pd.Series(langs, dtype=object), "score": pd.Series(scores, dtype=float)})

    return predict(text)


def document_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the ids; the rest is ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    languages = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(languages, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
