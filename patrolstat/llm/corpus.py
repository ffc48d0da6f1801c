"""Helpers shared by the corpus operators: chunks of texts as code arrays, and labelled samples."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that one chunk of texts holds, unless a single text is longer; bounds a task's arrays.
CHUNK_CHARS = 1_000_000


def text_chunks(texts: list[str], max_chars: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of ``texts`` of at most ``max_chars`` characters each, or one text."""
    begin = total = 0
    for i, text in enumerate(texts):
        if i > begin and total + len(text) > max_chars:
            yield begin, i
            begin, total = i, 0
        total += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def code_points(texts: list[str], pad: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points with ``pad`` spaces around each, and where each one's first space-led gram begins.

    An n-gram of up to ``pad + 1`` characters never spans two texts.
    """
    gap = " " * pad
    codes = np.frombuffer((gap + gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    return codes, pad - 1 + np.concatenate([[0], np.cumsum(lengths + pad)[:-1]])


@cache
def letter_fold() -> np.ndarray:
    """For each code point its lower-case letter, or a space for anything that is no letter or mark."""
    import unicodedata

    fold = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        if unicodedata.category(chr(code))[0] in "LM":
            lower = chr(code).lower()
            fold[code] = ord(lower) if len(lower) == 1 else code
    return fold


#: ASCII characters other than letters and digits separate words; all other bytes belong to them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
HASH_BASE = 0x9E3779B97F4A7C15
HASH_INVERSE = pow(HASH_BASE, -1, 1 << 64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-case words of all texts, in order, and the index of each word's text."""
    parts = [text.lower().encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" " + b" ".join(parts).translate(WORD_BYTES) + b" ", dtype=np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    # A word's bytes as a polynomial, from running sums over the whole chunk; its place is divided out again.
    powers = np.full(len(data), HASH_BASE, dtype=np.uint64)
    np.multiply.accumulate(powers, out=powers)
    sums = np.cumsum(data * powers, dtype=np.uint64)
    inverse = np.full(len(data), HASH_INVERSE, dtype=np.uint64)
    np.multiply.accumulate(inverse, out=inverse)
    words = (sums[end - 1] - sums[begin - 1]) * inverse[begin]
    words = (words ^ (words >> np.uint64(32))) * np.uint64(HASH_BASE)
    ends = 1 + np.cumsum([len(part) + 1 for part in parts])
    return words ^ (words >> np.uint64(29)), np.searchsorted(ends, begin, side="right")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id's text modulo ``divisor``, the rule that splits documents into folds."""
    return F.crc32(doc_id.cast("string")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` of at most ``rows`` labelled documents, chosen by a hash of the id."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")  # of ``rows`` short rows at most


def slot_counts(counts: DataFrame, folds: int, slots: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``counts`` (``fold``, ``label``, ``slot``, ``n``) by fold, label and slot, and those of slot -1 on their own.

    Slots with fewer than ``least`` for label 1 over all folds are left at 0. One row for each other slot passes through the driver.
    """
    parts = [(fold, label) for fold in range(folds) for label in (0, 1)]
    own = lambda fold, label: F.sum(F.when((F.col("fold") == fold) & (F.col("label") == label), F.col("n")).otherwise(0)).cast("int")
    rows = counts.groupBy("slot").agg(*(own(*part).alias(f"n{k}") for k, part in enumerate(parts)))
    enough = sum(F.col(f"n{k}") for k, (_, label) in enumerate(parts) if label) >= least
    rows = rows.where(enough | (F.col("slot") == -1)).toArrow()
    held = np.zeros((len(parts), slots + 1), dtype=np.int32)
    for k in range(len(parts)):
        held[k, rows["slot"].to_numpy()] = rows[f"n{k}"].to_numpy()
    held = held.reshape(folds, 2, -1)
    return held[..., :-1], held[..., -1].astype(float)
