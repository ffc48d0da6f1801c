"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, of which only the whole has a label. Each
passage is encoded from the shape of its text and from what its words say about the label, gated attention learns which passages the label hangs on,
and the attention-weighted mean of the passages gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.corpus import code_points, id_remainder, labelled_sample, letter_fold, slot_counts, text_chunks, word_hashes
from patrolstat.sources import read_table
from patrolstat.sources.workspace import materialise

PASSAGE_CHARS = 1000
#: Labelled documents that the network is fitted on at most.
TRAINING_ROWS = 8_000
HIDDEN, GATES = 16, 8
STEPS, RATE, DECAY = 400, 0.02, 1e-4
GRAM = 8
GRAM_SLOTS = 1 << 12
#: Binary logarithm of the slots that words are counted in, and the folds that weigh each other's words.
WORD_LG_SLOTS = 16
FOLDS = 3


def passage_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of all texts, and the first passage of each text.

    Passages are consecutive stretches of ``PASSAGE_CHARS`` characters that cover the whole text.
    """
    points, starts = code_points(texts, GRAM)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    n = np.maximum(1, -(-lengths // PASSAGE_CHARS))
    first = np.concatenate([[0], np.cumsum(n)[:-1]])
    begins = np.repeat(starts, n) + PASSAGE_CHARS * (np.arange(n.sum()) - np.repeat(first, n))
    total = lambda marks: np.add.reduceat(marks, begins, dtype=np.int64)
    letters = letter_fold()[points]
    letter, space = letters != 32, (points == 32) | ((points >= 9) & (points <= 13))
    upper, digit = letter & (letters != points), (points >= 48) & (points <= 57)
    stop, comma, newline = points == 46, points == 44, points == 10
    symbol = ~(letter | space | digit | stop | comma)
    word = np.zeros(len(points), dtype=bool)
    word[1:] = space[:-1] & ~space[1:]
    after = np.zeros(len(points), dtype=bool)
    after[1:] = symbol[1:] & (letter | stop | comma)[:-1]
    alone = np.zeros(len(points), dtype=bool)
    alone[1:-1] = symbol[1:-1] & space[:-2] & space[2:]
    # Slots that the n-grams of each passage fill: few if words or sentences come again and again.
    grams = points[: len(points) - GRAM + 1].copy()
    for k in range(1, GRAM):
        grams *= np.uint32(0x01000193)
        grams += points[k : k + len(grams)]
    size = np.diff(np.append(begins, len(points)))
    owner = np.repeat(np.arange(len(begins), dtype=np.int64), size)[: len(grams) - begins[0]]
    filled_slots = np.zeros((len(begins), GRAM_SLOTS), dtype=bool)
    filled_slots[owner, (grams[begins[0] :] * np.uint32(0x9E3779B1)) >> np.uint32(20)] = True
    distinct = filled_slots.sum(axis=1)
    words = np.maximum(1, total(word))
    filled = np.maximum(1, total(~space))
    return np.stack(
        [
            total(upper) / filled, total(digit) / filled, total(symbol) / filled, total(stop) / words, total(comma) / words,
            total(newline) / words, total(after) / words, total(alone) / words, filled / words / 10, distinct / size,
            np.log1p(filled) / 7,
        ],
        axis=1,
    ).astype(np.float32), first


def passage_words(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """For each passage the mean weight of its words, and the shares of words that speak clearly for either label."""
    passages = [text[at : at + PASSAGE_CHARS] for text in texts for at in range(0, max(1, len(text)), PASSAGE_CHARS)]
    words, owner = word_hashes(passages)
    own = weights[words >> np.uint64(64 - WORD_LG_SLOTS)]
    total = lambda values: np.bincount(owner, weights=values, minlength=len(passages))
    n = np.maximum(1, np.bincount(owner, minlength=len(passages)))
    return np.stack([total(own) / n, total(own > 1) / n, total(own < -1) / n], axis=1).astype(np.float32)


def all_features(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages by characters and by words, and the first passage of each text."""
    features, first = passage_features(texts)
    return np.concatenate([features, passage_words(texts, weights)], axis=1), first


def documents_holding(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """By fold and label, how many texts hold a word of each slot, and how many there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (fold, label), rows in batch.groupby(["fold", "label"]):
                texts = rows["text"].tolist()
                for begin, end in text_chunks(texts):
                    words, owner = word_hashes(texts[begin:end])
                    pairs = np.unique(owner.astype(np.int64) << WORD_LG_SLOTS | (words >> np.uint64(64 - WORD_LG_SLOTS)).astype(np.int64))
                    slot, n = np.unique(pairs & (1 << WORD_LG_SLOTS) - 1, return_counts=True)
                    # Slot -1 counts the texts themselves.
                    yield pd.DataFrame({"fold": fold, "label": label, "slot": np.append(slot, -1), "n": np.append(n, end - begin)})

    return slot_counts(sample.mapInPandas(count, "fold int, label int, slot long, n long"), FOLDS, 1 << WORD_LG_SLOTS)


def word_weights(held: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How much likelier each word is in texts of label 1: the log ratio of document shares, drawn to 0 by its standard error."""
    ratio = np.log((held[1] + 0.5) / (totals[1] + 1)) - np.log((held[0] + 0.5) / (totals[0] + 1))
    error = np.sqrt(1 / (held[1] + 0.5) + 1 / (held[0] + 0.5))
    return (np.sign(ratio) * np.maximum(0, np.abs(ratio) - error)).astype(np.float32)


class QualityModel:
    """Encoder, gated attention and classifier."""

    def __init__(self, features: int, words: np.ndarray, seed: int = 0):
        self.words = words
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.encode, self.encode_bias = draw(features, HIDDEN), np.zeros(HIDDEN)
        self.gate_tanh, self.gate_sigmoid, self.gate = draw(HIDDEN, GATES), draw(HIDDEN, GATES), draw(GATES)
        self.classify, self.bias = draw(HIDDEN), np.zeros(1)

    def forward(self, features: np.ndarray, first: np.ndarray) -> tuple:
        """Chance of label 1 for each document, after what the gradients need."""
        scaled = np.clip((features - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(scaled @ self.encode + self.encode_bias)
        signal = np.tanh(hidden @ self.gate_tanh)
        opened = 1 / (1 + np.exp(-hidden @ self.gate_sigmoid))
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(features))))
        weight = np.exp((signal * opened) @ self.gate)  # bounded, as signal and opened are
        weight /= np.add.reduceat(weight, first)[owner]
        pooled = np.add.reduceat(weight[:, None] * hidden, first)
        chance = 1 / (1 + np.exp(-(pooled @ self.classify + self.bias)))
        return scaled, hidden, signal, opened, owner, weight, pooled, chance

    def fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> QualityModel:
        """Full-batch Adam on the mean log loss of the documents."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        names = ["encode", "encode_bias", "gate_tanh", "gate_sigmoid", "gate", "classify", "bias"]
        moments = {name: (np.zeros_like(getattr(self, name)), np.zeros_like(getattr(self, name))) for name in names}
        for step in range(1, STEPS + 1):
            scaled, hidden, signal, opened, owner, weight, pooled, chance = self.forward(features, first)
            error = (chance - labels) / len(labels)
            back = np.outer(error, self.classify)[owner]
            gain = (hidden * back).sum(axis=1)
            gain = weight * (gain - np.add.reduceat(weight * gain, first)[owner])
            gated = np.outer(gain, self.gate)
            to_signal, to_opened = gated * opened * (1 - signal**2), gated * signal * opened * (1 - opened)
            to_hidden = weight[:, None] * back + to_signal @ self.gate_tanh.T + to_opened @ self.gate_sigmoid.T
            inner = to_hidden * (1 - hidden**2)
            slopes = {
                "encode": scaled.T @ inner, "encode_bias": inner.sum(axis=0), "gate_tanh": hidden.T @ to_signal,
                "gate_sigmoid": hidden.T @ to_opened, "gate": (signal * opened).T @ gain, "classify": pooled.T @ error,
                "bias": error.sum(keepdims=True),
            }
            for name, (mean, square) in moments.items():
                slope = slopes[name] + DECAY * getattr(self, name)
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                setattr(self, name, getattr(self, name) - RATE * move)
        return self

    def score(self, texts: list[str]) -> np.ndarray:
        return self.forward(*all_features(texts, self.words))[-1]


def fit(sample: DataFrame) -> QualityModel:
    """The network fitted on ``sample`` (``doc_id``, ``text``, ``label``); untrained if that is empty.

    Texts stay with the tasks; counts per word slot and the features of passages are fetched. Words are weighed by the
    other folds, so that the network learns how far to trust them.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    sample = materialise(sample.select("doc_id", fold, F.col("label").cast("int").alias("label"), F.coalesce("text", F.lit("")).alias("text")), "labelled-texts")
    held, totals = documents_holding(sample)
    weights = [word_weights(held.sum(axis=0) - held[k], totals.sum(axis=0) - totals[k]) for k in range(FOLDS)]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, rows in batch.groupby("fold"):
                texts = rows["text"].tolist()
                for begin, end in text_chunks(texts):
                    features, first = all_features(texts[begin:end], weights[k])
                    own = [part.ravel().tolist() for part in np.split(features, first[1:])]
                    yield rows[["doc_id", "label"]].iloc[begin:end].assign(features=own)

    rows = sample.mapInPandas(encode, "doc_id long, label int, features array<float>").toPandas().sort_values("doc_id", kind="stable")
    n = all_features([""], weights[0])[0].shape[1]
    model = QualityModel(n, word_weights(held.sum(axis=0), totals.sum(axis=0)))
    if rows.empty:
        return model
    documents = [np.asarray(own, dtype=np.float32).reshape(-1, n) for own in rows["features"]]
    first = np.concatenate([[0], np.cumsum([len(own) for own in documents])[:-1]])
    return model.fit(np.concatenate(documents), first, rows["label"].to_numpy(dtype=float))


def quality(model: QualityModel, text: Column) -> Column:
    """The chance (0 to 1) that each whole text is of good quality; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            parts = [model.score(texts[begin:end]) for begin, end in text_chunks(texts)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(text)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; ``held_out`` documents took no part in learning the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    known = read_table(spark, folder, "labels").where(id_remainder(F.col("doc_id"), 3) != 1)
    model = fit(labelled_sample(docs, known, "quality", TRAINING_ROWS))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
