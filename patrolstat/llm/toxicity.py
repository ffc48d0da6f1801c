"""Toxicity scores that see through leetspeak, spacing and repetition.

A disguised word is taken as a clean one sent over a noisy channel. Its possible
readings form a lattice of characters, and a Viterbi search picks the reading
that a character language model of the whole corpus finds likeliest. The
restored text is then scored by how strongly the beginnings of its words point
to documents labelled toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.corpus import code_points, id_remainder, labelled_sample, slot_counts, text_chunks
from patrolstat.sources import read_table
from patrolstat.sources.workspace import materialise

#: Characters that the models tell apart: 0 for all that aren't letters, then these, then one for every other letter.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøœùúûüýßąćęłńśżğış"[:62]
OTHER_LETTER = 63
#: Letters that a character may stand for.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Logarithm of the chance that the channel changes a letter, for each changed one.
CHANGE_COST = -1.0
SIGNS = re.escape("".join(c for c in LEET if not c.isdigit()))
CHARACTER = rf"(?:[^\W_]|[{SIGNS}])"
#: Single characters in a row with one separator, words with a digit or sign anywhere, and words with a letter three times in a row.
DISGUISED = re.compile(
    rf"(?<![^\W_])(?<![{SIGNS}])(?:(?P<spaced>{CHARACTER}([ .\-_*]){CHARACTER}(?:\2{CHARACTER})+)(?!{CHARACTER})"
    rf"|(?P<word>[^\W\d_]*+[\d{SIGNS}]{CHARACTER}*+|[^\W\d_]*(?P<run>[^\W\d_])(?P=run){{2,}}[^\W\d_]*))"
)

#: Lengths of the word beginnings that are weighed; the last may be the space after the word.
SHORTEST, LONGEST = 3, 9
SLOTS_LOG2 = 20
#: Labelled documents that the classifier is fitted on at most.
TRAINING_ROWS = 12_000
STRONG = 2.0
#: Toxic texts that must hold a word beginning for it to count.
LEAST_TEXTS = 2
FOLDS = 3


@cache
def letter_codes() -> np.ndarray:
    """For each code point its number in ``LETTERS`` counted from 1, 0 for no letter."""
    codes = np.zeros(0x110000, dtype=np.uint8)
    codes[[c for c in range(0x110000) if chr(c).isalpha()]] = OTHER_LETTER
    for k, letter in enumerate(LETTERS, 1):
        codes[[ord(letter), *(ord(c) for c in letter.upper() if len(letter.upper()) == 1)]] = k
    return codes


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after each two, counted over all texts of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 18, dtype=np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for begin, end in text_chunks(texts):
                codes = letter_codes()[code_points(texts[begin:end], 2)[0]].astype(np.int32)
                total += np.bincount(codes[:-2] << 12 | codes[1:-1] << 6 | codes[2:], minlength=1 << 18)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": seen, "n": total[seen]})

    grams = docs.where("text is not null").select("text").mapInArrow(count, "gram long, n long")
    rows = grams.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()  # 64 ** 3 rows at most
    counts = np.full(1 << 18, 0.05)
    counts[rows["gram"].to_numpy(dtype=np.int64)] += rows["n"].to_numpy(dtype=float)
    counts = counts.reshape(64, 64, 64)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def restore_word(word: str, model: np.ndarray, spaced: bool = False) -> str:
    """The likeliest clean reading of a disguised word; one that was ``spaced`` may turn out to be several."""
    lattice = []
    body = word.rstrip("!") or word
    # Characters that stand for one and the same letter make a run, whether changed or not.
    for _, run in groupby(body, lambda c: LEET[c] if len(LEET.get(c, "")) == 1 else c):
        run = list(run)
        readings = [[(letter, CHANGE_COST) for letter in LEET[c]] if c in LEET else [(c, 0.0)] for c in run]
        if len(run) > 2:
            cheapest = max(readings, key=lambda r: r[0][1])
            readings = [[(letter * n, cost) for letter, cost in cheapest for n in (1, 2)]]
        lattice += readings
        if spaced:
            lattice.append([("", 0.0), (" ", CHANGE_COST)])
    if len(body) < len(word):
        lattice.append([("i", CHANGE_COST), (" ", 0.0)])  # an exclamation mark may be just that
    codes = letter_codes()
    paths = {(0, 0): (0.0, "")}
    for readings in [*lattice, [(" ", 0.0)]]:
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for letters, cost in readings:
                first, second, total = a, b, score + cost
                for letter in letters:
                    code = int(codes[ord(letter)])
                    total += float(model[first, second, code])
                    first, second = second, code
                if (first, second) not in following or total > following[first, second][0]:
                    following[first, second] = (total, text + letters)
        paths = following
    return max(paths.values())[1].strip()


def restore_text(text: str, model: np.ndarray) -> str:
    """A lower-case text with its disguised words restored."""

    def clean(found: re.Match) -> str:
        word = found["spaced"][::2] if found["spaced"] else found["word"]
        return restore_word(word, model, bool(found["spaced"])) if any(map(str.isalpha, word)) else found[0]

    return DISGUISED.sub(clean, text)


def may_be_disguised(codes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Marks where a digit or sign touches a letter, a letter comes three times, or three characters stand alone in a row."""
    letter = codes > 0
    other = np.zeros(128, dtype=bool)
    other[[ord(c) for c in {*LEET, *"0123456789"}]] = True
    other = other[np.minimum(points, 127)] & (points < 128)
    marks = np.zeros(len(codes), dtype=bool)
    marks[1:] = letter[1:] & other[:-1] | other[1:] & letter[:-1]
    marks[2:] |= letter[:-2] & (codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2])
    inside = letter | other
    alone = inside.copy()
    alone[1:] &= ~inside[:-1]
    alone[:-1] &= ~inside[1:]
    marks[4:] |= alone[4:] & alone[2:-2] & alone[:-4]
    return marks


class ToxicityModel:
    """The letter model, the weight of each word beginning, and how a text's evidence becomes a probability."""

    def __init__(self, letters: np.ndarray, weights: np.ndarray, calibration: np.ndarray):
        self.letters, self.weights, self.calibration = letters, weights, calibration

    def score(self, texts: list[str]) -> np.ndarray:
        """Chance of being labelled toxic for each text."""
        logits = evidence(texts, self.letters, self.weights) @ self.calibration
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def word_beginnings(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word (columns) the slots of its beginnings, one row per length, 0 where it is too short; and its text's index."""
    at = np.flatnonzero((codes[:-LONGEST] == 0) & (codes[1 : len(codes) - LONGEST + 1] > 0))
    slots = np.zeros((LONGEST - SHORTEST + 1, len(at)), dtype=np.uint32)
    grams, whole = np.zeros(len(at), dtype=np.uint32), np.ones(len(at), dtype=bool)
    for k in range(1, LONGEST + 1):
        letter = codes[at + k]
        grams = (grams ^ letter) * np.uint32(0x01000193)
        if k >= SHORTEST:
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1)
            slots[k - SHORTEST] = np.where(whole, np.maximum(mixed >> np.uint32(32 - SLOTS_LOG2), 1), 0)
        whole &= letter > 0
    return slots, np.searchsorted(starts, at, side="right") - 1


def restored_words(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``word_beginnings`` of all texts after disguised words are restored."""
    points, starts = code_points(texts, LONGEST)
    codes = letter_codes()[points]
    marked = np.add.reduceat(may_be_disguised(codes, points), starts, dtype=np.int64) > 0
    slots, owner = word_beginnings(codes, starts)
    if not marked.any():
        return slots, owner
    which = np.flatnonzero(marked)
    points, starts = code_points([restore_text(texts[k].lower(), letters) for k in which], LONGEST)
    restored, restored_owner = word_beginnings(letter_codes()[points], starts)
    plain = ~marked[owner]
    return np.concatenate([slots[:, plain], restored], axis=1), np.concatenate([owner[plain], which[restored_owner]])


def evidence(texts: list[str], letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text: 1, the weight of its strongest word, the logarithm of all strong words' weights, and that of its length in words."""
    slots, owner = restored_words(texts, letters)
    own = weights[slots].max(axis=0)
    found = np.ones((len(texts), 4))
    found[:, 1] = 0
    telling = own > 0
    np.maximum.at(found[:, 1], owner[telling], own[telling])
    found[:, 2] = np.log1p(np.bincount(owner, weights=np.where(own > STRONG, own, 0), minlength=len(texts)))
    found[:, 3] = np.log1p(np.bincount(owner, minlength=len(texts))) / 5
    return found


def fit(docs: DataFrame, sample: DataFrame) -> ToxicityModel:
    """The letter model of all ``docs`` and a classifier fitted on ``sample`` (``doc_id``, ``text``, ``label``).

    Texts stay with the tasks; counts per word beginning and four numbers per text are fetched.
    """
    letters = letter_model(docs)
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    sample = materialise(sample.select(fold, F.col("label").cast("int").alias("label"), "text"), "labelled-texts")
    held, totals = documents_holding(sample, letters)
    # Each fold is weighed by the others, so that the chance of evidence by accident is learned too.
    weights = np.stack([word_weights(held.sum(axis=0) - held[k], totals.sum(axis=0) - totals[k]) for k in range(FOLDS)])

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, rows in batch.groupby("fold"):
                texts = rows["text"].tolist()
                for begin, end in text_chunks(texts):
                    own = pd.DataFrame(evidence(texts[begin:end], letters, weights[k]), columns=["one", "strongest", "all", "length"])
                    yield own.assign(label=rows["label"].iloc[begin:end].to_numpy())

    own = sample.mapInPandas(weigh, "one double, strongest double, all double, length double, label int").toPandas()
    own = own.sort_values(list(own.columns))  # the same sums, whatever the order in which tasks end
    calibration = logistic(own.drop(columns="label").to_numpy(), own["label"].to_numpy(dtype=float))
    return ToxicityModel(letters, word_weights(held.sum(axis=0), totals.sum(axis=0)), calibration)


def documents_holding(sample: DataFrame, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By fold and label, how many texts hold each word beginning that may count, and how many texts there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (fold, label), rows in batch.groupby(["fold", "label"]):
                texts = rows["text"].tolist()
                for begin, end in text_chunks(texts):
                    slots, owner = restored_words(texts[begin:end], letters)
                    pairs = np.unique(owner.astype(np.int64) << SLOTS_LOG2 | slots)
                    slot, n = np.unique(pairs & (1 << SLOTS_LOG2) - 1, return_counts=True)
                    # Slot -1 counts the texts themselves.
                    yield pd.DataFrame({"fold": fold, "label": label, "slot": np.append(slot, -1), "n": np.append(n, end - begin)})

    return slot_counts(sample.mapInPandas(count, "fold int, label int, slot long, n long"), FOLDS, 1 << SLOTS_LOG2, LEAST_TEXTS)


def word_weights(held: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How much likelier each word beginning is in toxic texts: the log ratio of document shares less its standard error."""
    clean, toxic = held
    ratio = np.log((toxic + 0.5) / (totals[1] + 1)) - np.log((clean + 0.5) / (totals[0] + 1))
    weights = np.maximum(0, ratio - np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)))
    weights[(toxic < LEAST_TEXTS) | (np.arange(len(weights)) == 0)] = 0
    return weights.astype(np.float32)


def logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression, by Newton's method with step halving."""
    known = np.vstack([rows, [[1, 0, 0, 1], [1, 8, 3, 1]]])  # one text without evidence and one with much
    sign = 2 * np.append(labels, [0, 1]) - 1
    loss = lambda c: np.logaddexp(0, -sign * (known @ c)).sum() + penalty / 2 * c @ c
    coefficients = np.zeros(known.shape[1])
    for _ in range(50):
        wrong = 1 / (1 + np.exp(np.clip(sign * (known @ coefficients), -500, 500)))
        slope = known.T @ (sign * wrong) - penalty * coefficients
        bend = (known * (wrong * (1 - wrong))[:, None]).T @ known + penalty * np.eye(len(coefficients))
        step = np.linalg.solve(bend, slope)
        while loss(coefficients + step) > loss(coefficients) and abs(step).max() > 1e-9:
            step /= 2
        coefficients += step
        if abs(step).max() < 1e-8:
            break
    return coefficients


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The chance (0 to 1) that each whole text is toxic; null and empty texts get that of a text without evidence."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            parts = [model.score(texts[begin:end]) for begin, end in text_chunks(texts)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(text)


def fit_held_out(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learned from the labels of two thirds of the ids."""
    known = labels.where(id_remainder(F.col("doc_id"), 3) != 1)
    return fit(docs, labelled_sample(docs, known, "toxic", TRAINING_ROWS))


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; ``held_out`` documents took no part in learning the labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_held_out(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
