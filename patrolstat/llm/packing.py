"""Packing of tokenised documents into training sequences with a controlled source mixture.

Each source is a queue of tokens. Deficit round-robin fills one window of
sequences after another: in every window each queue earns credit in proportion
to its weight and is served exactly its credit, the unspent fraction of a token
being carried over to the next window. A queue that runs dry leaves its share
to the others. The credit that a queue has earned by the end of a window has a
closed form, so every task finds the place of its own tokens from the queue
sizes alone: windows fill across partitions without a sequential pass.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.sources import read_table
from patrolstat.sources.workspace import materialise

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0

TOKENS_SCHEMA = "doc_id long, source string, part long, before long, n_tokens long, ids binary"
PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window_id long"
)


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes are written as themselves, and the others, in order, as the characters from U+0100.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(other)}


def load_encoder(tokenizer_file: str):
    """A tiktoken encoder with the vocabulary of a byte-level BPE ``tokenizer.json`` whose ids are merge ranks."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    to_byte = byte_characters()
    special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every document followed by the end id, with its place among its source's tokens in the same task.

    ``ids`` are little-endian unsigned 32-bit numbers. A null text counts as empty; the string of a special token in a
    text becomes that token.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = load_encoder(tokenizer_file), {}
        for batch in batches:
            columns = batch.to_pydict()
            for begin in range(0, batch.num_rows, 1000):
                rows = {name: values[begin : begin + 1000] for name, values in columns.items()}
                ids = [np.array([*encoder.encode(text or "", allowed_special="all"), END_ID], dtype="<u4") for text in rows["text"]]
                before = []
                for queue, part, own in zip(rows["source"], rows["part"], ids):
                    before.append(seen.get(queue, 0))
                    seen[queue] = before[-1] + len(own)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows["doc_id"], pa.int64()),
                        pa.array(rows["source"], pa.string()),
                        pa.array(rows["part"], pa.int64()),
                        pa.array(before, pa.int64()),
                        pa.array([len(own) for own in ids], pa.int64()),
                        pa.array([own.tobytes() for own in ids], pa.binary()),
                    ],
                    names=["doc_id", "source", "part", "before", "n_tokens", "ids"],
                )

    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.spark_partition_id().cast("long").alias("part"),
        "text",
    )
    return rows.mapInArrow(encode, TOKENS_SCHEMA)


class Mixture:
    """How many tokens each queue has been served by the end of each window.

    ``sizes`` and ``weights`` have one entry per queue. Served fluidly, a queue has given ``min(size, weight * t)``
    tokens by time ``t``; window ``w`` ends when all queues together have given ``w * window_tokens``.
    """

    def __init__(self, sizes: np.ndarray, weights: np.ndarray, window_tokens: int):
        self.sizes, self.weights, self.window_tokens = sizes, weights, window_tokens
        self.total = int(sizes.sum())
        self.windows = -(-self.total // window_tokens)
        self.times = np.unique(np.concatenate([[0.0], sizes / weights]))
        self.given = np.minimum(sizes, weights * self.times[:, None]).sum(axis=1)

    def served(self, windows: np.ndarray) -> np.ndarray:
        """Tokens that each queue (columns) has given before each window (rows)."""
        time = np.interp(windows * float(self.window_tokens), self.given, self.times)
        whole = np.minimum(self.sizes, np.floor(time[:, None] * self.weights + 1e-6).astype(np.int64))
        whole[windows >= self.windows] = self.sizes
        return whole

    def span(self, queue: int, begin: int, end: int) -> np.ndarray:
        """The windows that may hold the tokens ``[begin, end)`` of a queue, with the boundary after the last."""
        times = np.array([begin, end]) / self.weights[queue]
        first, last = np.interp(times, self.times, self.given) / self.window_tokens
        return np.arange(max(0, int(first) - 1), min(self.windows, int(last) + 2) + 1)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    window_sequences: int = 64,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Every document's tokens as pieces of sequences of ``sequence_length`` tokens.

    Each piece has ``doc_id``, ``source``, ``start`` (the document's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, and its place: ``sequence_id``, ``offset``, ``window_id``. Each
    window of ``window_sequences`` sequences has the target proportions of sources: ``weights`` (1 for a source it
    doesn't name), or by default the proportions of the whole corpus, so that no source runs dry early. Only the last
    sequence can be short. Null texts count as empty and keep their end id; documents without a source share a queue;
    repeated rows are packed as often as they occur; an empty table gives no pieces. The schedule has one entry per
    source and is made by the driver, so a source should be a component of the mixture, not a single site.
    """
    tokens = materialise(tokenize(docs, tokenizer_file), "tokens")
    parts = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialise(
        parts.withColumn("earlier", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0))), "token-parts"
    )
    queues = parts.groupBy("source").agg(F.sum("part_tokens").alias("n")).orderBy("source").collect()
    if not queues:
        return docs.sparkSession.createDataFrame([], PIECES_SCHEMA)
    names = {row["source"]: k for k, row in enumerate(queues)}
    sizes = np.array([row["n"] for row in queues], dtype=np.int64)
    shares = sizes / sizes.sum() if weights is None else np.array([weights.get(row["source"], 1.0) for row in queues], dtype=float)
    mixture = Mixture(sizes, shares, sequence_length * window_sequences)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            pieces = {name: [] for name in ("doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window_id")}
            edges: dict[int, tuple] = {}
            for source in set(rows["source"]):
                own = [(p, p + n) for s, p, n in zip(rows["source"], rows["position"], rows["n_tokens"]) if s == source]
                runs = _runs(own, mixture.window_tokens)
                edges[source] = [(end, _layout(mixture, names[source], begin, end)) for begin, end in runs]
            for doc_id, source, position, n, ids in zip(*(rows[c] for c in ("doc_id", "source", "position", "n_tokens", "ids"))):
                windows, bounds, places = next(layout for end, layout in edges[source] if position < end)
                w, at = int(np.searchsorted(bounds, position, side="right")) - 1, position
                while at < position + n:
                    place = int(places[w]) + at - int(bounds[w])
                    length = min(position + n, int(bounds[w + 1]), at + sequence_length - place % sequence_length) - at
                    if length > 0:
                        start = at - position
                        for name, value in zip(
                            pieces,
                            (doc_id, source, start, length, ids[4 * start : 4 * (start + length)], n, place // sequence_length, place % sequence_length, int(windows[w])),
                        ):
                            pieces[name].append(value)
                        at += length
                    if at >= bounds[w + 1]:
                        w += 1
            yield pa.RecordBatch.from_pydict(
                pieces,
                schema=pa.schema(
                    [(name, {"source": pa.string(), "ids": pa.binary()}.get(name, pa.int64())) for name in pieces]
                ),
            )

    placed = tokens.join(parts.select("source", "part", "earlier"), ["source", "part"]).select(
        "doc_id", "source", (F.col("earlier") + F.col("before")).alias("position"), "n_tokens", "ids"
    )
    return placed.mapInArrow(cut, PIECES_SCHEMA)


def _runs(spans: list[tuple[int, int]], gap: int) -> list[tuple[int, int]]:
    """Spans merged where they lie within ``gap`` of each other."""
    runs: list[list[int]] = []
    for begin, end in sorted(spans):
        if runs and begin <= runs[-1][1] + gap:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([begin, end])
    return [tuple(run) for run in runs]


def _layout(mixture: Mixture, queue: int, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the windows around a queue's tokens ``[begin, end)``: the window, its first token of the queue, and that token's place in the packed stream."""
    windows = mixture.span(queue, begin, end)
    served = mixture.served(windows)
    places = served[:-1].sum(axis=1) + np.diff(served[:, :queue], axis=0).sum(axis=1)
    return windows[:-1], served[:, queue], places


def packed_sequences_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece with a checksum of its token ids."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(read_table(spark, folder, "documents"), os.path.join(directory, "byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source", "window_id"
    )
