"""Packing of tokenised documents into as few training sequences as possible.

Minimum bin slack fills one sequence at a time. The longest piece left opens it.
A subset-sum search over the lengths still available, with the reachable sums as
the bits of one number, finds the combination that fills the rest best, which is
then taken out. Only how many pieces there are of each length matters for that.
A combination is therefore taken as often as its lengths allow before the next
search, and the whole plan is made from one count per length, whatever the size
of the corpus. Each piece then finds its place from its number among the pieces
of its length.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.corpus import text_chunks
from patrolstat.llm.packing import byte_characters
from patrolstat.sources import read_table
from patrolstat.sources.workspace import materialise

END_ID = 0
SEQUENCE_LENGTH = 2048
#: Characters of texts whose distinct words are encoded together.
ENCODED_CHARS = 4_000_000
#: Bits for the number of a piece among those of its length, in a search key of both.
NUMBER_BITS = 40

PIECES = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens", "part", "nth")] + [("ids", pa.binary())]
)
PIECES_SCHEMA = "doc_id long, piece long, start long, length long, ids_crc32 long, doc_tokens long, part long, nth long, ids binary"


class WordEncoder:
    """Token ids for a word-level BPE ``tokenizer.json`` that lower-cases and marks word ends.

    Such a tokenizer never joins characters across blanks, so each distinct word of a chunk is encoded once. An ``A``
    stands for the end of a word and a ``B`` for a blank, since lower-cased text has none left. Marked so, words merge by
    rank as in byte-level BPE.
    """

    def __init__(self, tokenizer_file: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [token["content"] for token in spec["added_tokens"]]
        suffix, to_byte = spec["model"]["end_of_word_suffix"], byte_characters()
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.special:
                ends = token.endswith(suffix)
                ranks[bytes(map(to_byte.__getitem__, token.removesuffix(suffix))) + b"A" * ends] = i
        self.blank = ranks[b"B"]
        self.encoder = tiktoken.Encoding("words", pat_str=r"[^AB\s]+A|B", mergeable_ranks=ranks, special_tokens={})
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def word_ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, none of which holds a blank, in one array, with each one's begin and number."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py() or ""
        # The tokenizer lowers letters one by one; Python would give a sigma at the end of a word a form of its own.
        marked = self.word.sub(r"\g<0>A", unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        ids = np.array(self.encoder.encode_ordinary(marked.replace(" ", "B") + "B"), dtype="<u4")
        end = np.flatnonzero(ids == self.blank)
        begin = np.concatenate([[0], end[:-1] + 1])
        length = end - begin
        # Strings of special tokens, and characters that Unicode may know by now but not yet for the tokenizer.
        odd = self.special + [c for c in set(text) if unicodedata.category(c) == "Cn"]
        if any(part in text for part in odd):
            for i, word in enumerate(words.to_pylist()):
                if any(part in word for part in odd):
                    own = self.tokenizer.encode(word, add_special_tokens=False).ids
                    begin[i], length[i] = len(ids), len(own)
                    ids = np.append(ids, np.array(own, dtype="<u4"))
        return ids, begin, length

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, type=pa.string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids, begin, length = self.word_ids(words.dictionary)
        word = words.indices.to_numpy()
        bounds = np.concatenate([[0], np.cumsum(length[word])])
        ids = ids[np.repeat(begin[word] - bounds[:-1], length[word]) + np.arange(bounds[-1])]
        return np.split(ids, bounds[split.offsets.to_numpy()[1:-1]])


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, sequence_length: int) -> DataFrame:
    """Every document's token ids and the end id in pieces of at most ``sequence_length``; ``nth`` numbers those of equal length in a task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = WordEncoder(tokenizer_file), np.zeros(sequence_length + 1, dtype=np.int64)
        end_id = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            doc_ids, parts = batch.column("doc_id").to_pylist(), batch.column("part").to_pylist()
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for begin, end in text_chunks(texts, ENCODED_CHARS):
                rows = {name: [] for name in PIECES.names}
                for doc_id, part, own in zip(doc_ids[begin:end], parts[begin:end], encoder.encode(texts[begin:end])):
                    ids = own.tobytes() + end_id
                    for piece, at in enumerate(range(0, len(ids), 4 * sequence_length)):
                        own = ids[at : at + 4 * sequence_length]
                        length = len(own) // 4
                        values = (doc_id, piece, at // 4, length, zlib.crc32(own), len(ids) // 4, part, int(seen[length]), own)
                        for name, value in zip(rows, values):
                            rows[name].append(value)
                        seen[length] += 1
                yield pa.RecordBatch.from_pydict(rows, schema=PIECES)

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().cast("long").alias("part"))
    return rows.mapInArrow(encode, PIECES_SCHEMA)


def fullest_combination(available: list[tuple[int, int]], capacity: int) -> dict[int, int]:
    """Copies of each length that together come closest to ``capacity``; ``available`` has lengths, longest first, with their numbers."""
    reached = [1]  # bit s: lengths looked at so far can add up to s
    for length, n in available:
        sums, left, step = reached[-1], min(n, capacity // length), 1
        while left:
            copies = min(step, left)
            sums |= sums << copies * length
            left, step = left - copies, 2 * step
        reached.append(sums & (1 << capacity + 1) - 1)
        if reached[-1] >> capacity:
            break
    total = reached[-1].bit_length() - 1
    combination = {}
    for k in range(len(reached) - 1, 0, -1):
        length = available[k - 1][0]
        while not reached[k - 1] >> total & 1:
            total -= length
            combination[length] = combination.get(length, 0) + 1
    return combination


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths that use up ``counts`` pieces of each length, each with the number of sequences filled so."""
    left = dict(sorted(counts.items(), reverse=True))
    plan = []
    while left:
        longest = next(iter(left))
        others = [(length, n - (length == longest)) for length, n in left.items() if length <= capacity - longest]
        combination = fullest_combination(others, capacity - longest)
        combination[longest] = combination.get(longest, 0) + 1
        times = min(left[length] // copies for length, copies in combination.items())
        plan.append((times, combination))
        for length, copies in combination.items():
            left[length] -= times * copies
            if not left[length]:
                del left[length]
    return plan


class Places:
    """Where the pieces of each length go: runs of them fill the same slots of consecutive sequences."""

    def __init__(self, plan: list[tuple[int, dict[int, int]]]):
        runs, used, first = [], {}, 0
        for times, combination in plan:
            offset = 0
            for length, copies in combination.items():
                runs.append((length << NUMBER_BITS | used.get(length, 0), copies, first, offset))
                used[length] = used.get(length, 0) + times * copies
                offset += length * copies
            first += times
        self.key, self.copies, self.first, self.offset = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        key = length << NUMBER_BITS | number
        run = np.searchsorted(self.key, key, side="right") - 1
        bins, slot = np.divmod(key - self.key[run], self.copies[run])
        return self.first[run] + bins, self.offset[run] + slot * length


def pack_tightly(docs: DataFrame, tokenizer_file: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every document's tokens in pieces, placed into as few sequences of ``sequence_length`` tokens as the method finds.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit) and their ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``. Only
    documents longer than a sequence are cut, into whole sequences and a rest. The tokenizer must not join
    characters across blanks. Null texts count as empty and keep their end id. Repeated rows are packed as often as
    they occur, rows without id too. An empty table gives no pieces. Other columns are ignored.
    """
    pieces = materialise(tokenized_pieces(docs, tokenizer_file, sequence_length), "pieces")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    parts = materialise(parts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    counts = parts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row for each length at most
    places = Places(packing_plan({row["length"]: row["n"] for row in counts}, sequence_length))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = pieces.join(parts.drop("n"), ["length", "part"]).withColumn("place", place("length", F.col("earlier") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")


def tightly_packed_sequences_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece with a checksum of its token ids."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_tightly(read_table(spark, folder, "documents"), os.path.join(directory, "word_bpe_49k.json"))
    return pieces.withColumn("piece", F.col("piece").cast("int")).drop("ids", "doc_tokens")
