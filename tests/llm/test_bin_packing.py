"""Tight packing: round trips, exact fill where it is possible, and the fullest combination against all subsets."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolstat.llm import bin_packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder with the vocabulary")


def test_fullest_combination_matches_all_subsets():
    rng = random.Random(5)
    for _ in range(200):
        pieces = sorted((rng.randint(1, 30) for _ in range(rng.randint(0, 9))), reverse=True)
        capacity = rng.randint(1, 60)
        best = max(sum(c) for n in range(len(pieces) + 1) for c in itertools.combinations(pieces, n) if sum(c) <= capacity)
        found = bin_packing.fullest_combination([(k, len(list(g))) for k, g in itertools.groupby(pieces)], capacity)
        assert sum(length * n for length, n in found.items()) == best
        assert all(n <= pieces.count(length) for length, n in found.items())


def test_plan_uses_every_piece_once_and_places_do_not_overlap():
    rng = random.Random(6)
    counts = {length: rng.randint(1, 40) for length in rng.sample(range(1, 101), 30)} | {100: 7}
    plan = bin_packing.packing_plan(counts, 100)
    places = bin_packing.Places(plan)
    taken = np.zeros((sum(times for times, _ in plan), 100), dtype=int)
    for length, n in counts.items():
        sequence, offset = places.find(np.full(n, length), np.arange(n))
        for s, o in zip(sequence, offset):
            taken[s, o : o + length] += 1
    assert taken.max() == 1 and taken.sum() == sum(length * n for length, n in counts.items())
    assert all((np.diff(row) <= 0).all() for row in taken)  # no gap before the padding
    assert len(taken) <= 1.03 * fewest_possible(counts, 100)


def fewest_possible(counts, capacity):
    """Martello and Toth's lower bound: pieces above half a sequence need one each, smaller ones fill what those leave."""
    bounds = []
    for least in range(capacity // 2 + 1):
        alone = sum(n for length, n in counts.items() if length > capacity - least)
        large = {length: n for length, n in counts.items() if capacity - least >= length > capacity / 2}
        small = sum(length * n for length, n in counts.items() if capacity / 2 >= length >= least)
        room = sum((capacity - length) * n for length, n in large.items())
        bounds.append(alone + sum(large.values()) + max(0, -(-(small - room) // capacity)))
    return max(bounds)


def test_no_pieces_need_no_plan():
    assert bin_packing.packing_plan({}, 10) == []


@needs_tokenizer
def test_packed_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    words = ["River", "stone,", "naïve", "it's", "42nd", "日本", "<|endoftext|>", "ét x", "a--b", "Σίσυφος", ""]
    rng = random.Random(7)
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 40, 700]))) for _ in range(120)] + ["\n\n a \t b\r\n", "  ", None]
    rows = [(i, text, "other") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, "no id", "x")], "doc_id long, text string, length string").repartition(4)
    pieces = [r.asDict() for r in bin_packing.pack_tightly(docs, TOKENIZER, 256).collect()]

    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["piece"])
        if i == 0:
            assert len(own) == 2 * -(-len(ids) // 256)
            own = own[::2]
        assert b"".join(bytes(p["ids"]) for p in own) == np.array(ids, dtype="<u4").tobytes()
        assert [p["start"] for p in own] == list(range(0, len(ids), 256))
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    assert all(p["ids_crc32"] == zlib.crc32(bytes(p["ids"])) and len(p["ids"]) == 4 * p["length"] for p in pieces)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [0, *itertools.accumulate(n for _, n in placed[:-1])]
        assert sum(n for _, n in placed) <= 256
    assert len(sequences) <= -(-sum(p["length"] for p in pieces) // 256) + 1
    assert bin_packing.pack_tightly(docs.where(F.lit(False)), TOKENIZER).count() == 0
