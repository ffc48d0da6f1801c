"""Decontamination of edited copies and common phrases, and alignment against a plain table. All texts are made up."""

import numpy as np
import pytest

from patrolstat.llm import decontamination
from patrolstat.llm.corpus import word_hashes

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string, item_id long, score string"


def words(rng, n, most=400):
    """Words of which a few are very frequent."""
    return [f"w{int(k)}" for k in np.minimum(rng.zipf(1.3, n), most)]


def edited(rng, item, share):
    """The item with a share of its words replaced, lost or followed by another one."""
    text = []
    for k, word in enumerate(item):
        kind = rng.choice(["replaced", "replaced", "lost", "added"]) if rng.random() < share else ""
        text += [] if kind == "lost" else [f"x{k}"] if kind == "replaced" else [word, f"y{k}"] if kind == "added" else [word]
    return text


@pytest.mark.parametrize("length", [8, 15, 40])
def test_most_copies_with_up_to_a_third_of_the_words_changed_are_found(spark, length):
    rng = np.random.default_rng(length)
    items = [[*words(rng, length - 4), *(f"r{i}-{k}" for k in range(4))] for i in range(60)]
    for item in items:
        rng.shuffle(item)
    docs, expected = [], set()
    for i, item in enumerate(items):
        for share in (0.1, 0.2, 0.33):
            copy = edited(rng, item, share)
            docs.append((len(docs), " ".join(words(rng, 60) + copy + words(rng, 60)), 0, "x"))
            if decontamination.align(word_hashes([" ".join(item)])[0], word_hashes([docs[-1][1]])[0])[0] >= decontamination.LEAST_SCORE:
                expected.add((docs[-1][0], i))
    found = decontamination.contaminated_documents(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], ITEMS)
    )
    found = {(row.doc_id, row.item_id) for row in found.collect()}
    assert len(expected) > 120 and len(found & expected) >= 0.9 * len(expected)


def test_every_third_word_replaced_is_found(spark):
    item = [f"word{k}" for k in range(30)]
    copy = [f"other{k}" if k % 3 == 2 else word for k, word in enumerate(item)]
    short = "nine words make an item that is quite short".split()
    other = [f"z{k}" if k in (2, 6) else word for k, word in enumerate(short)]
    docs = spark.createDataFrame([(0, " ".join(["before", *copy, "after"])), (1, " ".join(other))], "doc_id long, text string")
    found = decontamination.contaminated_documents(docs, spark.createDataFrame([(0, " ".join(item)), (1, " ".join(short))], ITEMS)).collect()
    assert {(row.doc_id, row.item_id): round(row.score, 2) for row in found} == {(0, 0): 0.52, (1, 1): 0.67}
    assert {(row.first_word, row.last_word) for row in found if row.doc_id == 0} == {(1, 30)}


def test_common_phrases_make_no_candidates():
    items = [f"which of the following is true of the {' '.join(f'thing{i}-{k}' for k in range(8))}" for i in range(300)]
    split = {i: word_hashes([text])[0] for i, text in enumerate(items)}
    common = {seed for seed in np.concatenate([g for g, _ in decontamination.word_grams(*word_hashes([items[0]]))]).tolist()} & {
        seed for seed in np.concatenate([g for g, _ in decontamination.word_grams(*word_hashes([items[1]]))]).tolist()
    }
    rows = []
    for i, text in enumerate(items):
        grams = np.concatenate([g for g, _ in list(decontamination.word_grams(*word_hashes([text])))[1:]])
        rows += [(i, seed) for seed in np.unique(grams).tolist() if seed not in common]
    import pandas as pd

    seeds = pd.DataFrame({"text_id": [i for i, _ in rows], "seed": np.array([seed for _, seed in rows], dtype=np.uint64).view(np.int64)})
    index = decontamination.ItemIndex(seeds, split)
    texts = [f"question {k} which of the following is true of the weather" for k in range(1000)] + [items[7]]
    found = list(index.passages(*word_hashes(texts)))
    assert [(text, item) for text, item, *_ in found] == [(1000, 7)]


def test_seeds_shared_by_many_items_are_left_out(spark):
    texts = spark.createDataFrame([(i, f"which of the following is a {i}-a {i}-b {i}-c {i}-d {i}-e") for i in range(40)], "text_id long, text string")
    holders = decontamination.item_seeds(texts).groupBy("seed").count()
    assert holders.where("count > 1").count() == 0 and holders.count() > 200


def test_items_in_several_passes_and_odd_rows(spark, monkeypatch):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"v{i}-{k}" for k in range(12)) for i in range(20)] + ["single", "two words"]
    docs = [(i, " ".join(words(rng, 30) + [text] + words(rng, 5)), 0, "x") for i, text in enumerate(texts)]
    docs += [*docs[:2], (99, None, 0, "x"), (None, texts[0], 0, "x"), (98, "", 0, "x")]
    items = [*enumerate(texts), (50, texts[3]), (0, texts[0]), (60, None), (None, "v"), (61, " ")]
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", 50)
    found = decontamination.contaminated_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == sorted([(i, i) for i in range(22)] + [(3, 50)])
    assert all(row.score == 1 and row.first_word == 30 for row in found if row.doc_id < 20)


def plain_alignment(item, text):
    """The best local score from a full table of all prefixes."""
    table = np.zeros((len(item) + 1, len(text) + 1))
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if a == b else -0.5), table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
    return table.max() / len(item)


def test_alignment_matches_a_plain_table():
    rng = np.random.default_rng(3)
    for _ in range(300):
        item, text = (rng.integers(0, 6, rng.integers(1, n)).astype(np.uint64) for n in (12, 40))
        assert abs(decontamination.align(item, text)[0] - plain_alignment(item, text)) < 1e-9
