"""Periodic runs against a search of every period, and their report on small documents."""

import random
import time

import numpy as np

from patrolstat.llm import repetition


def every_run(words):
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        begin = 0
        for end in range(len(words) - period + 1):
            if end == len(words) - period or words[end] != words[end + period]:
                if end + period - begin >= max(24, 3 * period):
                    runs.setdefault((begin, end + period), period)
                begin = end + 1
    return sorted((begin, end, period) for (begin, end), period in runs.items())


def repetitive_words(rng):
    """Random words, repeated and copied passages, and copies with one word changed."""
    words = []
    while len(words) < rng.randint(10, 400):
        kind = rng.choice(["random", "repeated", "repeated", "copied", "changed"])
        passage = [rng.randrange(3) for _ in range(rng.randint(1, 40))]
        if kind == "repeated":
            words += (passage * 6)[: rng.randint(1, 5 * len(passage))]
        elif kind == "random" or not words:
            words += [rng.randrange(50) for _ in passage]
        else:
            begin = rng.randrange(len(words))
            copy = words[begin : begin + 100] * 2
            if kind == "changed":
                copy[rng.randrange(len(copy))] = 99
            words += copy
    return words


def test_runs_match_a_search_of_every_period():
    rng = random.Random(3)
    found = 0
    for _ in range(300):
        words = repetitive_words(rng)
        runs = every_run(words)
        assert [tuple(run) for run in repetition.periodic_runs(np.array(words)).tolist()] == runs
        found += len(runs)
    assert found > 100


def test_long_repetitive_texts_take_about_linear_time():
    long = [np.zeros(400_000, dtype=np.int64), np.tile([0] * 20 + [1], 20_000), np.concatenate([[0] * (30 + i) + [i] for i in range(1, 900)])]
    begin = time.process_time()
    assert [len(repetition.periodic_runs(words)) for words in long] == [1, 1, 899]
    assert time.process_time() - begin < 60


def test_documents_keep_one_period_of_each_run(spark):
    chorus = "round and round it goes"  # made-up refrain
    rows = [
        (1, f"first {' '.join([chorus] * 8)} last", 0),
        (1, f"first {' '.join([chorus] * 8)} last", 0),
        (2, "a short text\twith  no run\n", 0),
        (3, None, 0),
        (4, "", 0),
        (None, "la " * 30, 0),
        (5, "la " * 23, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period long")
    got = sorted(repetition.word_repetition(docs).collect(), key=str)
    texts = {row["doc_id"]: row["collapsed"] for row in got}
    assert len(got) == len(rows)
    assert texts == {1: f"first {chorus} last", 2: "a short text with no run", 3: "", 4: "", None: "la", 5: " ".join(["la"] * 23)}
    report = {row["doc_id"]: row for row in repetition.repetition_report(docs).collect()}
    assert tuple(report[1])[1:6] == (1, 1, 40, 5, 8000)
    assert tuple(report[None])[1:6] == (1, 0, 30, 1, 30000)
    assert tuple(report[3])[1:6] == (0, None, None, None, None) and report[3]["runs_sha256"] is not None
    assert repetition.repetition_report(docs.where("false")).count() == 0


def test_the_run_that_repeats_most_often_is_chosen_exactly(spark):
    # Made-up runs of equal count, 8 periods each: the earlier one counts, and the later one of more periods before both.
    tied = " ".join(["a b c d"] * 8 + ["stop"] + ["e f g"] * 8)
    longer = tied + " end" + " h i" * 13
    docs = spark.createDataFrame([(1, tied), (2, longer)], "doc_id long, text string")
    rows = {row["doc_id"]: (row["n_runs"], row["start"], row["period"]) for row in repetition.repetition_report(docs).collect()}
    assert rows == {1: (2, 0, 4), 2: (3, 58, 2)}
