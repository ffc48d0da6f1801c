"""Ranked search against scores of every document for every query."""

import math
import random
import re
from collections import Counter

from patrolstat.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_scores(docs, items, k):
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(UPPER)))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    ranked = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            score = 0
            for term in TERM.findall((text or "").translate(UPPER)):
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    length = 100 - 25 + 25 * c.total() * n_docs // n_terms
                    score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * length))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        ranked += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranked)


def made_up_texts(n, seed):
    """Texts of invented words, a few of them frequent, with repeats and ties."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Été", "été", "日本", "İx", "a_b", "x\x7fy", "ｗｉｄｅ"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([0, 1, 5, 30, 200]))) for _ in range(n)]
    return texts + texts[: n // 5]


def test_ranking_matches_scores_of_all_documents(spark):
    docs = [*enumerate(made_up_texts(400, 1)), (900, None), (901, " .,"), (3, "w1 w2 w299"), (None, "w299 w298 w297")]
    items = [*enumerate(made_up_texts(30, 2)), (70, None), (71, "unheard of")]
    table = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, score int").repartition(5)
    queries = spark.createDataFrame([(i, text, 1) for i, text in items + items[:3] + [(None, "w1")]], "item_id long, text string, rank int")
    for k in (1, 20):
        got = sorted(map(tuple, ranked_search.best_documents(table, queries, k).collect()))
        assert got == all_scores(docs, items, k)


def test_queries_in_several_passes_find_the_same(spark, monkeypatch):
    docs, items = list(enumerate(made_up_texts(60, 3))), list(enumerate(made_up_texts(12, 4)))
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", 40)
    found = ranked_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == all_scores(docs, items, 20)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "w1")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert ranked_search.best_documents(docs.where("false"), items).count() == 0
    assert ranked_search.best_documents(docs, items.where("false")).count() == 0
