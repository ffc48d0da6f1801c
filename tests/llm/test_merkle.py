"""The next document by id, with dense, sparse and uneven ids, against a sorted list."""

import random

from patrolstat.llm import merkle


def test_next_rows_follow_sorted_ids(spark, monkeypatch):
    monkeypatch.setattr(merkle, "RANGE_DOCUMENTS", 16)
    rng = random.Random(7)
    hashed = [rng.randrange(-(2**63), 2**63) for _ in range(700)]
    for ids in (list(range(500)), hashed, [*range(300), 2**62, -5], [3], [4, 9]):
        docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(5)
        found = {row.doc_id: row.following for row in merkle.with_next(docs, {"following": "text"}).collect()}
        ordered = sorted(ids)
        assert found == {a: f"text {b}" for a, b in zip(ordered, ordered[1:] + ordered[:1])}
        if len(ids) > 100:
            sizes = [row["count"] for row in docs.groupBy(merkle.id_range(docs)).count().collect()]
            assert len(sizes) > len(ids) / 40 and max(sizes) < 64
    assert merkle.with_next(docs.where("false"), {"following": "text"}).count() == 0
