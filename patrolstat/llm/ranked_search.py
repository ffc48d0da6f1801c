"""Ranked lexical search: the best documents for each of a set of queries, exactly.

Documents keep the counts of those of their terms that occur in some query. Each
task turns the counts of a batch of documents into lists by term and answers every
query term at a time, rarest first. Each document met gets an accumulator with its
partial score. Once the terms that remain could not lift a new document to the k-th
partial score, no more accumulators are made, and the rest of the terms only update
those that can still win. The best k of each task are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.llm.corpus import WORD_BYTES, text_chunks
from patrolstat.sources import read_table
from patrolstat.sources.workspace import materialise

BEST = 20
#: Distinct terms of all queries that are answered in one pass over the documents.
TERMS_PER_PASS = 1_000_000

QUERY_TERMS = pa.schema([("item_id", pa.int64()), ("term", pa.binary()), ("repeats", pa.int64())])
TERM_COUNTS = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of ASCII letters, digits and all other characters beyond ASCII, A to Z in lower case."""
    return (text or b"").lower().translate(WORD_BYTES).split()


def query_terms(items: DataFrame) -> DataFrame:
    """Each query's distinct terms with how often they occur in it. Texts under one id make one query, repeated rows count once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column("item_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                terms = terms_of(text)
                yield pa.RecordBatch.from_pydict({"item_id": [item_id] * len(terms), "term": terms, "repeats": [1] * len(terms)}, schema=QUERY_TERMS)

    texts = items.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    return texts.mapInArrow(count, "item_id long, term binary, repeats long").groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats"))


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document the number of all its terms, and which of ``vocabulary`` it holds how often."""
    number = {term: i for i, term in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            for begin, end in text_chunks(texts):
                split = [terms_of(text) for text in texts[begin:end]]
                sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
                known = np.fromiter((number.get(term, -1) for terms in split for term in terms), dtype=np.int64, count=sizes.sum())
                keys = np.repeat(np.arange(len(split)) * len(number), sizes) + known
                keys, counts = np.unique(keys[known >= 0], return_counts=True)
                owner, terms = np.divmod(keys, max(1, len(number)))
                bounds = pa.array(np.searchsorted(owner, np.arange(len(split) + 1)), type=pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(values, type=pa.int32())) for values in (terms, counts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[begin:end], pa.array(sizes), *lists], schema=TERM_COUNTS)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class TermLists:
    """The documents of one batch by term, with what an occurrence adds to a score before its weight."""

    def __init__(self, batch: pa.RecordBatch, n_vocabulary: int, n_docs: int, n_terms: int):
        self.doc_ids = batch.column("doc_id").to_numpy()
        terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy(zero_copy_only=False))
        terms = terms.flatten().to_numpy()
        length = 75 + 25 * batch.column("n_terms").to_numpy() * n_docs // n_terms
        order = np.argsort(terms, kind="stable")
        self.docs = owner[order]
        self.gain = (1_000_000_000 * counts // (1000 * counts + 12 * length[owner]))[order]
        self.bounds = np.searchsorted(terms[order], np.arange(n_vocabulary + 1))
        self.most = np.zeros(n_vocabulary, dtype=np.int64)
        held = np.flatnonzero(np.diff(self.bounds))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gain, self.bounds[held])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.bounds[term], self.bounds[term + 1])
        return self.docs[part], self.gain[part]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, reached: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that can be among the best ``k``, given that ``k`` others have ``reached`` a score."""
        held = self.most[terms] > 0
        terms, weights = terms[held], weights[held]
        # What all terms from one on can still add to a document.
        remaining = np.append(np.cumsum((weights * self.most[terms])[::-1])[::-1], 0)
        scores = np.zeros(len(self.doc_ids), dtype=np.int64)
        done = 0
        while done < len(terms) and remaining[done] >= reached:
            docs, gain = self.of(terms[done])
            scores[docs] += weights[done] * gain
            done += 1
            if k <= len(scores) and remaining[done] < scores.max():
                reached = max(reached, np.partition(scores, -k)[-k])
        alive = np.flatnonzero(scores)
        for i in range(done, len(terms)):
            alive = alive[scores[alive] + remaining[i] >= reached]
            docs, gain = self.of(terms[i])
            at = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
            met = docs[at] == alive
            scores[alive[met]] += weights[i] * gain[at[met]]
        alive = alive[scores[alive] >= reached]
        return self.doc_ids[alive], scores[alive]


def best_of_tasks(counts: DataFrame, queries: dict[int, tuple[np.ndarray, np.ndarray]], sizes: tuple[int, int, int], k: int) -> DataFrame:
    """The best ``k`` documents of every task for each query, given as its terms and their weights, rarest first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item_id: (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)) for item_id in queries}
        for batch in batches:
            lists = TermLists(batch, *sizes)
            for item_id, (terms, weights) in queries.items():
                ids, scores = best[item_id]
                new_ids, new_scores = lists.best(terms, weights, k, scores[-1] if len(scores) == k else 0)
                ids, scores = np.append(ids, new_ids), np.append(scores, new_scores)
                order = np.lexsort((ids, -scores))[:k]
                best[item_id] = ids[order], scores[order]
        for item_id, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(ids), type=pa.int64()), pa.array(ids), pa.array(scores)], schema=FOUND)

    return counts.where("doc_id is not null").mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A term weighs more the fewer documents hold it, and counts for more the more often it occurs in a document and the
    shorter that is; whole numbers make scores exact. Equal scores are ranked by ``doc_id``. Null and blank texts
    have no terms and are never found, nor are items without one. Rows without ``doc_id`` count in the statistics but
    can't be named in a result; items without id are left out. Repeated documents are ranked each. Empty tables give no
    rows, and other columns are ignored.
    """
    wanted = materialise(query_terms(items), "query-terms")
    passes = max(1, -(-wanted.count() // TERMS_PER_PASS))
    found = [search_pass(docs, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), k) for i in range(passes)]
    ranks = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(ranks))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_pass(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The best documents of every task for queries of about ``TERMS_PER_PASS`` terms together."""
    rows = [(row["item_id"], bytes(row["term"]), row["repeats"]) for row in wanted.collect()]
    vocabulary = sorted({term for _, term, _ in rows})
    counts = materialise(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counts.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row for each term at most

    number = {term: i for i, term in enumerate(vocabulary)}
    weighted: dict[int, list[tuple[int, int, int]]] = {}
    for item_id, term, repeats in rows:
        if n := holders.get(number[term]):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
            weighted.setdefault(item_id, []).append((n, number[term], repeats * weight))
    queries = {}
    for item_id, terms in weighted.items():
        _, own, weights = np.array(sorted(terms), dtype=np.int64).T
        queries[item_id] = own, weights
    return best_of_tasks(counts, queries, (len(vocabulary), n_docs, n_terms), k)


def item_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
