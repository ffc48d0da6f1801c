"""Lookup joins: every strategy gives the rows of a brute-force pairing, on
facts where one key holds a third of all rows, with NULL keys, keys missing
from the lookup and a key listed twice in the lookup."""

import contextlib
import io

import pytest

from patrolstat.operators.joins import JOIN_STRATEGIES, enrich, fits_rows, members, observed, union_tagged
from tests.conftest import as_multiset

FACTS = [(i, 1 if i % 3 == 0 else (None if i % 17 == 0 else i % 11)) for i in range(600)]
LOOKUP = [(1, "hot"), (2, "first of two"), (2, "second of two"), (5, "five"), (None, "no key"), (99, "unused")]


def _brute(how):
    rows = []
    for fid, key in FACTS:
        hits = [(k, label) for k, label in LOOKUP if key is not None and k == key]
        if hits:
            rows += [(fid, key, k, label) for k, label in hits]
        elif how == "left":
            rows.append((fid, key, None, None))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    facts = spark.createDataFrame(FACTS, "fid int, area int")
    lookup = spark.createDataFrame(LOOKUP, "prec int, label string")
    return facts, lookup


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_strategies_give_the_same_rows(spark, tables, strategy, how):
    facts, lookup = tables
    out = enrich(facts, lookup, {"area": "prec"}, how=how, strategy=strategy, partitions=4, salts=3)
    got = out.select("fid", "area", "prec", "label").collect()
    assert as_multiset(got) == as_multiset(_brute(how))


def test_oversized_lookup_falls_back_to_a_shuffled_join(spark, tables):
    facts, lookup = tables
    assert not fits_rows(lookup, 3)
    out = enrich(facts, lookup, {"area": "prec"}, strategy="broadcast", max_rows=3)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    plan = buf.getvalue()
    assert "BroadcastHashJoin" not in plan
    assert as_multiset(out.select("fid", "area", "prec", "label").collect()) == as_multiset(_brute("inner"))


def test_same_named_keys(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    lookup = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k int, w string")
    got = enrich(facts, lookup, "k", how="left").select("k", "v", "w").collect()
    assert as_multiset(got) == as_multiset([(1, "a", "x"), (1, "a", "y"), (2, "b", None), (None, "c", None)])


def test_semi_joins(spark):
    facts = spark.createDataFrame([(1,), (1,), (3,), (None,)], "k int")
    lookup = spark.createDataFrame([(1, "one"), (2, "two"), (None, "none")], "k int, name string")
    assert sorted(observed(lookup, facts, "k").collect()) == [(1, "one")]
    cohort = spark.createDataFrame([(1,), (1,)], "k int")
    assert sorted(members(facts, cohort, "k").collect()) == [(1,), (1,)]


def test_union_tagged_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "p"), (1, "p")], "key int, x string")
    b = spark.createDataFrame([(1, 2.5)], "key int, y double")
    got = union_tagged({"a": a, "b": b}).select("key", "tag", "x", "y").collect()
    assert as_multiset(got) == as_multiset([(1, "a", "p", None), (1, "a", "p", None), (1, "b", None, 2.5)])
