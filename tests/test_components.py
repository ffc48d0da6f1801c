"""Connected components against a plain search through the links."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from patrolstat.operators import components


def plain_roots(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    roots = {}
    for node in sorted(near):
        found = [] if node in roots else [node]
        while found:
            other = found.pop()
            if other not in roots:
                roots[other] = node
                found += near[other]
    return roots


def random_links(seed):
    """A long chain, a hub, loops and repeated links, and many small groups, shuffled."""
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(300)] + [(5, 5), (7, 8), (8, 7), (9999, 9999)]
    links += [(2000 + rng.randrange(600), 2000 + rng.randrange(600)) for _ in range(350)]
    names = list(range(20_000))
    rng.shuffle(names)
    links = [(names[a] - 10_000, names[b] - 10_000) for a, b in links]
    rng.shuffle(links)
    return links


@pytest.mark.parametrize("kind", ["long", "string"])
def test_components_match_a_plain_search(spark, kind):
    links = random_links(1)
    if kind == "string":
        links = [(f"n{a}", f"n{b}") for a, b in links]
    edges = spark.createDataFrame(links, f"a {kind}, b {kind}").repartition(7)
    rows = components.connected_components(edges).collect()
    assert len(rows) == len({row["node"] for row in rows})
    assert {row["node"]: row["root"] for row in rows} == plain_roots(links)


def test_no_links_give_no_nodes(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert components.connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0


@pytest.mark.parametrize("chunk", [1, 50, 10_000])
def test_contracted_links_keep_groups_together(monkeypatch, chunk):
    monkeypatch.setattr(components, "CHUNK_LINKS", chunk)
    links = [(max(pair), min(pair)) for pair in random_links(2) if pair[0] != pair[1]]
    batches = [pd.DataFrame(links[i : i + 40], columns=["a", "b"]) for i in range(0, len(links), 40)]
    kept = pd.concat(components._contracted(iter(batches)))
    assert len(kept) <= len(links) and (kept["a"] > kept["b"]).all()
    assert plain_roots(kept.itertuples(index=False, name=None)) == plain_roots(links)
