"""Connected components of a distributed edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.sources.workspace import materialise

#: Links that a task contracts at once; bounds its memory. Any number gives the same components.
CHUNK_LINKS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of the links ``a``, ``b``: the smallest node reachable from it.

    Alternates two steps until every node has one link, to a node without smaller neighbours. First each task links the
    nodes of its own share of the links to the smallest they reach within it, which settles small groups at once. Then
    every node links its larger neighbours, and after that its smaller ones, to the smallest it knows. Links only shrink
    in number, hubs are aggregated before they are shuffled, and each step is written to the shared scratch folder, so
    a lost executor costs one step at most.
    """
    links = materialise(_relinked(edges), "links")
    while True:
        links = materialise(links.mapInPandas(_contracted, links.schema), "contracted-links")
        if _settled(links):
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _relinked(larger)
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialise(_relinked(smaller.unionByName(least.withColumnRenamed("least", "b"))), "links")
    # Tasks may have found the same link.
    links = links.distinct()
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _relinked(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller ``b``."""
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each node has links to one smaller node only, and none has both smaller and larger neighbours."""
    ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.lit(None).cast(links.schema["b"].dataType).alias("b")))
    nodes = ends.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"), F.max(F.col("b").isNull()).alias("below"))
    return nodes.where("least <> most or (least is not null and below)").isEmpty()


def _contracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of a task, ``CHUNK_LINKS`` or somewhat more at a time, as links to the smallest node of each group they form."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= CHUNK_LINKS:
            yield _stars(pd.concat(held))
            held, rows = [], 0
    if rows:
        yield _stars(pd.concat(held))


def _stars(links: pd.DataFrame) -> pd.DataFrame:
    """One link from each node to the smallest node of its group."""
    nodes, ends = np.unique(np.concatenate([links["a"], links["b"]]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        if (root[a] == root[b]).all():
            break
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root != root[root]).any():
            root = root[root]
    other = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[other], "b": nodes[root[other]]})
