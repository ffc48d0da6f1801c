"""Near-duplicate documents by 64-bit SimHash fingerprints at most two bits apart.

The fingerprint is cut into two segments, so that of two linked fingerprints at
least one segment differs by one bit or none. Every segment value is indexed
under its variants with one bit left out; an equality match on the variants
finds the values one bit apart, and the fingerprints behind equal or matching
values are verified by their whole bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.operators.components import connected_components
from patrolstat.sources import read_table
from patrolstat.sources.workspace import materialise

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
SEGMENT_BITS = 32
#: Pairs of fingerprints behind a match of segment values beyond which they are linked through shared neighbours instead.
PAIRWISE_LIMIT = 10_000


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    last = ends[shingle_words - 1 :] or ends[-1:]
    begins = [0, *ends][: len(last)]
    hashes = np.array([xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in zip(begins, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` of a column."""

    @F.pandas_udf("long")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(text, shingle_words) for text in batch], dtype="int64")

    return compute(text)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of ``print``: all that connect values at most ``MAX_BITS`` apart.

    Where many fingerprints share a segment, they aren't paired with each other. Two fingerprints are at most two bits
    apart exactly if some value is within one bit of both, so each is linked to the smallest one that shares such a
    value: fewer links, the same connected groups.
    """
    segments = prints.select(
        "print",
        F.posexplode(F.array(F.col("print").bitwiseAND((1 << SEGMENT_BITS) - 1), F.shiftrightunsigned("print", SEGMENT_BITS))).alias("segment", "value"),
    )
    values = segments.groupBy("segment", "value").agg(F.count("*").alias("n"))
    # A variant is one number: the value without the bit, the bit's place and the segment; it has two values at most.
    variants = values.select("segment", "value", F.explode(F.sequence(F.lit(0), F.lit(SEGMENT_BITS - 1))).alias("bit")).select(
        F.expr("value & ~shiftleft(1L, bit) | shiftleft(cast(bit * 2 + segment as bigint), 32)").alias("variant"),
        F.expr("cast(1 + (shiftright(value, bit) & 1) as tinyint)").alias("side"),
    )
    met = variants.groupBy("variant").agg(F.bit_or("side").alias("sides")).where("sides = 3")
    met = met.select(
        F.expr("cast(shiftright(variant, 32) & 1 as int)").alias("segment"),
        F.expr("cast(shiftright(variant, 33) as int)").alias("bit"),
        F.expr("variant & 4294967295L").alias("value"),
    ).select("segment", "value", (F.col("value") + F.expr("shiftleft(1L, bit)")).alias("other"))
    same = values.where("n > 1").select("segment", "value", F.col("value").alias("other"))
    sizes = lambda name, n: values.select("segment", F.col("value").alias(name), F.col("n").alias(n))
    pairs = met.unionByName(same).join(sizes("value", "n"), ["segment", "value"]).join(sizes("other", "m"), ["segment", "other"])
    pairs = materialise(pairs.withColumn("crowded", F.col("n") * F.col("m") > PAIRWISE_LIMIT), "segment-pairs")

    few = pairs.where("not crowded").select("segment", "value", "other")
    side = lambda value, name: segments.select("segment", F.col("value").alias(value), F.col("print").alias(name))
    verified = few.join(side("value", "a"), ["segment", "value"]).join(side("other", "b"), ["segment", "other"])
    verified = verified.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")

    crowded = pairs.where("crowded")
    crowded = crowded.select("segment", "value").unionByName(crowded.select("segment", F.col("other").alias("value"))).distinct()
    members = segments.join(crowded, ["segment", "value"], "left_semi").select("print").distinct()
    around = members.select(
        "print", F.explode(F.expr("concat(array(print), transform(sequence(0, 63), b -> print ^ shiftleft(1L, b)))")).alias("near")
    )
    hubs = around.groupBy("near").agg(F.min("print").alias("a"), F.count("*").alias("n")).where("n > 1").select("near", "a")
    shared = around.join(hubs, "near").where(F.col("print") != F.col("a")).select("a", F.col("print").alias("b"))
    return verified.unionByName(shared).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``print`` (signed 64-bit), ``root`` and ``component_id`` of every row.

    ``root`` is a print that names the row's group, and the hash tells apart rows that share an id.

    ``component_id`` is the smallest id of all documents that chains of links of at most ``MAX_BITS`` bits reach.
    Null, empty and blank texts have print 0 and are linked like any other. Repeated rows give repeated results. A row
    without id takes part; its group is named by the other ids in it, or null if there is none.
    """
    own = materialise(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints")
    prints = materialise(own.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(prints.select("print")))
    linked = linked.select(F.col("node").alias("print"), "root")
    rooted = prints.join(linked, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "root", "component_id")
    return own.join(named, "print").select("doc_id", "text_hash", "print", "root", "component_id")


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
