"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its decisions
take effect: toxic documents, near-duplicates but one, and documents holding
benchmark items go, live secrets are blanked out, and the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm import credentials, decontamination, near_duplicates, packing, toxicity
from patrolstat.sources import read_table
from patrolstat.sources.workspace import materialise

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below ``TOXIC_SCORE``; without labels none is toxic, and null texts stay."""
    model = toxicity.fit_held_out(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, or text hash if texts share it.

    A row without id stands back behind those with one. An empty table stays empty.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = near_duplicates.near_duplicate_groups(docs).groupBy("root").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_hash")
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"])
    once = docs.join(kept, same, "left_semi").withColumn("__text_hash", F.xxhash64("text"))
    return once.dropDuplicates(["doc_id", "__text_hash"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Equal texts share their fate, whatever their ids; null texts hold nothing."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontamination.contaminated_documents(texts, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    found = found.withColumnRenamed("doc_id", "found_hash")
    return docs.join(found, F.xxhash64(docs["text"]) == found["found_hash"], "left_anti")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets that look live blanked out; null texts stay null."""
    return credentials.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences; a null text keeps its end token."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass; each stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
