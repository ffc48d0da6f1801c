"""Document fingerprints that are Merkle trees over paragraphs and sections.

Paragraphs are lines. A section ends after a paragraph whose own hash says so,
hence an edit moves no boundary but its own. The root hashes the sections, so
equal roots mean equal texts; the branches that differ show where texts do, and
the short hashes of each paragraph's phrases tell how alike two texts are.

A fingerprint reads ``root:section/section/``, a section ``paragraph|paragraph``,
and a paragraph has 16 digits for its text, then 8 for each phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.sources import read_table

#: Up to 16 words, ending early after one that holds a full stop, a question mark or an exclamation mark.
PHRASE = r"\s*+(?:[^\s.!?]++\s++){0,15}\S++\s*+|\s++"
#: Last digits of a paragraph's hash that end a section: one in eight.
SECTION_ENDS = ("0", "8")
#: Documents in each of the id ranges that are put in order on their own, unless that makes more than so many ranges.
RANGE_DOCUMENTS = 2048
MOST_RANGES = 1 << 16


def _hash(text: Column, digits: int) -> Column:
    value = F.xxhash64(text)
    return F.lower(F.lpad(F.hex(value if digits == 16 else value.bitwiseAND((1 << 4 * digits) - 1)), digits, "0"))


def merkle_fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text; a null text counts as empty."""

    def paragraph(line: Column) -> Column:
        phrases = F.transform(F.regexp_extract_all(line, F.lit(PHRASE), F.lit(0)), lambda phrase: _hash(phrase, 8))
        return F.concat(_hash(line, 16), F.array_join(phrases, ""))

    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), paragraph)
    ended = F.transform(paragraphs, lambda p: F.concat(p, F.when(F.substring(p, 16, 1).isin(*SECTION_ENDS), "/").otherwise("|")))
    return _rooted(F.array_join(ended, ""))


def _rooted(body: Column) -> Column:
    sections = F.transform(F.split(body, "/", -1), lambda section: _hash(section, 16))
    return F.concat(F.substring(F.sha2(F.array_join(sections, ""), 256), 1, 32), F.lit(":"), body)


def phrases(fingerprint: Column) -> Column:
    """The distinct phrase hashes in a fingerprint."""
    paragraphs = F.split(F.substring_index(fingerprint, ":", -1), "[/|]")
    return F.array_distinct(
        F.flatten(F.transform(paragraphs, lambda p: F.regexp_extract_all(F.substr(p, F.lit(17)), F.lit("[0-9a-f]{8}"), F.lit(0))))
    )


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: twice the phrases in common over the phrases of both."""
    total = F.size(phrases(a)) + F.size(phrases(b))
    shared = 2.0 * F.size(F.array_intersect(phrases(a), phrases(b))) / total
    return F.when(a == b, 1.0).when(total == 0, 0.0).otherwise(shared)


def changed_sections(a: Column, b: Column) -> Column:
    """Positions, from 0, of the sections of fingerprint ``a`` that ``b`` doesn't have."""
    sections = F.split(F.substring_index(a, ":", -1), "/")
    places = F.transform(sections, lambda section, k: F.when(~F.array_contains(F.split(F.substring_index(b, ":", -1), "/"), section), k))
    return F.array_compact(places)


def id_range(docs: DataFrame) -> Column:
    """The number of the range that a ``doc_id`` lies in; ranges follow the ids in order and hold about equally many.

    Their bounds are quantiles of all ids, so it doesn't matter how sparse these are.
    """
    ranges = min(MOST_RANGES, docs.count() // RANGE_DOCUMENTS)
    if ranges < 2:
        return F.lit(0)
    shares = [k / ranges for k in range(1, ranges)]
    bounds = sorted(docs.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0])
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    known = F.lit(bounds)

    def halve(low: Column, step: Column) -> Column:
        return F.when(F.get(known, low + step - 1) <= F.col("doc_id"), low + step).otherwise(low)

    return F.aggregate(F.lit(steps), F.lit(0), halve)


def with_next(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with columns of the next row by ascending ``doc_id``; after the last comes the first.

    ``columns`` maps new names to the columns that they are taken from. Ids are put in order range by range, and
    each range also gets the first row of the one after it. Only the list of ranges, which is bounded, is ordered as a whole.
    """
    ranged = docs.withColumn("id_range", id_range(docs.select("doc_id")))
    firsts = ranged.groupBy("id_range").agg(F.min("doc_id").alias("doc_id"))
    ordered = Window.orderBy("id_range")
    last = firsts.agg(F.max("id_range").alias("last_range"))
    before = firsts.withColumn("before", F.lag("id_range").over(ordered)).crossJoin(last)  # one row
    before = before.select("doc_id", F.coalesce("before", "last_range").alias("id_range"))
    borrowed = docs.join(before, "doc_id").dropDuplicates(["doc_id"]).withColumn("borrowed", F.lit(True))
    rows = ranged.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
    following = Window.partitionBy("id_range").orderBy("borrowed", "doc_id")
    rows = rows.select("*", *(F.lead(source).over(following).alias(name) for name, source in columns.items()))
    return rows.where("not borrowed").drop("borrowed", "id_range")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Every text's fingerprint beside those of an edited copy and of the next document.

    The copy's last half is replaced by as many code points from the start of the next document. Null texts count as
    empty, two empty texts are alike, and an empty one is unlike any other. Repeated rows are documents of their own.
    Rows without id have no next document and are left out.
    """
    own = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(own, {"next_text": "text"})
    half = F.floor(F.char_length("text") / 2).cast("int")
    rows = rows.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.concat(F.substr("text", F.lit(1), F.char_length("text") - half), F.substr("next_text", F.lit(1), half)).alias("edited"),
        merkle_fingerprint(F.col("text")).alias("fingerprint"),
        merkle_fingerprint(F.col("next_text")).alias("next_fingerprint"),
    )
    rows = rows.withColumn("edited_fingerprint", merkle_fingerprint(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def edited_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, of edited copies, and how alike they are."""
    return edited_fingerprints(read_table(spark, folder, "documents"))
