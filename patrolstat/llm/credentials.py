"""Secrets in texts, told from widely copied examples by who has them.

Patterns find candidates. Over the whole corpus each candidate's hash is counted
by the distinct repositories and owners that hold it: one that many owners share
was copied from documentation, one that stays with an owner looks live. Long
random-looking strings without a telltale name or prefix are reported only where
they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.sources import read_table
from patrolstat.sources.workspace import materialise

#: Kinds in the order in which spans with the same start are listed: pattern, group that is the secret, least length of it.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{32,}", 0, 32),
}
BASE = ("assign", "access", "hex")
#: Owners that must share a candidate for it to be an example.
EXAMPLE_OWNERS = 5
PLACEHOLDER = "<secret>"
#: What secrets consist of, and those that can't be words: letters and digits together, at least eight characters.
TOKEN = "[A-Za-z0-9+/_=-]"
LOOKS_RANDOM = r"^(?=.*[0-9])(?=.*[A-Za-z]).{8,}$"


def candidate_spans(text: Column) -> Column:
    """All candidates in a text by start, then kind: ``start``, ``rank``, ``kind``, ``end`` (exclusive) in code points, and ``hash``.

    Matches of a kind are leftmost and don't overlap; those with too short a secret are dropped.
    """
    return F.array_sort(F.concat(*(_spans(text, rank, kind) for rank, kind in enumerate(PATTERNS))))


def _spans(text: Column, rank: int, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    # The texts between matches give the places that the pattern functions don't.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    span = "struct<start:int,rank:int,kind:string,end:int,value:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["match"]), F.lit(0))
        found = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        kept = F.char_length(part["value"]) >= least
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["spans"], F.array(found))).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(parts, start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{span}>"))


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` of every row, the spans as in ``candidate_spans`` with ``owners``, ``repositories`` and ``live``.

    A candidate is live if fewer than ``EXAMPLE_OWNERS`` owners have it. Null texts count as empty and have no spans.
    Rows without owner count as one owner. Repeated rows count once and give repeated results. ``text_hash`` tells
    apart rows that share an id.
    """
    found = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.col(repository).cast("string").alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        candidate_spans(F.coalesce("text", F.lit(""))).alias("spans"),
    )
    found = materialise(found, "secret-candidates")
    each = found.select("doc_id", "text_hash", "repository", "owner", F.explode("spans").alias("span"))
    each = each.withColumn("hash", F.sha2("span.value", 256))
    holders = lambda who: each.select("hash", who).distinct().groupBy("hash").agg(F.count(who).alias(f"n_{who}"))
    spread = holders("owner").join(holders("repository"), "hash")
    known = each.join(spread, "hash").select(
        "doc_id",
        "text_hash",
        F.struct(
            "span.*", F.col("n_owner").alias("owners"), F.col("n_repository").alias("repositories"), (F.col("n_owner") < EXAMPLE_OWNERS).alias("live")
        ).alias("span"),
    )
    known = known.where(F.col("span.kind").isin(*BASE) | F.col("span.live"))
    known = known.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    none = F.array().cast(known.schema["spans"].dataType)
    joined = found.select("doc_id", "text_hash").alias("f").join(
        known.alias("k"), F.col("f.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("f.text_hash") == F.col("k.text_hash")), "left"
    )
    return joined.select("f.doc_id", "f.text_hash", F.coalesce("k.spans", none).alias("spans"))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with the secret of each span replaced. A secret ends where its span does."""
    cuts = F.array_sort(F.transform(spans, lambda s: F.struct((s["end"] - F.char_length(s["value"])).alias("start"), s["end"].alias("end"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        before = F.concat(done["text"], F.substr(text, done["at"] + 1, span["start"] - done["at"]), F.lit(PLACEHOLDER))
        apart = F.struct(span["end"].alias("at"), before.alias("text"))
        return F.when(span["start"] >= done["at"], apart).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text")))

    return F.aggregate(cuts, begin, cut, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))


def redact_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``docs`` with live secrets replaced by ``PLACEHOLDER`` where they were found; examples stay.

    A secret that looks random also goes where it stands alone elsewhere in its text; one that could be a word
    stays there. Keeps all rows and columns; ``n_chars``, if there, follows the text.
    """
    live = scan_secrets(docs, repository, owner).select("doc_id", "text_hash", F.filter("spans", lambda s: s["live"]).alias("live"))
    live = live.where(F.size("live") > 0).dropDuplicates(["doc_id", "text_hash"])
    joined = docs.alias("d").join(
        live.alias("l"), F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.xxhash64("d.text") == F.col("l.text_hash")), "left"
    )
    random = F.array_distinct(F.filter(F.transform("live", lambda s: s["value"]), lambda value: value.rlike(LOOKS_RANDOM)))
    alone = lambda value: F.concat(F.lit(rf"(?<!{TOKEN})\Q"), value, F.lit(rf"\E(?!{TOKEN})"))
    clean = F.aggregate(random, _blanked(F.col("d.text"), F.col("live")), lambda text, value: F.regexp_replace(text, alone(value), F.lit(PLACEHOLDER)))
    changed = {"text": F.coalesce(clean, F.col("d.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("live").isNull(), F.col("d.n_chars")).otherwise(F.char_length(clean)).cast(docs.schema["n_chars"].dataType)
    return joined.select(*(changed.get(name, F.col(f"d.`{name}`")).alias(name) for name in docs.columns))


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts by kind, a checksum of the base kinds' spans, and all spans."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
