"""Corpus operators against brute force, exact round trips and held-out accuracy.

Rows that the tests build, credentials, insults and pages among them, are made up.
"""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolstat.llm import (
    credentials,
    decontamination,
    html_text,
    language_id,
    licences,
    merkle,
    near_duplicates,
    packing,
    quality,
    toxicity,
)
from patrolstat.operators.components import connected_components
from patrolstat.sources import read_table
from tests.conftest import folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string, root long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, texts, source=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(k, t, "en", source[k] if source else f"s{k % 3}", len(t or ""), 0.5, "x", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "one", "ä\n\nß 日本語 \U0001f600", "word " * 30_000, "a.b!c? " * 50, "one<|endoftext|> two"]


@pytest.fixture(scope="module")
def odd(spark):
    docs = documents(spark, ODD_TEXTS)
    return docs.unionByName(docs.where("doc_id in (3, 6)")).unionByName(spark.createDataFrame([(None,) * 8], SCHEMA))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packed_pieces_give_back_every_token(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    for docs in (odd.where("doc_id is not null").dropDuplicates(["doc_id"]), read_table(spark, folder("sf0.001"), "documents")):
        texts = {row.doc_id: row.text for row in docs.collect()}
        pieces = packing.pack(docs, TOKENIZER).orderBy("doc_id", "start").collect()
        ids = {}
        for p in pieces:
            assert p.start == len(ids.setdefault(p.doc_id, [])) and len(p.ids) == 4 * p.length
            ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        assert ids == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
        filled = {}
        for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
            assert p.offset == filled.get(p.sequence_id, 0)
            filled[p.sequence_id] = p.offset + p.length
        assert set(list(filled.values())[:-1]) <= {1024}


def test_windows_keep_the_target_mixture(spark):
    docs = documents(spark, ["some words of a text " * 40] * 900, ["big"] * 600 + ["small"] * 300)
    pieces = packing.pack(docs, TOKENIZER, window_sequences=8, weights={"big": 1.0, "small": 1.0})
    shares = pieces.groupBy("window_id").pivot("source", ["big", "small"]).sum("length").orderBy("window_id").collect()
    both = [row for row in shares if row.small][:-1]
    assert len(both) > 10 and all(abs(row.big - row.small) <= 4 for row in both)


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home, sweet</a></nav>
    <div class="ad">Buy now, buy a lot of things today.</div><article><h1>Head &amp; line</h1><p>First  <b>bold</b>,
    text.<br>More.<p>Second.<script>var a="</p>";</script></p></article><div id="comments"><p>Nice, nice!</p></div><footer>End.</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p><"), (5, "u", "plain")], "page_id long, url string, html string")
    found = {row.page_id: row.text for row in html_text.extract_main_text(pages).collect()}
    assert found == {1: "Head & line\n\nFirst bold , text. More.\n\nSecond.".replace(" ,", ","), 2: "", 3: "", 4: "<", 5: "plain"}


def test_languages_of_held_out_documents(spark, odd, empty):
    rows = language_id.document_language_job(spark, folder("sf0.01")).join(
        read_table(spark, folder("sf0.01"), "documents").select("doc_id", "lang"), "doc_id"
    )
    held = rows.where("held_out").collect()
    assert np.mean([row.lang == row.lang_pred for row in held]) > 0.95
    model = language_id.fit(odd)
    found = odd.select("doc_id", language_id.predicted_language(model, F.col("text")).alias("p")).collect()
    assert {row.p.lang_pred for row in found if row.doc_id in (0, 1, 2)} == {"und"} and len(found) == odd.count()
    assert odd.select(language_id.predicted_language(language_id.fit(empty), F.col("text")).alias("p")).first().p.lang_pred == "und"


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(-(2**62), 2**62, 40)]
    prints = {b ^ int(sum(1 << int(k) for k in rng.choice(63, rng.integers(0, 5), replace=False))) for b in base for _ in range(12)}
    crowd = {base[0] ^ (1 << int(a)) ^ (1 << int(b)) for a in range(32) for b in range(a)}  # one segment holds them all
    prints = sorted(prints | crowd)
    parent = {p: p for p in prints}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for k, a in enumerate(prints):
        for b in prints[k + 1 :]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= near_duplicates.MAX_BITS:
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    linked = connected_components(near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long")))
    found = {row.node: row.root for row in linked.collect()}
    assert {p: found.get(p, p) for p in prints} == {p: top(p) for p in prints}
    groups = near_duplicates.near_duplicate_groups(odd).where("doc_id is not null").collect()
    assert {row.doc_id: row.component_id for row in groups} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8} and len(groups) == 11
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_disguised_insults_are_restored_and_scored(spark, odd):
    docs, labels = (read_table(spark, folder("sf0.1"), name) for name in ("documents", "labels"))
    model = toxicity.fit_held_out(docs, labels)
    for disguised in ("an l0ser here", "an i d i o t here", "an idiooooot here", "a p@thetic thing"):
        assert model.score([disguised])[0] > 0.7 > model.score(["the thonre an of"])[0]
    scored = docs.withColumn("s", toxicity.toxicity(model, F.col("text"))).join(labels, "doc_id")
    held = scored.where(F.crc32(F.col("doc_id").cast("string")) % 3 == 1).select("s", "toxic").toPandas()
    flagged = held.s >= 0.7
    assert held.toxic[flagged].mean() > 0.9 and flagged[held.toxic == 1].mean() > 0.7
    assert odd.select(toxicity.toxicity(model, F.col("text")).alias("s")).where("s between 0 and 1").count() == odd.count()


def test_quality_of_held_out_documents(spark, odd, empty):
    rows = quality.document_quality_job(spark, folder("sf0.01")).join(read_table(spark, folder("sf0.01"), "labels"), "doc_id")
    held = rows.where("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in held]) > 0.95
    model = quality.fit(empty.selectExpr("doc_id", "text", "1 as label"))
    assert odd.select(quality.quality(model, F.col("text")).alias("s")).where("s between 0 and 1").count() == odd.count()


def test_edited_copies_of_items_are_found(spark, odd, empty):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew strong coffee near an old mill"
    edited = item.replace("lazy", "sleepy").replace("quietly ", "").replace("old", "old stone")
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (None, "x"), (3, "")], "item_id long, text string")
    filler = "nothing of interest stands in this text about rivers and hills. "
    docs = documents(spark, [filler * 9 + item.upper() + " " + filler, filler + edited, filler * 40, "the quick brown bread", None, ""])
    found = decontamination.contaminated_documents(docs, items).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(0, 1), (1, 1)}
    assert {row.doc_id: row.score == 1 for row in found} == {0: True, 1: False}
    assert decontamination.contaminated_documents(empty, items).count() == 0
    assert decontamination.contaminated_documents(odd, items.limit(0)).count() == 0


def test_widely_spread_edited_copies_are_found_beside_an_exact_one(spark):
    words = [f"word{k}" for k in range(40)]
    edited = [f"other{k}" if k in (5, 14, 23, 32) else word for k, word in enumerate(words)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = documents(spark, [" ".join(words)] + [f"copy {k} " + " ".join(edited) for k in range(1000)] + ["word1 word2 word3 word4 and no more"])
    found = {row.doc_id: row.score for row in decontamination.contaminated_documents(docs, items).collect()}
    assert found == {0: 1.0} | {k: 0.85 for k in range(1, 1001)}


def test_pairs_left_unaligned_could_not_reach_the_score():
    rng = np.random.default_rng(2)
    for _ in range(500):
        item, text = (rng.integers(0, 12, rng.integers(1, n)).astype(np.uint64) for n in (12, 60))
        for least in (0.3, 0.5, 0.9):
            assert decontamination.may_reach(item, text, least) or decontamination.align(item, text)[0] < least


def test_merkle_fingerprints_locate_edits(spark, odd, empty):
    lines = [f"Line {k} has a sentence of its own. And a second one, number {k}." for k in range(60)]
    other = [*lines[:30], "An edited line.", *lines[31:]]
    pair = spark.createDataFrame([("\n".join(lines), "\n".join(other))], "a string, b string")
    a, b = (merkle.merkle_fingerprint(F.col(c)) for c in ("a", "b"))
    row = pair.select(merkle.likeness(a, b).alias("near"), F.size(merkle.changed_sections(a, b)).alias("n"), (a == b).alias("same")).first()
    assert 0.9 < row.near < 1 and row.n == 1 and not row.same
    texts = {k: t or "" for k, t in enumerate(ODD_TEXTS)}
    found = merkle.edited_fingerprints(odd.dropDuplicates(["doc_id"])).collect()
    for row in found:
        own, following = texts[row.doc_id], texts[(row.doc_id + 1) % len(texts)]
        half = len(own) // 2
        assert row.edited_sha256 == hashlib.sha256((own[: len(own) - half] + following[:half]).encode()).hexdigest()
    assert len(found) == len(texts) and merkle.edited_fingerprints(empty).count() == 0


def test_secrets_of_one_owner_are_blanked_and_examples_stay(spark, odd, empty):
    own, example = "password = hunter2hunter2", "AKIA" + "EXAMPLE7" * 2
    texts = [f"é {own} and {example}.", f"{example} again"] + [f"{example} {k}" for k in range(6)] + [None, ""]
    docs = documents(spark, texts, [f"owner{k}" for k in range(len(texts))])
    clean = {row.doc_id: row.text for row in credentials.redact_secrets(docs).collect()}
    assert clean == dict(enumerate(texts)) | {0: f"é password = <secret> and {example}."}
    spans = {row.doc_id: [(s.kind, s.start, s.end, s.live) for s in row.spans] for row in credentials.scan_secrets(docs).collect()}
    assert spans[0] == [("assign", 2, 27, True), ("access", 32, 52, False)] and spans[8] == []
    assert credentials.scan_secrets(odd).count() == odd.count() == credentials.redact_secrets(odd).count()
    assert credentials.redact_secrets(empty).columns == empty.columns


def test_licence_rules_take_the_longest_sequence(spark, odd):
    full = ". ".join(licences.SENTENCES[k] for k in ("mit-title", "mit-grant", "mit-notice", "mit-warranty")) + "."
    docs = documents(spark, [full, "Text.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License.", "No licence here."])
    found = {row.doc_id: row.licences for row in licences.find_licences(docs).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0", "MIT"], 2: []}
    assert licences.find_licences(odd).count() == odd.count()


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    docs = read_table(spark, folder("sf0.01"), "documents")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder("sf0.01"))
    assert kept.columns == docs.columns and kept.count() == near_duplicates.near_duplicate_groups(docs).select("component_id").distinct().count()
    pieces = corpus_pipeline.run(spark, folder("sf0.001"))
    assert 100 < pieces.select("doc_id").distinct().count() <= 200
