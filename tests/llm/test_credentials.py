"""Spans of secrets against plain matching, and what is blanked out. All credentials are made up."""

import random
import re

from patrolstat.llm import credentials

SCHEMA = "doc_id long, text string, source string, n_chars long"
BASE = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 20),
    "hex": (r"[0-9a-f]+", 0, 0, 24),
}


def plain_spans(text):
    found = []
    for rank, (kind, (pattern, flags, group, least)) in enumerate(BASE.items()):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_match_plain_matching(spark):
    rng = random.Random(6)
    parts = ["password", "Token", "api_key", "apikey", "=", ":", " ", '"', "'", "é", "AKIA", "ABCDEFGH12345678", "XYZ9", "0123456789abcdef", "deadbeef", "x", ".", "\n", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(600)]
    docs = spark.createDataFrame([(i, text, "s", 0) for i, text in enumerate(texts)], SCHEMA)
    found = {row.doc_id: [(s.kind, s.start, s.end) for s in row.spans if s.kind in BASE] for row in credentials.scan_secrets(docs).collect()}
    assert found == {i: plain_spans(text) for i, text in enumerate(texts)} and sum(map(len, found.values())) > 200


def test_only_secrets_are_blanked_and_not_the_words_they_look_like(spark):
    texts = [
        "The secret: nation building. An international combination, a nation",
        "token = q7Rz81Lm22 and later q7Rz81Lm22, but not q7Rz81Lm22x",
        "é password='aaaa1111' secret=bbbb2222😀 end",
        "api_key = 0123456789abcdef0123456789abcdef",
        None,
    ]
    docs = spark.createDataFrame([(1, text, "s", len(text or "")) for text in texts], SCHEMA)
    rows = credentials.redact_secrets(docs).collect()
    assert {row.text for row in rows} == {
        "The secret: <secret> building. An international combination, a nation",
        "token = <secret> and later <secret>, but not q7Rz81Lm22x",
        "é password='<secret>' secret=<secret>😀 end",
        "api_key = <secret>",
        None,
    }
    assert all(row.n_chars == len(row.text or "") for row in rows)
