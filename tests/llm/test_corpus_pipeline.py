"""The chain of corpus stages on made-up documents: each kind of unwanted text goes, and clean ones stay."""

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(k, n=60):
    return " ".join(f"w{(k * 131 + i * i * 7 + i * k) % 9973}" for i in range(n))


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with documents, labels and a benchmark; insults are told by one made-up word."""
    item = " ".join(f"question{k}" for k in range(20))
    rows = [(i, made_up(i) + (" you zorgle zorgle" if i % 4 == 0 else "")) for i in range(200)]
    rows += [(1001, made_up(5001)), (1002, made_up(5001)), (1003, f"{made_up(5002)} {item} {made_up(5003)}"), (1004, f"{made_up(5004)} password = Hx72kQ99pL")]
    rows += [(1005, made_up(5005)), (1005, made_up(5006)), (None, made_up(5007)), (1008, None), (1009, made_up(5009, 3000))]
    spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda rows: sorted(row.doc_id if row.doc_id is not None else -1 for row in rows.select("doc_id").collect())
    clean = stages["toxicity"](spark, docs, tables)
    assert ids(clean) == sorted([i for i in range(200) if i % 4] + [-1, 1001, 1002, 1003, 1004, 1005, 1005, 1008, 1009])
    once = stages["near_duplicates"](spark, clean, tables)
    assert ids(once) == [i for i in ids(clean) if i != 1002]
    apart = stages["decontamination"](spark, once, tables)
    assert ids(apart) == [i for i in ids(once) if i != 1003] and apart.columns == docs.columns
    safe = {row.doc_id: row.text for row in stages["secrets"](spark, apart, tables).collect()}
    assert safe[1004].endswith("password = <secret>") and safe[1009] == made_up(5009, 3000)
    packed = stages["packing"](spark, apart, tables)
    assert {row.doc_id for row in packed.collect()} == {row.doc_id for row in apart.collect()}


def test_empty_tables_pass_all_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).count() == 0
