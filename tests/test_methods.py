"""Sets of codes: incidents are shared out among tasks of bounded size."""

from pyspark.ml.fpm import FPGrowth

from patrolstat.plans import methods


def test_tasks_hold_a_bounded_number_of_incidents(spark, monkeypatch):
    monkeypatch.setattr(methods, "INCIDENTS_PER_TASK", 5, raising=False)
    fit, tasks = FPGrowth.fit, []
    monkeypatch.setattr(FPGrowth, "fit", lambda self, facts: tasks.append(facts.rdd.getNumPartitions()) or fit(self, facts))
    rows = spark.createDataFrame([("0100 0200",)] * 500, "mocodes string").coalesce(1)
    assert [tuple(row) for row in methods.mo_code_patterns(rows).collect()] == [(["0100", "0200"], 500, 1.0)]
    assert tasks[0] >= 100


def test_incidents_are_read_to_count_them_and_to_share_them_out_and_no_more(spark):
    """Made-up texts, some without codes, with a code twice, or with more spaces than codes."""
    read = spark.sparkContext.accumulator(0)
    texts = ["0100 0200", " 0200  0100 0100 ", "0100", "100", None, "", "  "]

    def received(text):
        read.add(1)
        return (text,)

    rows = spark.createDataFrame(spark.sparkContext.parallelize(texts, 2).map(received), "mocodes string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    found = methods.mo_code_patterns(rows).collect()
    assert [(row.codes, row.incidents, round(row.lift, 6)) for row in found] == [(["0100", "0200"], 2, round(2 / 4 / (3 / 4 * 2 / 4), 6))]
    assert read.value == 2 * len(texts)
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive


def test_incidents_without_codes_have_no_sets(spark):
    assert methods.mo_code_patterns(spark.createDataFrame([(None,), (" ",)], "mocodes string")).collect() == []
