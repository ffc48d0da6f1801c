"""Status history: records are shared out among tasks of bounded size."""

import datetime as dt

from pyspark.sql import functions as F

from patrolstat.plans import history


def test_tasks_hold_a_bounded_number_of_receipts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "RECEIPTS_PER_TASK", 20)
    day = dt.date(2020, 1, 1)
    schema = "dr_no long, status string, received date"
    first, later = ([(k, status, day + dt.timedelta(n)) for k in range(400)] for n, status in enumerate(("IC", "AA")))
    history.start_history(spark.createDataFrame(first, schema), f"{tmp_path}/first")
    history.extend_history(spark, f"{tmp_path}/first", spark.createDataFrame(later, schema), f"{tmp_path}/second")
    for name, versions in (("first", 400), ("second", 800)):
        files = spark.read.parquet(f"{tmp_path}/{name}").groupBy(F.input_file_name()).count().collect()
        assert sum(row["count"] for row in files) == versions
        assert max(row["count"] for row in files) <= 80
