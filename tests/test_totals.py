"""Official totals of records that belong to one combination and of those that belong to several."""

import re

from patrolstat.plans.totals import official_totals


def test_only_records_of_several_combinations_are_told_apart(spark):
    """Made-up records: 1 comes twice, 2 has two areas, 3 has no usable date."""
    day = "01/02/2015 12:00:00 AM"
    rows = [(1, "OAK", 5, day), (1, "OAK", 5, day), (2, "OAK", 5, day), (2, "ELM", 5, day), (2, "ELM", 5, day), (3, "ELM", 5, None)]
    totals = official_totals(spark.createDataFrame(rows, "dr_no long, area_name string, crm_cd int, date_occ string"))
    found = {tuple(row)[:4]: row.records for row in totals.collect()}
    assert found["total", None, None, None] == 3
    assert found["area_name", "OAK", None, None] == found["area_name", "ELM", None, None] == 2
    assert found["year", None, None, 2015] == 2 and found["year", None, None, None] == 1
    plan = totals._jdf.queryExecution().sparkPlan().toString()
    keys = [line for line in plan.splitlines() if "HashAggregate(keys=" in line and "spark_grouping_id" in line]
    assert keys and not any(re.search(r"(?<!THEN )dr_no#", line.split("functions=")[0]) for line in keys)
