"""Bursts of reports at one address while reports keep arriving."""

import datetime as dt

from patrolstat.sources.tables import INCIDENT_SCHEMA
from patrolstat.streaming import incident_stream, read_snapshot, stream_report_bursts


def test_a_place_that_never_rests_has_no_ever_longer_list(spark, tmp_path):
    """Made-up reports of one place; those that arrive late join two runs, and one report comes twice."""
    inbox, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("inbox", "sink", "checkpoint"))
    start = dt.date(2020, 1, 1)
    for days, runs in (([0, 7, 20, 21, 22], [(20, 22, 3)]), ([14, 14], [(0, 22, 6)])):
        rows = [(1000 + n, f"{start + dt.timedelta(n):%m/%d/%Y} 12:00:00 AM", "OAK", "1 ELM ST") for n in days]
        reports = spark.createDataFrame(rows, "dr_no long, date_rptd string, area_name string, location string")
        names = [part.split()[0] for part in INCIDENT_SCHEMA.split(", ")]
        reports.select(*(name for name in names if name in reports.columns)).write.mode("append").parquet(inbox)
        stream_report_bursts(incident_stream(spark, inbox), sink, checkpoint).awaitTermination()
        found = [((row.first_day - start).days, (row.last_day - start).days, row.reports) for row in read_snapshot(spark, sink).collect()]
        assert found == runs
    assert spark.read.format("statestore").load(checkpoint).count() == 6


def test_the_running_state_is_read_once_and_not_held_in_memory(spark, tmp_path, monkeypatch):
    """Made-up reports of a place without a name; one has no number, one no real date, and one comes twice."""
    inbox, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("inbox", "sink", "checkpoint"))
    rows = [(1, "01/01/2020"), (1, "01/01/2020"), (2, "01/02/2020"), (3, "01/09/2020"), (None, "01/10/2020"), (4, "13/13/2020")]
    reports = spark.createDataFrame([(number, f"{day} 12:00:00 AM", "OAK") for number, day in rows], "dr_no long, date_rptd string, area_name string")
    reports.write.parquet(inbox)
    frame, held = type(reports), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda batch, *level: held.append(batch) or persist(batch, *level))
    query = stream_report_bursts(incident_stream(spark, inbox), sink, checkpoint)
    query.awaitTermination()
    assert [tuple(row) for row in read_snapshot(spark, sink).collect()] == [(None, "OAK", dt.date(2020, 1, 1), dt.date(2020, 1, 10), 3)]
    assert [progress.stateOperators[0].numRowsTotal for progress in query.recentProgress if progress.numInputRows] == [4]
    assert not held
