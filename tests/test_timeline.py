from patrolstat.plans import timeline

SCHEMA = "area_name string, date_rptd string, date_occ string, time_occ int"

ROWS = [
    # 2015-03-01 is a Sunday.
    ("Central", "03/01/2015 12:00:00 AM", "03/01/2015 12:00:00 AM", 930),
    ("Central", "03/05/2015 12:00:00 AM", "03/01/2015 12:00:00 AM", 2359),
    ("Central", "04/15/2015 12:00:00 AM", "03/02/2015 12:00:00 AM", 0),
    ("Central", "02/27/2015 12:00:00 AM", "03/02/2015 12:00:00 AM", 2400),  # reported before it occurred; no clock time
    ("Harbor", "bad", "03/07/2015 12:00:00 AM", 1260),  # report date unreadable; minute 60
    ("Harbor", "03/08/2015 12:00:00 AM", "02/31/2015 12:00:00 AM", 1200),  # impossible occurrence date
    ("Harbor", "03/08/2015 12:00:00 AM", "03/07/2015 12:00:00 AM", None),
]


def test_reporting_delay_by_area(spark):
    df = timeline.reporting_delay_by_area(spark.createDataFrame(ROWS, SCHEMA))
    got = {r["area_name"]: tuple(r)[1:] for r in df.collect()}
    # Central delays: 0, 4, 44, -3.
    assert got["Central"] == (4, 4, 45 / 4, 44, 1, 1, 1)
    # Harbor: only the last row has both dates (delay 1).
    assert got["Harbor"] == (3, 1, 1.0, 1, 0, 0, 0)


def test_hour_weekday_matrix(spark):
    df = timeline.hour_weekday_matrix(spark.createDataFrame(ROWS, SCHEMA))
    got = sorted(tuple(r) for r in df.collect())
    # Sunday 09:30 and 23:59, Monday 00:00; the others lack a usable date or time.
    assert got == [(1, 9, 1), (1, 23, 1), (2, 0, 1)]
