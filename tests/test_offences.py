import datetime as dt

from patrolstat.plans import offences

SCHEMA = "crm_cd_desc string, date_occ string, area_name string, status string, location string"

ROWS = [
    ("THEFT", "03/01/2013 12:00:00 AM", "Central", "IC", "100 MAIN ST"),
    ("THEFT", "03/01/2015 12:00:00 AM", "Central", "IC", "100 MAIN ST"),
    ("THEFT", "05/01/2015 12:00:00 AM", "Central", "AA", "100 MAIN ST"),
    ("THEFT", "03/01/2016 12:00:00 AM", "Harbor", "IC", "9 PIER RD"),
    ("BURGLARY", "02/31/2015 12:00:00 AM", "Harbor", "IC", "9 PIER RD"),  # impossible date
    ("BURGLARY", "07/04/2016 12:00:00 AM", "Harbor", "AO", "100 MAIN ST "),  # trailing space: another location
    ("BURGLARY", "bad", "Harbor", "AO", "X"),
]


def _df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_trend_compares_with_the_calendar_year_before(spark):
    got = sorted(tuple(r) for r in offences.crime_type_yearly_trend(_df(spark)).collect())
    # 2014 has no theft, so 2015 compares with 0, not with 2013.
    assert got == [
        ("BURGLARY", 2016, 1, 0, 1),
        ("THEFT", 2013, 1, 0, 1),
        ("THEFT", 2015, 2, 0, 2),
        ("THEFT", 2016, 1, 2, -1),
    ]


def test_status_shares_add_up_per_area(spark):
    got = {(r["area_name"], r["status"]): (r["incidents"], r["share"]) for r in offences.status_mix_by_area(_df(spark)).collect()}
    assert got == {
        ("Central", "IC"): (2, 2 / 3),
        ("Central", "AA"): (1, 1 / 3),
        ("Harbor", "IC"): (2, 0.5),
        ("Harbor", "AO"): (2, 0.5),
    }


def test_repeat_locations_rank_ties_by_text(spark):
    got = [tuple(r) for r in offences.repeat_location_counts(_df(spark), k=3).collect()]
    assert got == [
        (1, "100 MAIN ST", 3, dt.date(2013, 3, 1), dt.date(2015, 5, 1)),
        (2, "9 PIER RD", 2, dt.date(2016, 3, 1), dt.date(2016, 3, 1)),
        (3, "100 MAIN ST ", 1, dt.date(2016, 7, 4), dt.date(2016, 7, 4)),
    ]
