"""Level shifts, sequences of offences and rolling distinct places against brute force, on made-up records."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np

from patrolstat.plans.levels import area_level_shifts, level_stretches
from patrolstat.plans.places import daily_places, distinct_places, rolling_distinct_places
from patrolstat.plans.sequences import offence_sequences


def text(day):
    return f"{day:%m/%d/%Y} 07:30:00 PM"


def test_stretches_have_the_lowest_cost_of_all_cuts():
    rng = random.Random(1)
    for _ in range(150):
        counts = [rng.choice([0, 1, 5, 6]) for _ in range(rng.randint(1, 9))]
        n = len(counts)
        price = sum((a - b) ** 2 for a, b in itertools.pairwise(counts)) / max(1, n - 1) * math.log(n)
        options = []
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                parts = [counts[a:b] for a, b in itertools.pairwise((0, *cuts, n))]
                cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + price for p in parts)
                options.append((round(cost, 7), k, cuts))
        assert tuple(begin for begin, _ in level_stretches(np.array(counts)))[1:] == min(options)[2]


def test_level_shifts_cover_every_month(spark):
    rows = [("A", text(dt.date(2020, 1 + m % 12, 3))) for m in range(12) for _ in range(2 if m < 6 else 30)] + [("B", text(dt.date(2020, 5, 1))), ("B", "2020-01-01")]
    found = sorted(area_level_shifts(spark.createDataFrame(rows, "area_name string, date_occ string")).collect())
    month = lambda m: dt.date(2020, m, 1)
    assert [tuple(r) for r in found if r.area_name == "A"] == [("A", month(1), month(6), 2.0), ("A", month(7), month(12), 30.0)]
    assert [r.first_month for r in found if r.area_name == "B"][0] == month(1) and found[-1].last_month == month(12)


def occurs(sequence, facts, after=None):
    """Whether a sequence occurs among facts (code, day), by trying every way."""
    if not sequence:
        return True
    return any(occurs(sequence[1:], facts, day) for code, day in facts if code == sequence[0] and (after is None or 1 <= (day - after).days <= 90))


def test_sequences_match_a_search_of_all_orders(spark):
    rng = random.Random(2)
    places, rows = defaultdict(set), []
    for _ in range(260):
        place, code, day = rng.randrange(30), rng.randrange(1, 4), dt.date(2021, 1, 1) + dt.timedelta(rng.randrange(500))
        places[place].add((code, day))
        rows.append((code, text(day), 34 + place / 1000, -118.0))
    rows += rows[:9] + [(1, None, 34.5, -118.0), (1, text(dt.date(2021, 1, 1)), 0.0, -118.0)]
    found = offence_sequences(spark.createDataFrame(rows, "crm_cd int, date_occ string, lat double, lon double"), least_per_cent=10).collect()
    count = lambda sequence: sum(occurs(sequence, facts) for facts in places.values())
    expected = {}
    for length in range(2, 7):
        for sequence in itertools.product((1, 2, 3), repeat=length):
            if (n := count(sequence)) >= 0.1 * len(places):
                expected[sequence] = (n, n / count(sequence[:-1]))
    assert {tuple(r.offences): (r.places, r.next_share) for r in found if len(r.offences) < 7} == expected and len(expected) > 20


def test_places_of_any_span_come_from_the_summaries(spark):
    rng = random.Random(3)
    facts = [("A", dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(200)), rng.randrange(3000)) for _ in range(6000)]
    facts += [("A", dt.date(2022, 3, 5), 1), ("B", dt.date(2020, 2, 2), 7)]
    rows = [(area, text(day), 30 + place / 1000, -118.0) for area, day, place in facts] + [("B", text(dt.date(2020, 2, 3)), 0.0, 1.0)]
    summaries = daily_places(spark.createDataFrame(rows, "area_name string, date_occ string, lat double, lon double")).persist()
    exact = lambda area, first, last: len({place for a, day, place in facts if a == area and first <= day <= last})
    for first, last in ((dt.date(2020, 1, 5), dt.date(2020, 1, 9)), (dt.date(2020, 1, 1), dt.date(2022, 12, 31))):
        for row in distinct_places(summaries, first, last).collect():
            assert abs(row.places - exact(row.area_name, first, last)) <= 0.05 * exact(row.area_name, first, last)
    rolling = rolling_distinct_places(summaries).collect()
    assert len(rolling) == 27 + 1
    for row in rolling:
        first = row.month.replace(year=row.month.year - 1) + dt.timedelta(31)
        true = exact(row.area_name, first.replace(day=1), (row.month + dt.timedelta(31)).replace(day=1) - dt.timedelta(1))
        assert abs(row.places - true) <= 0.05 * true
