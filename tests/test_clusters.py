"""Emerging clusters against a search of every window, with made-up records, and their significance."""

import datetime as dt
import math
import random
from collections import defaultdict

from patrolstat.plans.clusters import emerging_clusters

SCHEMA = "dr_no long, crm_cd int, date_occ string, lat double, lon double"


def every_window(facts):
    """The best window of one offence's facts (day, row, column)."""
    n, best = len(facts), None
    rows, cols = ({f[i] - k for f in facts for k in range(5)} for i in (1, 2))
    for k in range(1, 6):
        for d in (7, 14, 21, 28):
            recent = [f for f in facts if (dt.date(2024, 12, 31) - f[0]).days < d]
            for row in rows:
                for col in cols:
                    inside = lambda f: row <= f[1] < row + k and col <= f[2] < col + k
                    c, e = sum(map(inside, recent)), sum(map(inside, facts)) * len(recent) / n
                    if c > e + 1e-12:
                        score = c * math.log(c / e) + ((n - c) * math.log((n - c) / (n - e)) if c < n else 0)
                        key = (-round(score, 9), k, d, row, col)
                        best = min(best or (key, c, e), (key, c, e))
    return best


def test_windows_match_a_search_of_all(spark):
    rng = random.Random(8)
    rows, facts = [], defaultdict(set)
    for i in range(220):
        crm_cd, late = rng.choice([1, 2, 3]), rng.random() < 0.3
        day = dt.date(2024, 12, 31) - dt.timedelta(rng.randrange(30) if late else rng.randrange(366))
        row, col = rng.choice([3400, 3401, 3402, 3440]), rng.choice([-11830, -11829, -11820])
        if crm_cd == 3 and late:
            row, col = 3402, -11820  # a cluster beyond doubt
        rows.append((i, crm_cd, f"{day:%m/%d/%Y} 12:00:00 AM", row / 100 + 0.005, col / 100 + 0.005))
        facts[crm_cd].add((day, row, col, i))
    rows += rows[:20] + [(900, 9, "06/01/2024 12:00:00 AM", 34.0, -118.0), (901, 1, "12/30/2023 12:00:00 AM", 34.0, -118.0), (902, 1, None, 34.0, -118.0)]
    found = {r.crm_cd: r for r in emerging_clusters(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2, 3}
    for crm_cd, own in facts.items():
        (score, k, d, row, col), c, e = every_window(sorted(own))
        r = found[crm_cd]
        assert (r.k, r.d, r.cell_row, r.cell_col, r.incidents) == (k, d, row, col, c)
        assert abs(r.expected - e) < 1e-9 and abs(r.score + score) < 1e-6
    assert found[3].p_value < 0.01 and found[1].p_value > 0.05
