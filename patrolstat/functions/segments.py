"""Parts of the day for ``HHMM`` clock times."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Half-open HHMM ranges of the parts of the day; every other value is Night.
DAY_SEGMENTS = (
    ("Morning", 500, 1200),
    ("Afternoon", 1200, 1700),
    ("Evening", 1700, 2100),
)


def day_segment(hhmm: Column, segments=DAY_SEGMENTS, default: str = "Night") -> Column:
    """Label of the half-open range holding ``hhmm``; ``default`` otherwise.

    Invalid times such as -1 or 2400 fall outside every range and get the default.
    """
    expr = None
    for label, low, high in segments:
        cond = (hhmm >= low) & (hhmm < high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)
