"""Reusable ``DataFrame -> DataFrame`` steps shared by the reports."""

from patrolstat.operators.filters import (
    known_descent,
    occurred_in_year,
    street_with_time,
    valid_coordinates,
    weapon_prefix,
)
from patrolstat.operators.joins import (
    JOIN_STRATEGIES,
    enrich,
    fits_rows,
    members,
    observed,
    union_tagged,
)
from patrolstat.operators.aggregates import (
    collect_sorted_set,
    count_by,
    mean_and_count,
    rank_within,
    top_k,
    top_n_per_group,
)

__all__ = [
    "JOIN_STRATEGIES",
    "collect_sorted_set",
    "count_by",
    "enrich",
    "fits_rows",
    "known_descent",
    "mean_and_count",
    "members",
    "observed",
    "occurred_in_year",
    "rank_within",
    "street_with_time",
    "top_k",
    "top_n_per_group",
    "union_tagged",
    "valid_coordinates",
    "weapon_prefix",
]
