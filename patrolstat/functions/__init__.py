"""Column expressions used by the reports. All are built-in Spark expressions
except :func:`geodesic_km_udf`, the vectorised Python form of the distance."""

from patrolstat.functions.dates import (
    REPORT_DATE_PATTERN,
    event_timestamp,
    in_year,
    parse_timestamp,
    year_bounds,
)
from patrolstat.functions.codes import (
    first_token,
    integer_text,
    parse_currency,
    starts_with_digits,
)
from patrolstat.functions.labels import DESCENT_LABELS, decode_labels
from patrolstat.functions.segments import DAY_SEGMENTS, day_segment
from patrolstat.functions.geodesic import with_distance
from patrolstat.functions.geodesic_udf import geodesic_km, geodesic_km_udf

__all__ = [
    "DAY_SEGMENTS",
    "DESCENT_LABELS",
    "REPORT_DATE_PATTERN",
    "day_segment",
    "decode_labels",
    "event_timestamp",
    "first_token",
    "geodesic_km",
    "geodesic_km_udf",
    "in_year",
    "integer_text",
    "parse_currency",
    "parse_timestamp",
    "starts_with_digits",
    "with_distance",
    "year_bounds",
]
