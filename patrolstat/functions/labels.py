"""Readable labels for victim descent codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

# Victim descent codes of the incident export and their labels.
DESCENT_LABELS = {
    "A": "Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}


def decode_labels(code: Column, mapping: Mapping[str, str] = DESCENT_LABELS, default: str = "Unknown") -> Column:
    """Label of ``code`` from ``mapping`` (exact, case-sensitive); ``default`` for NULL or other codes."""
    lookup = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))
