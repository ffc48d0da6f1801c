"""Parsing of codes and amounts held as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def integer_text(col: Column) -> Column:
    """Text to a 32-bit integer when it is an optional sign followed by digits.

    Anything else (spaces, decimals, words, values beyond the integer range)
    gives NULL, independent of the session's ANSI setting. ``'07'`` gives 7.
    """
    text = col.cast("string")
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def parse_currency(col: Column) -> Column:
    """Currency text in whole dollars: ``'$52,310'`` and ``'52310'`` give 52310.

    Every ``$`` and ``,`` is removed and the rest must be an integer, so
    ``'---'``, ``'$12.50'`` and ``'$250,001+'`` give NULL.
    """
    return integer_text(F.regexp_replace(col, r"[$,]", ""))


def first_token(col: Column, sep: str = ";") -> Column:
    """Text before the first ``sep``, or all of it; not trimmed. NULL stays NULL."""
    return F.substring_index(col, sep, 1)


def starts_with_digits(code: Column, prefix: str) -> Column:
    """The decimal text of integer ``code`` starts with ``prefix`` (NULL never does).

    The exact test is on the text, so with prefix ``'1'`` the codes 1, 15, 102
    and 1000 all qualify. It is paired with the equivalent set of ranges
    ``[p*10^k, (p+1)*10^k)``, which Spark can push into the Parquet scan to skip
    row groups; the text test alone is opaque to the scan.
    """
    exact = code.cast("string").startswith(prefix)
    if not prefix.isdigit() or prefix.startswith("0"):
        return code.isNotNull() & exact
    low, high = int(prefix), int(prefix) + 1
    ranges = None
    while low <= 2**31 - 1:
        term = (code >= F.lit(low)) & (code < F.lit(min(high, 2**31)))
        ranges = term if ranges is None else ranges | term
        low, high = low * 10, high * 10
    return ranges & exact
