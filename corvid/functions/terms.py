"""Comma-separated term lists matched as case-sensitive substrings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_terms(terms: str) -> list[str]:
    """Split on commas keeping terms untrimmed and dropping trailing empty terms.

    An empty argument is one empty term, which matches every non-null text.
    """
    if terms == "":
        return [""]
    parts = terms.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def contains_any(text: Column, terms: str) -> Column:
    """True when ``text`` contains any of the terms literally; null text never matches."""
    parts = split_terms(terms)
    if not parts:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [text.contains(F.lit(t)) for t in parts]) & text.isNotNull()
