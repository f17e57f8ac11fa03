"""Token rules for the raw graph files: 64-bit decimal ids, whitespace tokens, quoted names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_TEXT = r"^[+-]?[0-9]+$"


def is_long_text(text: Column) -> Column:
    """Base-10 integer text that fits in 64 bits."""
    return text.rlike(LONG_TEXT) & text.try_cast("long").isNotNull()


def whitespace_tokens(line: Column) -> Column:
    """Maximal runs of non-whitespace, in line order."""
    return F.regexp_extract_all(line, F.lit(r"(\S+)"), 1)


def strip_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def quote_pieces(line: Column) -> Column:
    """The line split on double quotes, trailing empty pieces included."""
    return F.split(line, '"', -1)


def has_second_piece(pieces: Column) -> Column:
    """At least two pieces remain once trailing empty pieces are dropped."""
    return F.exists(F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))), lambda p: p != F.lit(""))
