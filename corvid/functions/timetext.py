"""Epoch milliseconds <-> the service's time text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (UTC).

Rendering is pure arithmetic on the millisecond count, so it does not depend on the
session time zone.  Parsing is strict: the text must have exactly this shape with three
millisecond digits and name a real instant; anything else parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
TIME_TEXT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
TIME_TEXT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def format_time_ms(ms: Column) -> Column:
    """Render epoch milliseconds as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC; null stays null."""
    ms = ms.cast("long")
    day = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    in_day = F.pmod(ms, F.lit(MS_PER_DAY))
    return F.when(
        ms.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%03dZ",
            F.date_from_unix_date(day).cast("string"),
            (in_day / 3_600_000).cast("int"),
            (F.pmod(in_day, F.lit(3_600_000)) / 60_000).cast("int"),
            (F.pmod(in_day, F.lit(60_000)) / 1000).cast("int"),
            F.pmod(in_day, F.lit(1000)).cast("int"),
        ),
    )


def parse_time_text(text: Column) -> Column:
    """Strictly parse time text to epoch milliseconds; null when it does not parse."""
    parsed = F.unix_millis(F.try_to_timestamp(text, F.lit(TIME_TEXT_PATTERN)))
    return F.when(text.rlike(TIME_TEXT_SHAPE), parsed)


def now_ms(ts: Column) -> Column:
    """A request's "now": its timestamp truncated to whole milliseconds."""
    return F.unix_millis(ts)


LEGACY_SHAPE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})\.([0-9]+)Z$"


def format_time_ms_legacy(ms: Column) -> Column:
    """The older rendering whose fraction is the millisecond count with at least two
    digits (5 ms -> ``.05Z``, 212 ms -> ``.212Z``)."""
    ms = ms.cast("long")
    exact = format_time_ms(ms)
    return F.when(ms.isNotNull(), F.concat(
        F.substring(exact, 1, 20), F.format_string("%02d", F.pmod(ms, F.lit(1000)).cast("int")), F.lit("Z")
    ))


def parse_time_text_legacy(text: Column) -> Column:
    """Parse the older rendering: the digits after the point are a millisecond count."""
    whole = F.regexp_extract(text, LEGACY_SHAPE, 1)
    count = F.regexp_extract(text, LEGACY_SHAPE, 2).try_cast("long")
    seconds = F.unix_millis(F.try_to_timestamp(F.concat(whole, F.lit(".000Z")), F.lit(TIME_TEXT_PATTERN)))
    return F.when(text.rlike(LEGACY_SHAPE) & (count < 1000), seconds + count)


def format_time_columns(df: DataFrame, columns: list[str], legacy: bool = False) -> DataFrame:
    """Replace epoch-millisecond columns by their time text."""
    fmt = format_time_ms_legacy if legacy else format_time_ms
    return df.withColumns({c: fmt(F.col(c)) for c in columns})


def parse_time_columns(df: DataFrame, columns: list[str], legacy: bool = False) -> DataFrame:
    """Replace time-text columns by epoch milliseconds and add ``time_error`` naming the
    first column that did not parse (null when all did)."""
    parse = parse_time_text_legacy if legacy else parse_time_text
    parsed = df.withColumns({f"_ms_{c}": parse(F.col(c)) for c in columns})
    error = F.lit(None).cast("string")
    for c in reversed(columns):
        error = F.when(F.col(c).isNotNull() & F.col(f"_ms_{c}").isNull(), F.lit(f"bad_time:{c}")).otherwise(error)
    out = parsed.withColumn("time_error", error)
    return out.withColumns({c: F.col(f"_ms_{c}") for c in columns}).drop(*[f"_ms_{c}" for c in columns])
