"""Pipe-separated title files: ``<id>|<title>|...`` lines, possibly with bad UTF-8."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.sources.graph_lines import read_text_lines


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """(movie_id, title): invalid UTF-8 replaced, the last line of an id winning (by line_no).

    Empty fields at the end of a line don't count; lines with fewer than two fields left or a
    non-integer id are skipped.
    """
    fields = F.split(F.rtrim(F.make_valid_utf8(F.col("line")), F.lit("|")), r"\|", -1)
    parsed = lines.select(
        "line_no",
        F.get(fields, 0).try_cast("long").alias("movie_id"),
        F.get(fields, 1).alias("title"),
    ).filter(F.col("movie_id").isNotNull() & F.col("title").isNotNull())
    return parsed.groupBy("movie_id").agg(F.max_by("title", "line_no").alias("title"))


def read_item_titles(spark: SparkSession, path: str) -> DataFrame:
    return parse_title_lines(read_text_lines(spark, path))
