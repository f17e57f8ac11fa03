"""Headerless tab-separated rating logs: ``user<TAB>movie<TAB>rating[<TAB>...]``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_rating_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed (user_id, movie_id, rating) rows; lines with fewer than three fields or an
    unparseable field among the first three are dropped, later fields are ignored."""
    fields = F.split(F.col(column), "\t", -1)
    typed = lines.select(
        F.get(fields, 0).try_cast("long").alias("user_id"),
        F.get(fields, 1).try_cast("long").alias("movie_id"),
        F.get(fields, 2).try_cast("double").alias("rating"),
    )
    return typed.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())


def read_rating_log(spark: SparkSession, path: str) -> DataFrame:
    return parse_rating_lines(spark.read.text(path))


def rating_log_lines(ratings: DataFrame) -> DataFrame:
    """The log line of each rating row: user, movie, rating (empty if null), epoch seconds."""
    return ratings.select(
        F.concat_ws(
            "\t",
            F.col("user_id").cast("string"),
            F.col("movie_id").cast("string"),
            F.coalesce(F.col("rating").cast("string"), F.lit("")),
            F.unix_seconds("rated_at").cast("string"),
        ).alias("value")
    )
