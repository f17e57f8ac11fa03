"""Parsers for the raw co-appearance files, given as (line_no, line) rows.

Adjacency lines are ``<node> <neighbour> <neighbour> ...``; name lines are
``<node> "<name>"``.  Both parsers are row-local column expressions (no shuffle) and each
has a quarantine twin that returns the rejected lines with a reason.  Conversions use
``try_cast``: the optimizer may evaluate a later filter on the parsed id before the
validity check, and that must never fail on a malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.tokens import (
    has_second_piece,
    is_long_text,
    quote_pieces,
    strip_whitespace,
    whitespace_tokens,
)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file (or folder) as (line_no, line) rows, numbered in file order.

    Each task reads whole file splits in order, so inside a split the scan's row ids grow
    with the line position.  Line numbers are then the split's starting offset (a running
    count over the small table of splits, ordered by file and split start) plus the
    row's place in its split.  No step gathers the lines themselves into one task.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_f"),
        F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_m"),
    )
    splits = raw.groupBy("_f", "_b").agg(F.min("_m").alias("_m0"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_f", "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_f", "_b", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return raw.join(offsets, ["_f", "_b"]).select(
        (F.col("_start") + F.col("_m") - F.col("_m0")).cast("long").alias("line_no"), "line"
    )


def _with_tokens(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_tokens", whitespace_tokens(F.col("line")))


def _valid_tokens():
    return (F.size("_tokens") > 0) & F.forall("_tokens", is_long_text)


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """(line_no, node_id, neighbors) for every valid adjacency line."""
    t = _with_tokens(lines)
    return t.filter(_valid_tokens()).select(
        "line_no",
        F.col("_tokens")[0].try_cast("long").alias("node_id"),
        F.transform(F.slice("_tokens", 2, F.greatest(F.size("_tokens") - 1, F.lit(0))), lambda x: x.try_cast("long")).alias(
            "neighbors"
        ),
    )


def adjacency_rejects(lines: DataFrame) -> DataFrame:
    """Adjacency lines the parser skips: 'blank' (no token) or 'bad_token'."""
    t = _with_tokens(lines)
    reason = F.when(F.size("_tokens") == 0, F.lit("blank")).when(~F.forall("_tokens", is_long_text), F.lit("bad_token"))
    return t.select(F.lit("links").alias("source"), "line_no", "line", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def _with_pieces(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_pieces", quote_pieces(F.col("line"))).withColumn(
        "_id", strip_whitespace(F.col("_pieces")[0])
    )


def parse_node_names(lines: DataFrame) -> DataFrame:
    """(line_no, node_id, name) for every line of the form ``<id> "<name>"``."""
    p = _with_pieces(lines)
    return p.filter(has_second_piece(F.col("_pieces")) & is_long_text(F.col("_id"))).select(
        "line_no", F.col("_id").try_cast("long").alias("node_id"), F.col("_pieces")[1].alias("name")
    )


def name_rejects(lines: DataFrame) -> DataFrame:
    """Name lines the parser skips: 'no_name' or 'bad_id'."""
    p = _with_pieces(lines)
    reason = F.when(~has_second_piece(F.col("_pieces")), F.lit("no_name")).when(
        ~is_long_text(F.col("_id")), F.lit("bad_id")
    )
    return p.select(F.lit("names").alias("source"), "line_no", "line", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def edges_of(adjacency: DataFrame) -> DataFrame:
    """One (src, dst) row per neighbour entry, in the listed direction, repeats kept."""
    return adjacency.select(F.col("node_id").alias("src"), F.explode("neighbors").alias("dst"))
