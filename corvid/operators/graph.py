"""Degree rankings, name lookup and link checks on the co-appearance graph.

Hub nodes head many lines; every per-node result is a partial aggregate, so a hub's
lines are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def node_degrees(adjacency: DataFrame) -> DataFrame:
    """Neighbour entries per heading node over all its lines (repeats and self-loops count)."""
    return adjacency.groupBy("node_id").agg(F.sum(F.size("neighbors")).cast("long").alias("degree"))


def first_names(names: DataFrame) -> DataFrame:
    """node_id -> name of its first name line (smallest line_no)."""
    return names.groupBy("node_id").agg(F.min_by("name", "line_no").alias("name"))


def name_nodes(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """Every heading node with its first name, null if it has none."""
    nodes = adjacency.select("node_id").distinct()
    return nodes.join(first_names(names), "node_id", "left").select("node_id", "name")


def _with_names(ranked: DataFrame, names: DataFrame, order) -> DataFrame:
    """Attach names to an already limited ranking.

    The ranking has at most k rows, so its ids are broadcast into a semi-join that keeps
    only those nodes' name lines; the first-name aggregation then runs on them alone.
    """
    wanted = names.join(F.broadcast(ranked.select("node_id")), "node_id", "left_semi")
    return (
        ranked.join(first_names(wanted), "node_id", "left")
        .select("node_id", "name", "degree")
        .orderBy(*order)
    )


def top_nodes(adjacency: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """The k nodes of highest degree, larger id first among equals, with names."""
    order = [F.desc("degree"), F.desc("node_id")]
    return _with_names(node_degrees(adjacency).orderBy(*order).limit(k), names, order)


def bottom_nodes(adjacency: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """The k nodes of lowest degree, smaller id first among equals, with names."""
    order = [F.asc("degree"), F.asc("node_id")]
    return _with_names(node_degrees(adjacency).orderBy(*order).limit(k), names, order)


def most_connected(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """The single most connected node (ties to the larger id) with its name."""
    return top_nodes(adjacency, names, 1)


def one_way_links(edges: DataFrame) -> DataFrame:
    """Distinct links src -> dst (src <> dst) whose reverse is listed nowhere.

    One aggregation over the unordered pair records which directions occur, so no join of
    the edge table with itself is needed.
    """
    pairs = edges.filter(F.col("src") != F.col("dst")).groupBy(
        F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")
    ).agg(
        F.max(F.col("src") < F.col("dst")).alias("up"),
        F.max(F.col("src") > F.col("dst")).alias("down"),
    )
    return pairs.filter(F.col("up") != F.col("down")).select(
        F.when(F.col("up"), F.col("lo")).otherwise(F.col("hi")).alias("src"),
        F.when(F.col("up"), F.col("hi")).otherwise(F.col("lo")).alias("dst"),
    )


def degree_quantiles(adjacency: DataFrame, probabilities: list[float], accuracy: int = 100_000) -> DataFrame:
    """Approximate degree quantiles (rank error about n / accuracy), one row per probability."""
    qs = node_degrees(adjacency).agg(
        F.percentile_approx("degree", list(probabilities), accuracy).alias("q")
    )
    return qs.select(
        F.posexplode("q").alias("i", "degree")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("degree").cast("long").alias("degree"),
    )
