"""Connected components of the undirected co-appearance graph.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014).  Each round is one aggregation (the
minimum neighbour of every node) and one join; it needs O(log^2 n) rounds instead of the
graph diameter, and never gathers a node's neighbour list into one row.  The minima are stored
before they are joined, so that the join has a shuffle directly under both sides and Spark can
split the pairs of a hub over many tasks.  Lineage is cut every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import stored


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected, de-duplicated (u, v) pairs with u < v."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .distinct()
    )


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    nbr = _both_ways(pairs)
    m = stored(nbr.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest-neighbours")
    return (
        nbr.filter(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.least("v", "m").alias("u"), F.greatest("v", "m").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    nbr = _both_ways(pairs).filter(F.col("v") < F.col("u"))
    m = stored(nbr.groupBy("u").agg(F.min("v").alias("m")), "smaller-neighbours")
    linked = nbr.join(m, "u")
    to_min = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return (
        to_min.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _is_star_forest(pairs: DataFrame) -> bool:
    """Every leaf has one centre and no centre is a leaf.

    Every round keeps the connectivity of the input, and pairs are stored as (u < v);
    so once the pairs form disjoint stars, each star is one whole component and its
    centre is the component's smallest node.  This is the termination test.
    """
    shared_leaf = pairs.groupBy("v").count().filter(F.col("count") > 1).select(F.col("v").alias("x"))
    centre_leaf = pairs.select(F.col("u").alias("x")).join(pairs.select(F.col("v").alias("x")), "x", "left_semi")
    return shared_leaf.unionByName(centre_leaf).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node_id, component_id): the smallest node id reachable ignoring direction.

    ``nodes`` lists every node id (isolated ones included); ``edges`` has (src, dst).
    """
    pairs = stored(_canonical(edges), "pairs")
    for _ in range(max_rounds):
        if _is_star_forest(pairs):
            break
        # Small-star reads its input twice, so the large-star output is stored first.
        pairs = stored(_small_star(stored(_large_star(pairs), "large-stars")), "small-stars")
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every component is a star around its smallest node.
    star = pairs.select(F.col("v").alias("node_id"), F.col("u").alias("component_id"))
    return (
        nodes.select("node_id").distinct()
        .join(star, "node_id", "left")
        .select("node_id", F.coalesce("component_id", "node_id").alias("component_id"))
    )
