"""Communities: groups of nodes with more links among them than their numbers of links suggest.

The quality of a grouping is its modularity, the sum over groups of (links inside / m - (w / 2m)^2) for m
links and a group's weight w, the sum of its nodes' links.  The first grouping ties every node to the
linked node with which it shares most neighbours.  Groups are then merged in parallel rounds as long as a
merger raises the quality: in each, about half of the groups may take in others, and the rest may join the
one of them that they gain most from.

Joining t with s gains 2m links(s, t) - w(s) w(t).  When several join one group, what they cost each other
counts too.  So the best of them joins, and each other one only if it gains even with all of them inside.
Every round therefore raises the quality, and nothing but totals per group is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.operators.components import connected_components
from corvid.operators.graph_measures import link_counts, triangles, undirected_links
from corvid.session import stored


def nearest_neighbours(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """(src, dst): every node's linked node with which it shares most linked nodes, the smallest id of several."""
    pair = lambda x, y: F.struct(F.least(x, y).alias("u"), F.greatest(x, y).alias("v"))
    shared = triangles(links, degrees).select(F.explode(F.array(pair("a", "b"), pair("a", "c"), pair("b", "c"))).alias("p")).groupBy("p.u", "p.v").agg(
        F.count("*").alias("shared"))
    weighed = stored(links.join(shared, ["u", "v"], "left").select("u", "v", F.coalesce("shared", F.lit(0)).alias("shared")), "shared-neighbours")
    both = weighed.union(weighed.select("v", "u", "shared"))
    return both.groupBy(F.col("u").alias("src")).agg(F.max(F.struct("shared", (-F.col("v")).alias("back"))).alias("best")).select(
        "src", (-F.col("best.back")).alias("dst"))


def _exact(a: Column, b: Column) -> Column:
    """Product that does not overflow."""
    return a.cast("decimal(19)") * b.cast("decimal(19)")


def _relabelled(between: DataFrame, label: DataFrame) -> DataFrame:
    """(s, t, links) with s < t between the groups that ``label`` (old, new) makes of those of ``between``."""
    s, t = (label.select(F.col("old").alias(side), F.col("new").alias(f"new_{side}")) for side in ("s", "t"))
    moved = between.join(s, "s", "left").join(t, "t", "left").select(
        F.coalesce("new_s", "s").alias("x"), F.coalesce("new_t", "t").alias("y"), "links")
    return moved.filter("x <> y").groupBy(F.least("x", "y").alias("s"), F.greatest("x", "y").alias("t")).agg(F.sum("links").alias("links"))


def merge_groups(links: DataFrame, degrees: DataFrame, groups: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(node_id, community): the groups (node_id, community) merged until no merger of two raises the modularity."""
    total = links.count()
    label = groups.select(F.col("node_id").alias("old"), F.col("community").alias("new"))
    between = stored(_relabelled(links.select(F.col("u").alias("s"), F.col("v").alias("t"), F.lit(1).cast("long").alias("links")), label), "group-links")
    weights = stored(groups.join(degrees, "node_id").groupBy(F.col("community").alias("id")).agg(F.sum("neighbors").alias("w")), "group-weights")
    for step in range(max_rounds):
        ws, wt = (weights.select(F.col("id").alias(side), F.col("w").alias(f"w_{side}")) for side in ("s", "t"))
        gain = _exact(F.lit(2 * total), F.col("links")) - _exact(F.col("w_s"), F.col("w_t"))
        useful = stored(between.join(ws, "s").join(wt, "t").withColumn("gain", gain).filter("gain > 0"), "useful-mergers")
        if useful.isEmpty():
            return groups
        takes_in = lambda side: F.xxhash64(side, F.lit(step)) % 2 == 0
        directed = useful.select("s", "t", "links", "w_s", "w_t", "gain").union(useful.select("t", "s", "links", "w_t", "w_s", "gain"))
        # Of equal gains the smaller group id wins, so rerun tasks choose alike.
        choice = directed.filter(~takes_in("s") & takes_in("t")).groupBy("s").agg(F.max(F.struct(
            "gain", (-F.col("t")).alias("back"), "links", "w_s", "w_t")).alias("c")).select("s", (-F.col("c.back")).alias("t"), "c.gain", "c.links", "c.w_s", "c.w_t")
        joining = stored(choice, "joining-groups")
        inside = stored(joining.groupBy("t").agg(F.sum("w_s").alias("w_all"), F.max(F.struct("gain", (-F.col("s")).alias("back"))).alias("first")), "joined-groups")
        fits = _exact(F.lit(2 * total), F.col("links")) > _exact(F.col("w_s"), F.col("w_t") + F.col("w_all") - F.col("w_s"))
        moved = stored(joining.join(inside, "t").filter((F.col("s") == -F.col("first.back")) | fits).select(
            F.col("s").alias("old"), F.col("t").alias("new")), "moved-groups")
        between = stored(_relabelled(between, moved), "group-links")
        weights = stored(weights.join(moved, weights["id"] == moved["old"], "left").groupBy(F.coalesce("new", "id").alias("id")).agg(
            F.sum("w").alias("w")), "group-weights")
        groups = stored(groups.join(moved, groups["community"] == moved["old"], "left").select(
            "node_id", F.coalesce("new", "community").alias("community")), "communities")
    raise RuntimeError("communities did not converge")


def communities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node_id, community_id) of every node; the id is the smallest of the group, a node without links is alone."""
    links = stored(undirected_links(edges), "links")
    degrees = stored(link_counts(links), "degrees")
    ties = stored(nearest_neighbours(links, degrees), "ties")
    tied = stored(connected_components(ties, degrees).withColumnRenamed("component_id", "community"), "tied-groups")
    merged = merge_groups(links, degrees, tied)
    names = stored(merged.groupBy("community").agg(F.min("node_id").alias("community_id")), "community-names")
    return nodes.select("node_id").distinct().join(merged.join(names, "community"), "node_id", "left").select(
        "node_id", F.coalesce("community_id", "node_id").alias("community_id"))
