"""Groups of nodes that reach each other along the direction of the edges.

Every node gets a colour, and the smallest colour that reaches a node becomes its own.  Nodes of a group
end up with one colour, and those that lead back to the node the colour comes from are its whole group
(Orzan, "On Distributed Verification and Verified Distribution", 2004).  They are taken out with the edges
between colours, and the rest goes on.  Colours are in no order of the ids, so a long chain falls apart into many
colours at once: the passes grow about with the logarithm of the chain's length.  Each pass takes as many rounds as the
longest of the shortest chains in it, and every round is stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import stored


def _smallest_reaching(edges: DataFrame, values: DataFrame) -> DataFrame:
    """(node_id, value): the smallest value of all nodes from which edges lead to the node, its own included."""
    grown = values
    while True:
        passed = edges.join(grown, edges["src"] == grown["node_id"]).groupBy("dst").agg(F.min("value").alias("passed"))
        values = stored(values.join(passed, values["node_id"] == passed["dst"], "left").select(
            "node_id", F.least("value", "passed").alias("value"), F.coalesce(F.col("passed") < F.col("value"), F.lit(False)).alias("grew")), "values")
        grown = values.filter("grew")
        if grown.isEmpty():
            return values.select("node_id", "value")
        values = values.select("node_id", "value")


def mutual_groups(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node_id, group_id) of every node: the smallest id among the nodes that it reaches and that reach it, itself included."""
    left = stored(edges.filter("src <> dst").select("src", "dst").distinct(), "edges-left")
    groups = []
    while not left.isEmpty():
        # xxhash64 gives different numbers to different long values.
        own = left.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct().select("node_id", F.xxhash64("node_id").alias("value"))
        colours = _smallest_reaching(left, stored(own, "colours"))
        of_src, of_dst = (colours.select(F.col("node_id").alias(end), F.col("value").alias(f"of_{end}")) for end in ("src", "dst"))
        alike = stored(left.join(of_src, "src").join(of_dst, "dst").filter("of_src = of_dst").select("src", "dst"), "edges-of-a-colour")
        # 0 for the node that a colour comes from, and then for all that lead to it.
        source = colours.select("node_id", (F.col("value") != F.xxhash64("node_id")).cast("int").alias("value"))
        leads = _smallest_reaching(alike.select(F.col("dst").alias("src"), F.col("src").alias("dst")), source)
        groups.append(stored(colours.join(leads.filter("value = 0").select("node_id"), "node_id"), "groups"))
        rest = leads.filter("value = 1")
        left = stored(alike.join(rest.select(F.col("node_id").alias("src")), "src", "left_semi")
                      .join(rest.select(F.col("node_id").alias("dst")), "dst", "left_semi"), "edges-left")
    every = nodes.select("node_id").distinct()
    if not groups:
        return every.withColumn("group_id", F.col("node_id"))
    grouped = reduce(DataFrame.union, groups)
    first = stored(grouped.groupBy("value").agg(F.min("node_id").alias("group_id")), "first-of-groups")
    return every.join(grouped.join(first, "value"), "node_id", "left").select("node_id", F.coalesce("group_id", "node_id").alias("group_id"))
