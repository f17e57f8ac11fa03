"""Link suggestions: to each node the nodes it is not linked to but shares most neighbours with.

A shared neighbour with d links counts 1 / ln d (Adamic and Adar, "Friends and neighbors on the Web",
2003).  Pairing all neighbours of a node makes about d^2 pairs, so the few most linked nodes, the hubs,
are handled apart, with the same result.  A node's hubs fit into one number, a bit for each, and so do those
that two nodes share.  Among the nodes that share only hubs with a node of d links, no more than the
first d + k + 1 in order can be suggested: at most d + 1 of them are the node itself or linked to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.graph_measures import link_counts, undirected_links
from corvid.session import stored

PLACES = 6


def _pairs_by_others(both: DataFrame, degrees: DataFrame, hubs: list[int]) -> DataFrame:
    """(u, v, shared, weight), u < v, of all pairs of nodes with a common neighbour that is no hub."""
    ties = stored(both.filter(~F.col("v").isin(hubs)).join(degrees.filter("neighbors > 1"), F.col("v") == F.col("node_id"))
                  .select(F.col("v").alias("via"), "u", (1 / F.log("neighbors")).alias("weight")), "ties")
    other = ties.select("via", F.col("u").alias("v"))
    return ties.join(other, "via").filter("u < v").groupBy("u", "v").agg(F.count("*").alias("shared"), F.sum("weight").alias("weight"))


def _hub_candidates(members: DataFrame, hubs: list[int], weight_of, k: int) -> DataFrame:
    """(node_id, suggested_id, common): enough nodes that share a hub with each node, best first; ``common`` has their shared hubs."""
    common = F.col("of").bitwiseAND(F.col("mask"))
    in_hub = members.filter("mask <> 0")
    # Nodes with equal hubs share one list, as long as its longest reader needs.
    others = in_hub.filter(~F.col("node_id").isin(hubs))
    longest = (others.agg(F.max("neighbors")).first()[0] or 0) + k + 1
    first = in_hub.withColumn("nth", F.row_number().over(Window.partitionBy("mask").orderBy("node_id"))).filter(F.col("nth") <= longest)
    bits = in_hub.select("mask").distinct().select("mask", F.explode(F.array(*[F.lit(1 << i) for i in range(len(hubs))])).alias("bit")).filter(
        F.col("mask").bitwiseAND(F.col("bit")) != 0)
    kinds = stored(bits.select(F.col("mask").alias("of"), "bit").join(bits, "bit").select("of", "mask").distinct(), "hub-sets")
    best = Window.partitionBy("of").orderBy(F.desc("weight"), "node_id")
    lists = stored(kinds.join(first, "mask").select("of", "node_id", common.alias("common"), F.round(weight_of(common), PLACES).alias("weight"))
                   .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= longest)
                   .select("of", "place", F.col("node_id").alias("suggested_id"), "common"), "hub-lists")
    readers = others.select("node_id", F.col("mask").alias("of"), F.explode(F.sequence(F.lit(1), (F.col("neighbors") + k + 1).cast("int"))).alias("place"))
    read = readers.join(lists, ["of", "place"]).select("node_id", "suggested_id", "common")
    # The hubs themselves are few: each meets every node that shares one with it.
    own = [F.struct(F.lit(r["node_id"]).alias("node_id"), F.lit(r["mask"]).alias("of"))
           for r in in_hub.filter(F.col("node_id").isin(hubs)).collect()]
    if not own:
        return read
    met = in_hub.select(F.col("node_id").alias("suggested_id"), "mask", F.explode(F.array(*own)).alias("hub")).select("suggested_id", "mask", "hub.*")
    return read.union(met.select("node_id", "suggested_id", common.alias("common")).filter("common <> 0"))


def suggested_links(edges: DataFrame, k: int = 10, hubs: int = 8) -> DataFrame:
    """(node_id, place, suggested_id, shared, score): the ``k`` best nodes for each node, smaller ids first in a tie.

    Direction, repeats and self-loops of ``edges`` don't matter.  ``hubs`` (at most 62) most linked nodes are handled
    apart; the result doesn't depend on it.
    """
    links = stored(undirected_links(edges), "links")
    both = stored(links.union(links.select("v", "u")), "links-both-ways")
    degrees = stored(link_counts(links), "degrees")
    top = degrees.orderBy(F.desc("neighbors"), "node_id").limit(hubs).withColumn("weight", F.when(F.col("neighbors") > 1, 1 / F.log("neighbors")).otherwise(0.0)).collect()
    ids = [r["node_id"] for r in top]

    def weight_of(mask: Column) -> Column:
        return reduce(Column.__add__, [F.when(mask.bitwiseAND(F.lit(1 << i)) != 0, r["weight"]).otherwise(0.0) for i, r in enumerate(top)], F.lit(0.0))

    bit = reduce(lambda c, i: c.when(F.col("v") == ids[i], F.lit(1 << i)), range(1, len(ids)), F.when(F.col("v") == ids[0], F.lit(1))) if ids else F.lit(0)
    masks = both.filter(F.col("v").isin(ids)).groupBy("u").agg(F.bit_or(bit.cast("long")).alias("mask"))
    members = stored(degrees.join(masks, F.col("node_id") == F.col("u"), "left").select("node_id", "neighbors", F.coalesce("mask", F.lit(0)).alias("mask")), "hubs-of-nodes")

    of_u, of_v = (members.select(F.col("node_id").alias(end), F.col("mask").alias(f"of_{end}")) for end in ("u", "v"))
    common = F.col("of_u").bitwiseAND(F.col("of_v"))
    pairs = _pairs_by_others(both, degrees, ids).join(links, ["u", "v"], "left_anti")
    scored = stored(pairs.join(of_u, "u").join(of_v, "v").select(
        "u", "v", (F.col("shared") + F.bit_count(common)).alias("shared"), F.round(F.col("weight") + weight_of(common), PLACES).alias("score")), "scored-pairs")
    found = scored.union(scored.select("v", "u", "shared", "score")).toDF("node_id", "suggested_id", "shared", "score")
    if ids:
        by_hub = _hub_candidates(members, ids, weight_of, k).filter("node_id <> suggested_id")
        linked = both.toDF("node_id", "suggested_id")
        found = found.union(by_hub.join(linked, ["node_id", "suggested_id"], "left_anti").select(
            "node_id", "suggested_id", F.bit_count("common").cast("long"), F.round(weight_of(F.col("common")), PLACES)))
    # A pair that also shares other nodes is found twice; the greater score counts them all.
    whole = found.groupBy("node_id", "suggested_id").agg(F.max(F.struct("shared", "score")).alias("best")).select("node_id", "suggested_id", "best.*")
    place = F.row_number().over(Window.partitionBy("node_id").orderBy(F.desc("score"), "suggested_id"))
    return whole.withColumn("place", place).filter(F.col("place") <= k).select("node_id", "place", "suggested_id", "shared", "score")
