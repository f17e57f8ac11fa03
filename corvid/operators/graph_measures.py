"""Measures over the whole co-appearance graph: influence, clustering, cores and shortest chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from corvid.operators.passing import blocks_of, keep_links, pass_on
from corvid.operators.traversal import breadth_first, prepare_edges, require_heads
from corvid.session import stored


def influence(edges: DataFrame, nodes: DataFrame, follow: float = 0.85, tolerance: float = 1e-4,
              check_every: int = 4, max_rounds: int = 200) -> DataFrame:
    """(node_id, influence): PageRank over (src, dst) entries, where repeats count each time.

    A node passes on its influence in equal parts to its entries, one without entries to all
    nodes.  What all nodes get alike only scales the result, so the rounds leave it out and the
    sum is set to 1 at the end.  They end when one changes no value by more than ``tolerance`` of
    itself.  Parts are added up before the shuffle, so a hub doesn't fill one task.

    Rounds go further in the direction of the last two (Chebyshev's semi-iteration), which halves their number
    where most links are listed both ways.  Where long one-way circles make that slower, plain rounds, which
    shrink the error by ``follow`` at least, take over; this is judged every ``check_every`` rounds.
    """
    entries = stored(edges.groupBy("src").agg(F.count("*").alias("entries")), "entry-counts")
    shares = stored(edges.groupBy("src", "dst").agg(F.count("*").alias("times")).join(entries, "src").select(
        "src", "dst", (follow * F.col("times") / F.col("entries")).alias("share")), "influence-shares")
    # Starting from the sum that all nodes together will have saves most of the rounds.
    start = F.lit(1 / (1 - follow))
    ranks = stored(nodes.select("node_id").distinct().select("node_id", start.alias("weight"), start.alias("before")), "influence")
    further, plain, checked = 1.0, False, float("inf")
    for step in range(1, max_rounds + 1):
        passed = ranks.join(shares, ranks["node_id"] == shares["src"]).groupBy(F.col("dst").alias("node_id")).agg(F.sum(F.col("weight") * F.col("share")).alias("passed"))
        found = 1 + F.coalesce("passed", F.lit(0.0))
        ranks = stored(ranks.join(passed, "node_id", "left").select(
            "node_id", F.greatest(F.lit(1.0), F.col("before") + further * (found - F.col("before"))).alias("weight"),
            F.col("weight").alias("before"), found.alias("found")), "influence")
        change, total = ranks.agg(F.max(F.abs(F.col("found") - F.col("before")) / F.col("found")), F.sum("found")).first()
        if change is None or change <= tolerance:
            return ranks.select("node_id", (F.col("found") / F.lit(total)).alias("influence"))
        if step % check_every == 0:
            plain, checked = plain or change > follow ** check_every * checked, change
        further = 1.0 if plain else 1 / (1 - follow ** 2 * (further / 4 if step > 1 else 1 / 2))
    raise RuntimeError("influence did not converge")


def undirected_links(edges: DataFrame) -> DataFrame:
    """(u, v) with u < v of every linked pair; direction, repeats and self-loops don't matter."""
    return edges.filter("src <> dst").select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()


def triangles(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """(a, b, c) of every three nodes that are all linked, once each.

    Every link points from the node with fewer links to the one with more.  A triangle then has
    one node that points at both others, and even a hub points at few nodes (at most the root of
    twice the number of links), so no node forms all pairs of its neighbours.
    """
    u, v = (degrees.select(F.col("node_id").alias(end), F.struct("neighbors", "node_id").alias(f"of_{end}")) for end in ("u", "v"))
    low, high = F.least("of_u", "of_v"), F.greatest("of_u", "of_v")
    pointed = stored(links.join(u, "u").join(v, "v").select(low["node_id"].alias("a"), high["node_id"].alias("b"), high.alias("place")),
                     "pointed-links")
    second = pointed.select("a", F.col("b").alias("c"), F.col("place").alias("further"))
    closing = pointed.select(F.col("a").alias("b"), F.col("b").alias("c"))
    return pointed.join(second, "a").filter("place < further").select("a", "b", "c").join(closing, ["b", "c"])


def link_counts(links: DataFrame) -> DataFrame:
    """(node_id, neighbors) of every node with a link."""
    return links.select(F.explode(F.array("u", "v")).alias("node_id")).groupBy("node_id").agg(F.count("*").alias("neighbors"))


def clustering(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node_id, neighbors, triangles, clustering) of every node; direction, repeats and self-loops don't matter."""
    links = stored(undirected_links(edges), "links")
    degrees = stored(link_counts(links), "degrees")
    closed = triangles(links, degrees).select(F.explode(F.array("a", "b", "c")).alias("node_id")).groupBy("node_id").agg(F.count("*").alias("triangles"))
    pairs = F.col("neighbors") * (F.col("neighbors") - 1) / 2
    return (nodes.select("node_id").distinct().join(degrees, "node_id", "left").join(closed, "node_id", "left")
            .na.fill(0, ["neighbors", "triangles"])
            .select("node_id", "neighbors", "triangles", F.when(F.col("neighbors") > 1, F.col("triangles") / pairs).alias("clustering")))


def core_numbers(edges: DataFrame, nodes: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(node_id, core): the greatest k such that the node lies in a group whose members are each linked to k others of it.

    Every node starts from its number of links, an upper bound.  In each round it takes the greatest h for which
    h of its neighbours have at least h, until no value changes (Lü et al., 2016).  A node's neighbours are
    first counted per value, so a hub adds few rows to its window.
    """
    links = stored(undirected_links(edges), "links")
    cores = stored(link_counts(links).select("node_id", F.col("neighbors").alias("core"), blocks_of(F.col("neighbors")).alias("blocks")), "core-bounds")
    both = keep_links(links.union(links.select("v", "u")).toDF("node_id", "other"), "node_id", F.col("other"), cores)
    for _ in range(max_rounds):
        values = pass_on(cores.withColumn("value", F.col("core")), both, "node_id").groupBy(F.col("end").alias("node_id"), "value").agg(F.count("*").alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("node_id").orderBy(F.desc("value")))
        found = values.withColumn("h", F.least("value", at_least)).groupBy("node_id").agg(F.max("h").alias("h"))
        bounds = stored(found.join(cores.hint("shuffle_hash"), "node_id").select(
            "node_id", F.least("core", "h").alias("core"), "blocks", F.col("core").alias("before")), "core-bounds")
        cores = bounds.drop("before")
        if bounds.filter("core < before").isEmpty():
            both.unpersist()
            return nodes.select("node_id").distinct().join(cores, "node_id", "left").select("node_id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))
    raise RuntimeError("core numbers did not converge")


def _spread(links: DataFrame, nodes: DataFrame, words: list[str], measures: list[Column]) -> list[Row]:
    """``measures`` of ``nodes`` after each round in which their bits spread along ``links`` (node, end), until none is new to a node.

    The bits are in the columns ``words``.  Links stay where they are, only bits that were new in the last round
    travel, and they are merged before the shuffle.  The last round changes nothing.
    """
    listed = links.groupBy("node").agg(blocks_of(F.count("*")).alias("blocks"))
    new = [f"new_{w}" for w in words]
    grew = F.greatest(*(F.col(n) != 0 for n in new))
    nodes = stored(nodes.join(listed, "node", "left").na.fill(0, ["blocks"]).select("*", *(F.col(w).alias(n) for w, n in zip(words, new))), "spread-bits")
    others = [c for c in nodes.columns if c not in {*words, *new}]
    kept, found = keep_links(links, "node", F.col("end"), nodes), []
    while True:
        values = nodes.filter(grew).withColumn("value", F.struct(*new))
        passed = pass_on(values, kept, "node").groupBy(F.col("end").alias("node")).agg(*(F.bit_or(F.col("value")[n]).alias(f"passed_{n}") for n in new))
        came = [F.coalesce(f"passed_{n}", F.lit(0).cast("long")) for n in new]
        nodes = stored(nodes.drop(*new).join(passed.hint("shuffle_hash"), "node", "left").select(
            *others, *(F.col(w).bitwiseOR(c).alias(w) for w, c in zip(words, came)),
            *(c.bitwiseAND(F.bitwise_not(w)).alias(n) for w, n, c in zip(words, new, came))), "spread-bits")
        *measured, growing = nodes.agg(*measures, F.count_if(grew)).first()
        found.append(measured)
        if not growing:
            kept.unpersist()
            return found


def pairs_within(edges: DataFrame, nodes: DataFrame, words: int = 8) -> DataFrame:
    """(distance, pairs_within): about how many ordered pairs of nodes have a chain of at most that many edges.

    Every node keeps a sketch of the nodes it reaches (Flajolet and Martin, 1985), and takes in those of the nodes it lists, round
    by round.  A sketch has 2 * ``words`` bitmaps, in which every node sets one bit, each half as likely as the one before.
    Sketches of nodes that reach much the same are off in the same way, so their sum would be no better than one of
    them.  Hence the nodes that 64 * ``words`` of the nodes reach are also counted exactly, and the sum is corrected by
    what the sketches of these are off (a difference estimator).  Its standard error is 6 % / ``words`` * sqrt(1 + v^2), where v is
    the standard deviation of the numbers of nodes reached, divided by their mean.  If there are no more nodes than that, the result is exact.
    """
    def side(node: str, sketch: bool) -> Column:
        return F.struct(F.col(node).alias("node_id"), F.lit(sketch).alias("sketch"))

    spark, columns = edges.sparkSession, [f"w{i}" for i in range(words)]
    every = stored(nodes.select("node_id").dropna().distinct(), "nodes")
    counted = every.orderBy(F.xxhash64("node_id", F.lit("counted")), "node_id").limit(64 * words).collect()
    share = every.count() / max(len(counted), 1)
    places = spark.createDataFrame([(r["node_id"], i) for i, r in enumerate(counted)], "node_id long, place int")
    # Half of the nodes set the first bit of a bitmap, a quarter the second, and so on.
    chance = (F.pmod(F.xxhash64("node_id", F.lit("bit")), F.lit(1 << 48)) + 1) / F.lit(float(1 << 48))
    bit = F.pmod(F.xxhash64("node_id", F.lit("bitmap")), F.lit(2 * words)) * 32 + F.least(F.floor(-F.log2(chance)), F.lit(31))
    # Each node stands here twice: sketches travel against the links, marks of the counted nodes along them.
    starts = every.join(F.broadcast(places), "node_id", "left").select(F.col("place").isNotNull().alias("counted"), F.inline(F.array(
        F.struct(side("node_id", True).alias("node"), bit.cast("int").alias("at")), F.struct(side("node_id", False).alias("node"), F.col("place").alias("at"))))).select(
        "node", "counted", *(F.expr(f"if(at div 64 = {i}, shiftleft(1L, at % 64), 0L)").alias(w) for i, w in enumerate(columns)))
    links = stored(edges.filter("src <> dst").select("src", "dst").distinct(), "distinct-edges")
    both_ways = links.select(F.inline(F.array(
        F.struct(side("dst", True).alias("node"), side("src", True).alias("end")), F.struct(side("src", False).alias("node"), side("dst", False).alias("end")))))
    ones = sum((F.bit_count(w) for w in columns), F.lit(0))
    # With as many ones a bitmap, a sketch has seen about so many nodes.
    size = F.when(F.col("node.sketch"), F.floor(0.794 * 2 * words * F.pow(F.lit(2.0), ones / (2 * words))))
    measures = [F.sum(size), F.sum(F.when(F.col("counted"), size)), F.sum(F.when(~F.col("node.sketch"), ones))]
    totals: list[float] = []
    for sketched, of_counted, reached in _spread(both_ways, starts, columns, measures)[:-1]:
        total = sketched + share * (reached - len(counted) - of_counted)
        # One hop is one link, so the first number is known.
        totals.append(max(float(total), totals[-1]) if totals else float(links.count()))
    return spark.createDataFrame(list(enumerate(totals, 1)), "distance int, pairs_within double")


def shortest_chain(edges: DataFrame, heads: DataFrame, start: int, target: int, max_depth: int = 10) -> DataFrame:
    """(step, node_id): a shortest chain of edges from ``start`` to ``target``, both included.

    Of several it is the one with the smaller id where they first differ.  No rows if the target
    is further than ``max_depth`` edges away.  Spark's driver holds only the chain itself.
    """
    require_heads(heads, start, target)
    spark, chain = edges.sparkSession, [start]
    if start != target:
        e = prepare_edges(edges)
        search = breadth_first(e, start, max_depth, target=target, prepared=True)
        # Layer by layer from the target back: the nodes from which a shortest chain goes on.
        ahead = [spark.createDataFrame([(target,)], "node_id long")]
        for step in range((search.found_round or 0) - 1, 0, -1):
            into = e.join(ahead[-1], e["dst"] == ahead[-1]["node_id"], "left_semi").select(F.col("src").alias("node_id"))
            ahead.append(stored(search.distances.filter(F.col("distance") == step).select("node_id").join(into, "node_id", "left_semi"), "chain-layer"))
        for layer in reversed(ahead) if search.found_round else []:
            onward = e.filter(F.col("src") == chain[-1])
            chain.append(onward.join(layer, onward["dst"] == layer["node_id"], "left_semi").agg(F.min("dst")).first()[0])
        chain = chain if search.found_round else []
    return spark.createDataFrame(list(enumerate(chain)), "step int, node_id long")
