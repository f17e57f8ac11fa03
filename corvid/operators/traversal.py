"""Breadth-first traversal of the directed co-appearance graph.

The edge table is stored once, as it is, without partitioning it by source: a hub node
holding a large share of all edges would otherwise sit in one task whenever it is in the
frontier.  Each round joins only the current frontier to the edges, removes nodes already
visited and stores the new frontier, so lineage stays one round deep and a lost executor
costs one round's work.  Frontiers are read back from Parquet and so have their true size:
Spark broadcasts a small one against a parallel scan of the edges, and otherwise shuffles both
sides, where adaptive execution splits a skewed hub.
Spark's driver receives only a count or two per round.  Per-round reports are computed afterwards from the
distances by plain aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.session import stored

VISITED_SCHEMA = "node_id long, distance int"


@dataclass
class Search:
    """Result of a breadth-first search: distances plus how many rounds ran."""

    distances: DataFrame
    rounds: int
    found_round: int | None


def prepare_edges(edges: DataFrame) -> DataFrame:
    """Edges written once to the shared checkpoint folder, in their input partitions."""
    return stored(edges.select("src", "dst"), "edges")


def expand_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """One hop: a row (dst, distance + 1) per edge leaving a frontier node, repeats kept."""
    return frontier.join(edges, frontier.node_id == edges.src).select(
        F.col("dst").alias("node_id"), (F.col("distance") + 1).cast("int").alias("distance")
    )


def breadth_first(edges: DataFrame, start: int, max_depth: int = 10, target: int | None = None,
                  prepared: bool = False) -> Search:
    """Shortest hop counts from ``start`` within ``max_depth``.

    With ``target`` the search stops after the first round in which an edge of the
    frontier reaches the target.  It always stops when the next frontier is empty.
    """
    spark: SparkSession = edges.sparkSession
    e = edges if prepared else prepare_edges(edges)
    into_target = e.filter(F.col("dst") == target) if target is not None else None
    frontier = spark.createDataFrame([(start, 0)], VISITED_SCHEMA)
    layers = [frontier]
    rounds = 0
    found = None
    for depth in range(1, max_depth + 1):
        rounds = depth
        reached = expand_frontier(e, frontier).select("node_id").distinct()
        visited = layers[0] if len(layers) == 1 else layers[0].unionByName(_union(layers[1:]))
        new = reached.join(visited, "node_id", "left_anti").withColumn("distance", F.lit(depth).cast("int"))
        new = stored(new, "frontier")
        if target is not None and target != start:
            # The target is unvisited until found, so an edge reaches it exactly when
            # it is among the newly reached nodes: one job gives both figures.
            size, hits = new.agg(F.count(F.lit(1)), F.count_if(F.col("node_id") == target)).first()
        else:
            size = new.count()
            hits = 0
            if into_target is not None:
                hits = frontier.join(into_target, frontier.node_id == into_target.src).count()
        if size:
            layers.append(new)
        if hits:
            found = depth
            break
        if not size:
            break
        frontier = new
    return Search(_union(layers), rounds, found)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def hop_distances(edges: DataFrame, start: int, max_depth: int = 10) -> DataFrame:
    return breadth_first(edges, start, max_depth).distances


def reach_by_depth(distances: DataFrame) -> DataFrame:
    """Nodes per distance and cumulative counts (at most max_depth + 1 rows)."""
    per = distances.groupBy("distance").agg(F.count(F.lit(1)).alias("nodes"))
    running = Window.orderBy("distance").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("distance", "nodes", F.sum("nodes").over(running).cast("long").alias("cumulative"))


def require_heads(heads: DataFrame, *nodes: int) -> None:
    """Fail unless every one of ``nodes`` heads a valid line."""
    present = {r[0] for r in heads.filter(F.col("node_id").isin(*nodes)).select("node_id").distinct().collect()}
    missing = [n for n in nodes if n not in present]
    if missing:
        raise ValueError(f"node(s) {missing} head no valid adjacency line")


def separation(edges: DataFrame, heads: DataFrame, names: DataFrame, start: int, target: int,
               max_depth: int = 10) -> DataFrame:
    """One row: whether/how far the target is from the start, with names and hit count.

    ``heads`` are the node ids heading a valid line; both ends must be among them.
    ``names`` maps node_id -> name (first listing).
    """
    spark = edges.sparkSession
    require_heads(heads, start, target)
    e = prepare_edges(edges)
    if start == target:
        distance, hit_count = 0, 0
    else:
        search = breadth_first(e, start, max_depth, target=target, prepared=True)
        distance = search.found_round
        hit_count = 0
        if distance is not None:
            before = search.distances.filter(F.col("distance") == distance - 1)
            hit_count = before.join(e, before.node_id == e.src).filter(F.col("dst") == target).count()
    ends = spark.createDataFrame(
        [(start, target, distance is not None, distance, hit_count)],
        "start_id long, target_id long, found boolean, distance int, hit_count long",
    )
    ends_names = names.filter(F.col("node_id").isin(start, target))
    sn = ends_names.select(F.col("node_id").alias("start_id"), F.col("name").alias("start_name"))
    tn = ends_names.select(F.col("node_id").alias("target_id"), F.col("name").alias("target_name"))
    return (
        ends.join(sn, "start_id", "left")
        .join(tn, "target_id", "left")
        .select("start_id", "start_name", "target_id", "target_name", "found", "distance", "hit_count")
    )


def traversal_profile(edges: DataFrame, heads: DataFrame, valid_lines: int, start: int, target: int,
                      max_depth: int = 10) -> DataFrame:
    """Per-round progress of the search for ``target`` from ``start``.

    Round r expands the nodes at distance r-1.  ``records`` adds the state rows of the
    round to the edges expanded: the valid lines in round 1, later the distinct ids that
    head a line or are already at a distance below r.
    """
    spark = edges.sparkSession
    e = prepare_edges(edges)
    search = breadth_first(e, start, max_depth, target=target, prepared=True)
    d = search.distances
    last = search.rounds
    frontier = d.filter(F.col("distance") < last).groupBy("distance").agg(F.count(F.lit(1)).alias("frontier_nodes"))
    expanded = (
        d.filter(F.col("distance") < last)
        .join(e, d.node_id == e.src)
        .groupBy("distance")
        .agg(
            F.count(F.lit(1)).alias("edges_expanded"),
            F.count_if(F.col("dst") == target).alias("hit_count"),
        )
    )
    heads_ids = heads.select("node_id").distinct()
    extra = d.join(heads_ids, "node_id", "left_anti").groupBy("distance").agg(F.count(F.lit(1)).alias("extra"))
    n_heads = heads_ids.count()
    rounds = spark.range(1, last + 1).select(F.col("id").cast("int").alias("round"))
    below = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    per_round = (
        rounds.join(frontier, F.col("round") == F.col("distance") + 1, "left").drop("distance")
        .join(expanded, F.col("round") == F.col("distance") + 1, "left").drop("distance")
        .join(extra, F.col("round") == F.col("distance") + 1, "left").drop("distance")
        .select(
            "round",
            F.coalesce("frontier_nodes", F.lit(0)).cast("long").alias("frontier_nodes"),
            F.coalesce("edges_expanded", F.lit(0)).cast("long").alias("edges_expanded"),
            F.coalesce("hit_count", F.lit(0)).cast("long").alias("hit_count"),
            F.coalesce(F.sum(F.coalesce("extra", F.lit(0))).over(below), F.lit(0)).alias("_extra_below"),
        )
    )
    state = F.when(F.col("round") == 1, F.lit(valid_lines)).otherwise(F.lit(n_heads) + F.col("_extra_below"))
    return per_round.select(
        "round",
        "frontier_nodes",
        "edges_expanded",
        (F.col("edges_expanded") + state).cast("long").alias("records"),
        "hit_count",
    ).orderBy("round")
