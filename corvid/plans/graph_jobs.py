"""Named jobs over the ``hero_links`` and ``hero_names`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import components as C
from corvid.operators import graph as G
from corvid.operators import graph_measures as M
from corvid.operators import traversal as T
from corvid.operators.communities import communities
from corvid.operators.mutual_reach import mutual_groups
from corvid.operators.suggestions import suggested_links
from corvid.sources.graph_lines import (
    adjacency_rejects,
    edges_of,
    name_rejects,
    parse_adjacency,
    parse_node_names,
)
from corvid.session import work_path
from corvid.sinks.files import write_parquet
from corvid.sources.tables import read_table

START = 84
TARGET = 14
MAX_DEPTH = 10
K = 10
FRONTIER = (84, 7, 31)
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_adjacency(read_table(spark, data_dir, "hero_links"))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_node_names(read_table(spark, data_dir, "hero_names"))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_of(_adjacency(spark, data_dir))


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id that heads a valid line or is listed on one; repeats kept."""
    adjacency = _adjacency(spark, data_dir)
    return adjacency.select("node_id").unionByName(edges_of(adjacency).select(F.col("dst").alias("node_id")))


def hero_name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _names(spark, data_dir)


def adjacency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid adjacency lines; the rejected ones are written aside with their line number."""
    write_parquet(adjacency_rejects(read_table(spark, data_dir, "hero_links")), work_path(spark, "adjacency-rejects"))
    return _adjacency(spark, data_dir)


def graph_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    links = adjacency_rejects(read_table(spark, data_dir, "hero_links"))
    names = name_rejects(read_table(spark, data_dir, "hero_names"))
    return links.unionByName(names)


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.node_degrees(_adjacency(spark, data_dir))


def most_connected_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.most_connected(_adjacency(spark, data_dir), _names(spark, data_dir))


def top_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.top_nodes(_adjacency(spark, data_dir), _names(spark, data_dir), K)


def bottom_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.bottom_nodes(_adjacency(spark, data_dir), _names(spark, data_dir), K)


def name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.name_nodes(_adjacency(spark, data_dir), _names(spark, data_dir))


def one_way_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.one_way_links(_edges(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.degree_quantiles(_adjacency(spark, data_dir), QUANTILES)


def frontier_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hop from a fixed set of hub nodes (a three-row frontier, broadcast)."""
    frontier = spark.createDataFrame([(n, 0) for n in FRONTIER], T.VISITED_SCHEMA)
    return T.expand_frontier(_edges(spark, data_dir), F.broadcast(frontier))


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hop_distances(_edges(spark, data_dir), START, MAX_DEPTH)


def reach_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.reach_by_depth(hop_distances(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    adjacency = _adjacency(spark, data_dir)
    return T.separation(
        edges_of(adjacency), adjacency.select("node_id"), G.first_names(_names(spark, data_dir)), START, TARGET, MAX_DEPTH
    )


def traversal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    adjacency = _adjacency(spark, data_dir)
    return T.traversal_profile(
        edges_of(adjacency), adjacency.select("node_id"), adjacency.count(), START, TARGET, MAX_DEPTH
    )


def hero_components(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    return C.connected_components(edges, _nodes(spark, data_dir))


def hero_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hero's influence: high when influential heroes list them."""
    ranked = M.influence(_edges(spark, data_dir), _nodes(spark, data_dir))
    return ranked.join(G.first_names(_names(spark, data_dir)), "node_id", "left").select("node_id", "name", "influence")


def hero_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a hero's neighbours are neighbours of each other."""
    return M.clustering(_edges(spark, data_dir), _nodes(spark, data_dir))


def hero_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each hero sits in a group whose members all appear with many others of it."""
    return M.core_numbers(_edges(spark, data_dir), _nodes(spark, data_dir))


def hero_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The circle of every hero: heroes who mostly appear with each other."""
    return communities(_edges(spark, data_dir), _nodes(spark, data_dir))


def hero_team_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hero the K heroes they never appeared with but share most companions with."""
    found = suggested_links(_edges(spark, data_dir), K)
    names = G.first_names(_names(spark, data_dir)).withColumnRenamed("node_id", "suggested_id")
    return found.join(names, "suggested_id", "left").select("node_id", "place", "suggested_id", "name", "shared", "score")


def hero_mutual_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of heroes who reach each other when links are only followed as they are listed."""
    return mutual_groups(_edges(spark, data_dir), _nodes(spark, data_dir))


def separation_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart heroes are as a whole: pairs within one hop, two hops and so on."""
    return M.pairs_within(_edges(spark, data_dir), _nodes(spark, data_dir))


def separation_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heroes on a shortest chain from START to TARGET."""
    adjacency = _adjacency(spark, data_dir)
    chain = M.shortest_chain(edges_of(adjacency), adjacency.select("node_id"), START, TARGET, MAX_DEPTH)
    return chain.join(G.first_names(_names(spark, data_dir)), "node_id", "left").select("step", "node_id", "name").orderBy("step")


NODE_DEGREES_SQL = """
WITH toks AS (
  SELECT line_no, regexp_extract_all(line, '\\S+') AS t FROM hero_links
), valid AS (
  SELECT line_no, t FROM toks
  WHERE len(t) > 0 AND len(list_filter(t, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0
)
SELECT CAST(t[1] AS BIGINT) AS node_id, CAST(sum(len(t) - 1) AS BIGINT) AS degree FROM valid GROUP BY 1
"""
