"""Passing values along the same links again and again, without moving the links.

Links are packed into one row per node, dealt out once, and kept on the disks of the executors.  In each
round only the nodes' values travel to them, and what comes out is added up before it travels on.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINKS_PER_BLOCK = 1 << 14


def blocks_of(links: Column) -> Column:
    """How many blocks a node with so many links has."""
    return F.ceil(links / LINKS_PER_BLOCK).cast("int")


def keep_links(links: DataFrame, node: str, end: Column, nodes: DataFrame | None = None) -> DataFrame:
    """(node, ends) of the links of every node, kept until ``unpersist``.

    With ``nodes``, (node, blocks) of all that have links, a hub's are cut into blocks (node, block, ends), so
    that no task gets them all.
    """
    keys, links = [node], links.withColumn("end", end)
    if nodes is not None:
        keys = [node, "block"]
        links = links.join(nodes.select(node, "blocks"), node).withColumn("block", F.pmod(F.xxhash64("end"), F.col("blocks")).cast("int"))
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.select(*keys, "end").repartition(parts, *keys).groupBy(*keys).agg(F.collect_list("end").alias("ends")).persist(StorageLevel.DISK_ONLY)


def pass_on(values: DataFrame, kept: DataFrame, node: str) -> DataFrame:
    """(value, end) for every link of the nodes in ``values``: (node, value), and blocks if the links are cut into some."""
    keys = [c for c in kept.columns if c != "ends"]
    if "block" in keys:
        values = values.filter("blocks > 0").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # A broadcast would take the values of all nodes through Spark's driver in every round.
    return kept.join(values.select(*keys, "value").hint("shuffle_hash"), keys).select("value", F.explode("ends").alias("end"))
