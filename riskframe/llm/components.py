"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another; a component is named by its smallest node.

    Links are rewired in turn to the smallest neighbour of the larger and of
    the smaller side until every node points at its component's smallest
    node. Each turn only needs minima per node, so a node with very many links
    is pre-aggregated in the tasks. Null ends and links to itself are ignored.
    """
    links = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        low = links.groupBy("a").agg(F.min("b").alias("m"))
        near = links.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(near.union(low.select("a", F.col("m").alias("b"))).distinct())
        last, state = state, _state(links)
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
