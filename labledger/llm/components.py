"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.llm.shared import cut_lineage


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node, the lowest of itself and its neighbours, dealt out anew so that a join can split a hot node."""
    return (edges.groupBy("node").agg(F.min("other").alias("low"))
            .select(F.col("node").alias("center"), F.least("node", "low").alias("low"))
            .repartition("center", "low"))


def _linked_to_lowest(edges: DataFrame) -> DataFrame:
    """Each (node, other) edge with the lowest neighbour of ``node``."""
    return edges.join(_lowest_neighbour(edges), F.col("node") == F.col("center"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (node, root) for every node that has a lower node in its component.

    ``root`` is the lowest node of the component; roots and isolated nodes have
    no row.  Edges may repeat and point either way; those with a null end or two
    equal ends are ignored.  Alternates two steps until nothing changes: link
    all higher neighbours of a node to its lowest neighbour, then all lower
    ones.  The number of steps grows with the logarithm of the graph's diameter,
    and the graph never has more edges than it began with.
    """
    current = (edges.where(F.col(left) != F.col(right))
               .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
               .distinct())
    current, before = cut_lineage(current), None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return current.select("node", F.col("other").alias("root"))
        before = state
        both = current.union(current.select("other", "node"))
        higher = (_linked_to_lowest(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        lower = _linked_to_lowest(higher)
        current = cut_lineage(
            lower.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
            .where("node > other").distinct())
