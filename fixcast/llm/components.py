"""Connected components of a graph given as an edge table, without collecting it.

Alternating star contraction: every node's larger neighbours are linked to its smallest
neighbour, then its smaller ones too, until all edges point at their component's
smallest node. Nodes with very many edges are only ever reduced by partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixcast.llm.text import stored


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours in ``edges (u, v)`` of each ``u`` to the least of them and ``u``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where(F.col("u") > F.col("v")) if larger_only else linked.where(F.col("u") != F.col("v")).unionByName(
        least.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)`` that has a smaller node in
    its component; ``component`` is the smallest one. Loops and repeated edges do no harm.
    """
    u, v = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    links = stored(edges.where(F.col("a") != F.col("b")).select(u, v).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stored(_star(both, larger_only=True).distinct())
        links = stored(_star(large, larger_only=False).distinct())
