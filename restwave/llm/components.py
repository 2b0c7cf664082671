"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restwave.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Both keep
    the components and end with each node linked to the smallest one. Each round
    is written to the shared folder, so lineage stays short.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    links = stored(links.where("node > other").distinct(), "components")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            return links.select("node", F.col("other").alias("component")).union(
                links.select("other", "other").distinct()
            )
        links = stored(link_smaller(link_larger(links)), "components")
        before = now


def link_larger(links: DataFrame) -> DataFrame:
    """Links from each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select("other", "node"))
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    return both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()


def link_smaller(links: DataFrame) -> DataFrame:
    """Links from each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    moved = links.join(smallest, "node").where("other > smallest").select("other", "smallest")
    return moved.union(smallest).toDF("node", "other").distinct()
