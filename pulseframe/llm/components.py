"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.tables import saved


def _smallest(pairs: DataFrame) -> DataFrame:
    """Per ``u`` its number of neighbours and the smallest of itself and them; written out so that the join back can split hot nodes."""
    return saved(pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"), F.count("*").alias("links")), "component-minima")


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the smallest node id reachable.

    Each round links every node's larger neighbours to its smallest one
    (large star), then every node's smaller neighbours likewise (small
    star).  Both keep connectivity and never gather a node's neighbours in
    one place: only a minimum per node is aggregated.  The rounds end when
    every component is one star around its smallest node.

    Links with a null end and self-links are ignored; repeated links count
    once; an empty table gives an empty result.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .filter("u > v and a is not null and b is not null").distinct(), "component-links")
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nodes = _smallest(both)
        if nodes.filter("m < u and links > 1").isEmpty():  # all others have one link, which leads to a smallest node
            return nodes.select(F.col("u").alias("node"), F.col("m").alias("component"))
        large = both.join(nodes, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(large.distinct(), "component-links")
        small = edges.join(_smallest(edges), "u")
        edges = saved(small.select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").filter("u > v").distinct(), "component-links")
    raise RuntimeError(f"components still change after {max_rounds} rounds")
