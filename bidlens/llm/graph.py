"""Connected components of a graph that Spark holds as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is joined with: columns node and component.

    ``edges`` has two columns of one sortable type; direction, repeats, loops and edges with a null end
    don't matter, and nodes without an edge are not in the result. Each pass hangs the neighbours of
    every node on the smallest of them, first the larger ones, then the smaller ones, until only stars
    are left. A pass shuffles the edges and aggregates before each shuffle, so a node with very many
    neighbours is no burden, and the passes needed grow with the logarithm of the nodes.
    """
    a, b = edges.columns
    now = (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
           .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    seen = None
    while True:
        both = now.union(now.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("root").alias("lo"))
        large = large.distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = large.join(least, "hi").select(F.explode(F.array(
            F.struct(F.col("hi"), F.col("root").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("e")).select("e.*")
        now = small.where("hi != lo").distinct().checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return now.toDF("node", "component").union(now.select("lo", "lo").distinct())
