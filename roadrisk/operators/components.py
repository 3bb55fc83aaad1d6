"""Connected components of large graphs, by repeated star joins.

Every step links nodes to the smallest node they know of, first upwards
("large star"), then downwards ("small star").  The edges end up as one star
per component after about log(n) steps, also for long chains, and no task
holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.session import written


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for each node with an edge to another; ``component`` is its smallest reachable node.

    Edges have no direction and may repeat.  Edges with a null end, and loops,
    connect nothing.
    """
    star = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).filter(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v"))
    )
    star = written(star.distinct())
    before = None
    while True:
        state = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return star.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                star.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # the minima are written first, so that a join on a hub can be split where its edges are many
        least = written(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")))
        large = written(both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        lowest = written(large.groupBy("u").agg(F.min("v").alias("least")))
        small = large.join(lowest, "u").filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        star = written(small.unionByName(lowest.select("u", F.col("least").alias("v"))).distinct())
