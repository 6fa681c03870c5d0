"""Connected components by contraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow.sources.scratch import stored


def connected_components(edges: DataFrame, group: Sequence[str], src: str, dst: str) -> DataFrame:
    """Connected components within each ``group``: ``(*group, node, component)``, component being its smallest node.

    Every round each node joins its neighbour of the lowest random priority, and the graph is contracted. A round
    leaves a fraction of the nodes whatever the shape, so a chain of thousands takes about as many rounds as a star.
    Edges with a null end are ignored; a node linked only with itself is its own component.
    """
    group = list(group)
    e = edges.select(*group, F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null").distinct()
    e = stored(e)
    nodes = stored(e.select(*group, F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")))
    e = e.where("a <> b")
    while not e.isEmpty():
        ranked = lambda c: F.struct(F.xxhash64(c), F.col(c))
        both = e.unionByName(e.select(*group, F.col("b").alias("a"), F.col("a").alias("b")))
        joins = both.groupBy(*group, "a").agg(F.min(ranked("b")).alias("near"), F.min(ranked("a")).alias("own"))
        joins = stored(joins.select(*group, F.col("a").alias("root"), F.when(F.col("near") < F.col("own"), F.col("near")["b"]).otherwise(F.col("a")).alias("to")))
        to = lambda side: joins.select(*group, F.col("root").alias(side), F.col("to").alias(f"{side}_to"))
        e = stored(e.join(to("a"), [*group, "a"]).join(to("b"), [*group, "b"]).where("a_to <> b_to").select(*group, F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct())
        nodes = stored(nodes.join(joins, [*group, "root"], "left").select(*group, "node", F.coalesce("to", "root").alias("root")))
    least = nodes.groupBy(*group, "root").agg(F.min("node").alias("component"))
    return nodes.join(least, [*group, "root"]).select(*group, "node", "component")
