"""Connected components of a graph of any size, computed with iterative joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainfeed.llm.frames import join_lookup


def find_component_roots(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Given edges ``high > low``, map each ``node`` to its component's smallest node, ``root``.

    Roots themselves get no row. In each iteration, every node takes its smallest neighbour as its
    parent and then shortcuts to its grandparent, while the other edges move to their endpoints'
    parents. Path lengths halve, so few iterations are needed (Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components", 2019). ``checkpoint`` materialises a DataFrame,
    which truncates the lineage after each iteration.
    """
    while True:
        parents = checkpoint(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        joined = join_lookup(edges, parents.toDF("high", "above_high"), ["high"])
        joined = join_lookup(joined, parents.toDF("low", "above_low"), ["low"], "left")
        joined = joined.withColumn("to_parent", F.col("low") == F.col("above_high"))
        if joined.filter("NOT to_parent OR above_low IS NOT NULL").isEmpty():
            return parents
        endpoints = F.expr("if(to_parent, high, above_high)"), F.coalesce(
            "above_low", "low"
        )
        next_edges = joined.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
        edges = checkpoint(next_edges.filter("high > low").distinct())
