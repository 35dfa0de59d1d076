"""Connected components of a link table, in Spark.

Alternates two local steps: every node hands its larger neighbours to its
smallest one, then every node hands its smaller neighbours to the smallest.
The links become stars around the smallest id of each component after a
number of steps that grows with the logarithm of the component's size. No
step holds a component in one task: minima are partial aggregates, and the
joins are plain ones, which adaptive execution splits at a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.tables import settle


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _star(pairs: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link what ``pairs`` holds of each ``u`` to the least of its neighbours;
    also returns those least neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    moved = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved, least


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of the links ``a``-``b``; a component
    is named by its smallest node. Nodes without a link to another are absent."""
    now = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    before = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large, _ = _star(both.where("v > u"), both)
        large = large.where("u != v").distinct()
        small, least = _star(large, large)
        stars = small.unionByName(least.select("u", F.col("least").alias("v"))).where("u != v").distinct()
        now = settle(stars, "components")
        state = _state(now)
        if state == before:
            break
        before = state
    names = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return names.unionByName(names.select(F.col("component").alias("node"), "component").distinct())
