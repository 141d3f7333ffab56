"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.llm.common import stored


def _hang(links: DataFrame) -> DataFrame:
    """Each node's ``b`` linked to the smallest node around ``a`` instead of to ``a``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing moves: hang all larger neighbours of a
    node onto its smallest one, then all smaller neighbours.  Links never
    outnumber those given, and the rounds grow with the logarithm of the
    longest path.
    """
    links = stored(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        small = _hang(large)
        links = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()
