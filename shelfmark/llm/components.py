"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.corpus import stored



def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a``, ``b``): ``node``, ``component``.

    ``component`` is the smallest node that links lead to.  Rounds alternate
    two steps until nothing changes: every node hands its smallest neighbour
    to its larger neighbours, then to its smaller ones.  Each step is an
    aggregate and a join, linear in the edges, so a node with very many
    neighbours is never gathered in one place; the number of rounds grows with
    the logarithm of the longest path.  Nodes without an edge do not appear.
    """
    down = stored(edges.where("a <> b")
                       .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (down.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
                    .unionByName(down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        before = state
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        large = stored(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))))
        down = stored(small.distinct())
