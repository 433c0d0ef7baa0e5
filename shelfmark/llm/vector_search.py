"""Exact top-k search by inner product with KD-trees, one per shard.

Rows are dealt to shards of bounded size.  A shard's tree splits at medians and
keeps the tight box around each node's rows.  A query walks a tree best box
first: the box gives the largest score that any row in it can have, and the walk
ends when that is below the query's k-th score.  Each query first searches one
shard; the k-th score found there travels with it to all others, which need
to open only boxes that can still improve the result.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.corpus import read_table
from shelfmark.llm.vectors import is_finite, matrix
from shelfmark.session import materialize

_LEAF = 128


class BoxTree:
    """KD-tree over rows of numbers, with the bounds of every node's rows."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray) -> None:
        self.order = np.arange(len(rows))
        self.nodes: list[tuple[np.ndarray, np.ndarray, int, int, int]] = []  # low, high, first, last, right child
        self._build(rows, 0, len(rows))
        self.rows, self.ids = rows[self.order], ids[self.order]

    def _build(self, rows: np.ndarray, first: int, last: int) -> None:
        own = rows[self.order[first:last]]
        low, high = own.min(axis=0), own.max(axis=0)
        at = len(self.nodes)
        self.nodes.append((low, high, first, last, 0))
        if last - first > _LEAF and (high > low).any():
            axis, middle = int(np.argmax(high - low)), (last - first) // 2
            self.order[first:last] = self.order[first:last][np.argpartition(own[:, axis], middle)]
            self._build(rows, first, first + middle)
            self.nodes[at] = (low, high, first, last, len(self.nodes))
            self._build(rows, first + middle, last)

    def top(self, query: np.ndarray, own: int, k: int, floor: float) -> list[tuple[float, int]]:
        """The ``k`` best (score, id) not below ``floor``, other than ``own``; ties to smaller ids."""
        best: list[tuple[float, int]] = []
        positive, negative = np.maximum(query, 0), np.minimum(query, 0)
        agenda = [(-np.inf, 0)]
        while agenda:
            bound, at = heappop(agenda)
            if -bound < floor:
                break
            _, _, first, last, right = self.nodes[at]
            if right:
                for child in (at + 1, right):
                    low, high = self.nodes[child][:2]
                    most = float(positive @ high + negative @ low)
                    if most >= floor:
                        heappush(agenda, (-most, child))
                continue
            scores = self.rows[first:last] @ query
            near = np.flatnonzero((scores >= floor) & (self.ids[first:last] != own))
            if len(near):
                best += zip(scores[near].tolist(), self.ids[first:last][near].tolist())
                best = sorted(best, key=lambda x: (-x[0], x[1]))[:k]
                if len(best) == k:
                    floor = max(floor, best[-1][0])
        return best


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        asks = np.asarray(table["floor"].is_valid())
        rows, ids = matrix(table["vector"]), np.asarray(table["vec_id"])
        floors = np.asarray(table["floor"].fill_null(0.0))
        found: list[tuple[int, int, int]] = []
        if not asks.all():
            tree = BoxTree(rows[~asks], ids[~asks])
            for i in np.flatnonzero(asks):
                found += [(int(ids[i]), j, int(s)) for s, j in tree.top(rows[i], ids[i], k, floors[i])]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])
    return search


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 20_000,
                block_queries: int = 20_000) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query, exactly.

    Both tables have ``vec_id`` and ``vector`` (whole numbers; shorter vectors are
    filled up with zeros; scores are exact up to 2**53).  A row is no match for
    a query with its own ``vec_id``; rows that repeat an id are separate matches.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and a query with fewer candidates has fewer rows.
    """
    vectors, queries = (materialize(x.select("vec_id", "vector").where("vec_id is not null"))
                        for x in (vectors, queries.dropDuplicates(["vec_id"])))
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_queries))
    spot = F.xxhash64("vec_id")
    home = F.pmod(F.xxhash64(F.lit("home"), "vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(spot, F.lit(blocks)).cast("int")
    dealt = vectors.select("vec_id", "vector", F.lit(None).cast("double").alias("floor"),
                           F.pmod(spot, F.lit(shards)).cast("int").alias("shard"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def searched(asking: DataFrame) -> DataFrame:
        return (dealt.unionByName(asking).groupBy("shard", "block")
                .applyInArrow(_search(k), "query_id long, vec_id long, score long"))

    first = materialize(searched(queries.select(
        "vec_id", "vector", F.lit(float("-inf")).alias("floor"), home.alias("shard"), block.alias("block"))))
    if shards > 1:
        kth = (first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
               .where(F.col("n") >= k).select(F.col("query_id").alias("vec_id"), "least"))
        rest = (queries.join(kth, "vec_id", "left")
                .select("vec_id", "vector", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))).alias("floor"),
                        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), block.alias("block"))
                .where(F.col("shard") != home))
        first = first.unionByName(searched(rest))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Top five matches of every fiftieth row of ``embeddings`` among all rows.

    Components are turned into ``floor(256 * x)``.  Vectors that are null or hold
    null or non-finite components take no part.
    """
    whole = read_table(spark, folder, "embeddings").where(is_finite("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return top_matches(whole, whole.where("vec_id % 50 = 0"))
