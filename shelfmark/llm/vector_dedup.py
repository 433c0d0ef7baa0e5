"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has its own codebook; a pair of code words is a cell of a
product grid.  A vector is filed in the cell of its nearest words.  A partner in
another cell lies beyond the planes between that cell's words and all others, so
the distances to these planes tell how near the cell is.  A multi-sequence traversal
visits the cells of the grid nearest first, and all pairs that meet are verified.

The traversal stops at the distance that finds the wanted share of partners.  It is
measured on partners made for a sample of the vectors: each has exactly the least
similarity, which is hardest to find, and lies in the direction of another vector.  So it
does not matter how rare links are in the data.

A dense group has too many pairs to write down, so tasks return each vector's
number of links and a spanning forest of the links instead of the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.components import connected_components
from shelfmark.llm.corpus import read_table
from shelfmark.llm.vectors import is_finite, matrix
from shelfmark.session import materialize

_BLOCK = 8_000  # vectors of a cell, or visitors, that one task holds
_ROWS = 500  # visitors compared at a time


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow for very large components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(axis=1)[:, None] - 2 * rows @ words.T + (words ** 2).sum(axis=1)


def _codebook(rows: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    words = rows[np.random.default_rng(7).permutation(len(rows))[:size]].copy()
    for _ in range(rounds):
        nearest = _distances(rows, words).argmin(axis=1)
        for i in np.unique(nearest):
            words[i] = rows[nearest == i].mean(axis=0)
    return words


def _squared_gaps(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Lower bounds of the squared distance from each row to whatever is filed under each word.

    All that is filed under a word is at least as near to it as to any other word,
    so a row is at least as far from it as from the plane halfway between the two.
    """
    far, gaps = _distances(rows, words), np.zeros((len(rows), len(words)))
    for word, to_word in zip(words, far.T):
        apart = np.sqrt(((words - word) ** 2).sum(axis=1))
        gaps = np.maximum(gaps, np.where(apart > 1e-6, (far - to_word[:, None]) / (2 * np.maximum(apart, 1e-6)), 0))
    return gaps ** 2


@dataclass
class ProductGrid:
    """Codebooks of the two vector halves."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, size: int) -> ProductGrid:
        half = rows.shape[1] // 2
        return cls(_codebook(rows[:, :half], size), _codebook(rows[:, half:], size))

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half, width = self.left.shape[1], self.left.shape[1] + self.right.shape[1]
        rows = np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))[:, :width]
        return rows[:, :half], rows[:, half:]

    def home(self, rows: np.ndarray) -> np.ndarray:
        """The cell in which each row is filed."""
        left, right = self._halves(rows)
        return _distances(left, self.left).argmin(axis=1) * len(self.right) + _distances(right, self.right).argmin(axis=1)

    def gaps(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of unit rows to the parts of the left and of the right half."""
        left, right = self._halves(rows)
        return _squared_gaps(left, self.left), _squared_gaps(right, self.right)

    def stopping_distance(self, rows: np.ndarray, least: float, recall: float, trials: int = 20_000) -> float:
        """The squared distance within which ``recall`` of partners of cosine ``least`` are filed.

        No partner lies beyond ``2 - 2 * least``, which is where a recall of 1 stops.
        """
        bound = 2 - 2 * least + 1e-6  # room for rounding
        if recall >= 1:
            return bound
        draw, found = np.random.default_rng(5), []
        for _ in range(-(-trials // len(rows))):
            aside = rows[draw.permutation(len(rows))] + draw.normal(size=rows.shape) * 0.01
            aside = unit_rows(aside - (aside * rows).sum(axis=1)[:, None] * rows)
            home = self.home(least * rows + np.sqrt(1 - least ** 2) * aside)
            left, right = self.gaps(rows)
            at = np.arange(len(rows))
            found.append(left[at, home // len(self.right)] + right[at, home % len(self.right)])
        return min(bound, float(np.quantile(np.concatenate(found), recall)) + 1e-6)

    def nearest_cells(self, rows: np.ndarray, stop: float) -> tuple[np.ndarray, np.ndarray]:
        """Multi-sequence traversal: (row, cell) of all visits, each row's nearest cell first.

        Both halves' words are sorted by distance.  Every left word points to the nearest
        right word that it was not yet paired with; the best of these pairs is the next cell.
        """
        left, right = self.gaps(rows)
        left_order, right_order = left.argsort(axis=1, kind="stable"), right.argsort(axis=1, kind="stable")
        left = np.take_along_axis(left, left_order, axis=1)
        right = np.pad(np.take_along_axis(right, right_order, axis=1), ((0, 0), (0, 1)), constant_values=np.inf)
        paired, sums = np.zeros(left.shape, np.int64), left + right[:, :1]
        going, visits = np.arange(len(rows)), [np.zeros((2, 0), np.int64)]
        while len(going):
            word = sums[going].argmin(axis=1)
            near = sums[going, word] <= stop
            going, word = going[near], word[near]
            visits.append(np.stack([going, left_order[going, word] * len(self.right)
                                    + right_order[going, paired[going, word]]]))
            paired[going, word] += 1
            sums[going, word] = left[going, word] + right[going, paired[going, word]]
        row, cell = np.concatenate(visits, axis=1)
        order = np.argsort(row, kind="stable")
        return row[order], cell[order]


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that the links a-b lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _verify(least: float):
    """Links between a cell's own vectors and its visitors.

    Vectors of two cells meet once, and the link counts for both; those of one cell
    meet as visitor and as own vector in both orders, and it counts for the visitor.
    """
    def verify(table: pa.Table) -> pa.Table:
        visiting = np.asarray(table["visits"])
        ids, copies = np.asarray(table["id"]), np.asarray(table["copies"])
        guests, own = np.flatnonzero(visiting), np.flatnonzero(~visiting)
        if not len(guests) or not len(own):
            return pa.table({"id": ids[:0], "links": copies[:0], "root": ids[:0]})
        rows = unit_rows(matrix(table["vector"]))
        foreign = np.asarray(table["home"]) != np.asarray(table["cell"])
        links = np.zeros(len(ids), np.int64)
        # A vector can stand here twice, as its own cell's and as a visitor.
        known, node = np.unique(ids, return_inverse=True)
        label, others = np.arange(len(known)), np.ascontiguousarray(rows[own].T)
        for at in range(0, len(guests), _ROWS):
            some = guests[at:at + _ROWS]
            g, o = np.divmod(np.flatnonzero(rows[some] @ others >= least), len(own))
            g, o = some[g], own[o]
            apart = ids[g] != ids[o]
            g, o = g[apart], o[apart]
            if len(g):
                np.add.at(links, g, copies[o])
                both = foreign[g]
                np.add.at(links, o[both], copies[g[both]])
                label = _spanning(len(known), np.concatenate([node[g], np.arange(len(known))]),
                                  np.concatenate([node[o], label]))
        root = known[label][node]
        some = (links > 0) | (root != ids)
        return pa.table({"id": ids[some], "links": links[some], "root": root[some]})
    return verify


def near_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.99,
                 sample: int = 20_000, cell_rows: int = 4_000) -> DataFrame:
    """Link vectors of equal label whose cosine similarity is at least ``least``.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest ``vec_id`` that links lead to, its own
    included) and ``kept`` (whether that is its own).  Rows with a null ``vec_id`` or
    label, or a vector that is null, zero or not finite, link with nothing.
    The traversal goes as far as finds the share ``recall`` of links at the least
    similarity, and more of the closer ones; 1 finds every link.  Codebooks and this
    distance are fitted on at most ``sample`` vectors, for cells that hold about
    ``cell_rows`` vectors of the largest label; every vector is filed and searched.
    """
    vectors = materialize(vectors.select("vec_id", "embedding", "label"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding")
              & F.exists("embedding", lambda x: x != 0))
    classes = materialize(vectors.where(usable).groupBy("label", F.col("embedding").alias("vector"))
                          .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    if not largest:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    known = classes.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toArrow()
    size = int(np.clip(np.ceil(np.sqrt(largest / cell_rows)), 2, 1024))
    fitted = unit_rows(matrix(known["vector"]))
    grid = ProductGrid.fit(fitted, size)
    stop = grid.stopping_distance(fitted, least, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _ROWS):
                batch = whole.slice(at, _ROWS)
                rows = unit_rows(matrix(batch.column("vector")))
                home = grid.home(rows)
                row, cell = grid.nearest_cells(rows, stop)
                # Of two cells the one that stands first visits the other.
                visited = cell > home[row]
                row, cell = (np.concatenate(x) for x in ((np.arange(len(rows)), row[visited]), (home, cell[visited])))
                offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(rows)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(home.astype(np.int32)),
                     pa.ListArray.from_arrays(offsets, cell[np.argsort(row, kind="stable")].astype(np.int32))],
                    [*batch.schema.names, "home", "cells"])

    filed = materialize(classes.select("id", "label", "copies", "vector").mapInArrow(
        file, f"id long, label {classes.schema['label'].dataType.simpleString()}, copies long, vector {classes.schema['vector'].dataType.simpleString()}, home int, cells array<int>"))
    guests = filed.select("id", "label", "copies", "vector", "home", F.explode("cells").alias("cell"))
    # Cells with many vectors or visitors are cut into blocks, and blocks meet pairwise.
    own = filed.groupBy("label", F.col("home").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("own_blocks"))
    come = guests.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("guest_blocks"))
    blocks = materialize(own.join(come, ["label", "cell"]))  # lets Spark split a hot cell in the joins below
    spot, every = F.xxhash64("id"), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["label", "cell", "id", "copies", "vector", "home"]
    meeting = (guests.join(blocks, ["label", "cell"])
               .select(*columns, F.lit(True).alias("visits"), F.pmod(spot, "guest_blocks").alias("guest_block"),
                       every("own_blocks").alias("own_block"))
               .unionByName(filed.withColumn("cell", F.col("home")).join(blocks, ["label", "cell"])
                            .select(*columns, F.lit(False).alias("visits"), F.pmod(spot, "own_blocks").alias("own_block"),
                                    every("guest_blocks").alias("guest_block"))))
    found = materialize(meeting.groupBy("label", "cell", "own_block", "guest_block")
                        .applyInArrow(_verify(least), "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    results = (classes.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
               .select("label", F.col("vector").alias("embedding"), F.lit(True).alias("usable"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (vectors.withColumn("usable", usable).join(results, ["label", "embedding", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, folder, "embeddings"))
