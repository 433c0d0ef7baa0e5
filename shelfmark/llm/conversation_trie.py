"""A trie of conversations: which openings are shared, and what sharing them saves.

Every conversation is a path of turns.  Sorted by path, a subtree of the trie is a
range of conversations, so the sorted order is cut at a few sampled splitter paths
and each shard scans its own range once.  A node whose subtree no splitter cuts is
finished there.  The others all lie on the splitters' own paths: this small
skeleton is known to every task, which adds up its part of each skeleton node, and
the parts are combined afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.corpus import read_table, stored

_DIGEST = 16
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
_PART = _NODE + ", skeleton long, parent_skeleton long"
_TYPES = [pa.int64()] * 7 + [pa.string(), pa.int64(), pa.int64()]


def rebuild_conversations(turns: DataFrame, family: int = 100, most_shared: int = 6) -> DataFrame:
    """Conversations as paths: ``conv_id``, ``path`` and ``sizes``.

    Each family of ``family`` consecutive ids shares the opening of its first one:
    a conversation starts with that one's first h turns (all, if it has fewer), and
    goes on with its own turns after its own first h, where h is the CRC-32 of the
    decimal id modulo ``most_shared``.  Turns are ordered by ``turn``, null first;
    turns with equal numbers are ordered by a digest of role and text.  A null role
    or text counts as empty; rows without ``conv_id`` are ignored.

    ``path`` joins a digest of 16 bytes for each turn, ``sizes`` has the texts'
    lengths in code points.  So a conversation of a million turns is a row of 20 MB.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    own = (turns.where("conv_id is not null")
           .select("conv_id", F.struct("turn", digest.alias("digest"), F.char_length(text).alias("size")).alias("t"))
           .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
           .select("conv_id", F.expr("transform(turns, t -> struct(t.digest, t.size))").alias("turns")))
    opening = (own.where(F.col("conv_id") % family == 0)
               .select(F.col("conv_id").alias("first"), F.slice("turns", 1, most_shared - 1).alias("opening")))
    taken = F.crc32(F.col("conv_id").cast("string")) % most_shared
    return (own.withColumns({"first": F.col("conv_id") - F.col("conv_id") % family, "h": taken.cast("int")})
            .join(opening, "first", "left")
            .select("conv_id", F.expr("concat(coalesce(slice(opening, 1, h), array()), "
                                      "slice(turns, h + 1, greatest(size(turns) - h, 0)))").alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                    F.col("turns.size").alias("sizes")))


@dataclass
class _Open:
    """A node whose subtree is being scanned."""

    size: int = 0
    first: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: Any = None  # SHA-256 of the members that end here
    children: list[list] = field(default_factory=list)

    def add(self, child: _Open) -> None:
        """Take over a finished child's subtree."""
        self.meet(child.first, child.n_convs)
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved

    def meet(self, conv_id: int, n_convs: int = 1) -> None:
        self.first = conv_id if self.first is None else min(self.first, conv_id)
        self.n_convs += n_convs

    def ends_sha256(self) -> str:
        return (self.ends or hashlib.sha256()).hexdigest()


class ShardScan:
    """Builds the trie of a shard's conversations, met in order of path and id.

    Only the nodes on the current path are open, with the finished children that
    still wait for their parent's smallest member.  A skeleton node's children don't
    wait: they name the skeleton node instead.  ``rows`` collects what is finished.
    """

    def __init__(self, skeleton: dict[bytes, int]) -> None:
        self.skeleton, self.rows = skeleton, []
        self.path, self.open = b"", [_Open()]

    def meet(self, conv_id: int, path: bytes, sizes: list[int]) -> None:
        depth, most = 0, min(len(path), len(self.path)) // _DIGEST
        if path == self.path:
            depth = most
        while depth < most and path[depth * _DIGEST:(depth + 1) * _DIGEST] == \
                self.path[depth * _DIGEST:(depth + 1) * _DIGEST]:
            depth += 1
        while len(self.open) > depth + 1:
            self.close()
        self.path = path
        self.open += [_Open(size) for size in sizes[depth:]]
        last = self.open[-1]
        last.meet(conv_id)
        if last.ends:
            last.ends.update(b",")
        last.ends = last.ends or hashlib.sha256()
        last.ends.update(str(conv_id).encode())

    def close(self) -> None:
        """Finish the deepest open node."""
        node, depth = self.open.pop(), len(self.open)
        index = self.skeleton.get(self.path[:depth * _DIGEST])
        ends = node.ends_sha256() if node.ends or index is None else None
        if index is not None:
            self.rows.append([node.first, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved,
                              ends, index, None])
            return  # its parent is in the skeleton too, and takes it over later
        node.n_leaves += not node.n_children
        node.saved += (node.n_convs - 1) * node.size
        for row in node.children:
            row[2] = node.first
        self.rows += node.children
        row = [node.first, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, ends, None, None]
        parent = self.open[-1]
        parent.add(node)
        above = self.skeleton.get(self.path[:(depth - 1) * _DIGEST])
        if above is None:
            parent.children.append(row)
        else:
            row[9] = above
            self.rows.append(row)

    def finish(self) -> None:
        while self.open:
            self.close()
        self.path, self.open = b"", [_Open()]


def skeleton_of(splitters: list[bytes]) -> dict[bytes, int]:
    """A number for each node on the splitters' paths, parents before children."""
    nodes = {s[:end] for s in splitters for end in range(0, len(s) + 1, _DIGEST)} | {b""}
    return {path: i for i, path in enumerate(sorted(nodes, key=lambda p: (len(p), p)))}


def combine_skeleton(parts: DataFrame, skeleton: dict[bytes, int], sizes: dict[bytes, int]) -> list[tuple]:
    """Finish the skeleton nodes from the sums of their parts, the deepest first."""
    sums = {r["skeleton"]: r for r in parts.groupBy("skeleton").agg(
        F.min("conv_id").alias("first"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"),
        F.max("ends_sha256").alias("ends")).collect()}
    nodes = {}
    for path, index in skeleton.items():
        part = sums.get(index)
        nodes[path] = _Open(sizes.get(path, 0)) if part is None else _Open(
            sizes.get(path, 0), part["first"], part["n_convs"], part["n_children"], part["n_leaves"], part["saved"])
    for path in reversed(list(skeleton)):
        node = nodes[path]
        node.n_leaves += not node.n_children
        node.saved += (node.n_convs - 1) * node.size
        if path:
            nodes[path[:-_DIGEST]].add(node)
    empty = hashlib.sha256().hexdigest()
    return [(node.first, len(path) // _DIGEST, nodes[path[:-_DIGEST]].first if path else None, node.n_convs,
             node.n_children, node.n_leaves, node.saved,
             (sums[index]["ends"] if index in sums else None) or empty, index)
            for path, index in skeleton.items() for node in (nodes[path],)]


def conversation_trie(paths: DataFrame, shards: int | None = None, sample: int = 50,
                      most_depth: int = 64) -> DataFrame:
    """Every distinct opening of some conversations, as a node of their trie.

    ``paths`` is what :func:`rebuild_conversations` returns.  A node is a distinct
    sequence of first turns, from the root without any; its members are the
    conversations that start with it.  Returns for each node ``conv_id`` (its
    smallest member), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``; null
    for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree), ``saved_tokens`` (what one copy of each shared turn
    saves in its subtree, in code points) and ``ends_sha256`` (SHA-256 of the ids of
    the members that end here, ascending, with commas between).  No conversations
    give no nodes; repeated ones are members each.

    ``shards`` defaults to the session's number of shuffle partitions.  Splitters
    come from ``sample`` conversations a shard and are cut after ``most_depth``
    turns, which bounds the skeleton.  Equal conversations meet in one shard, since
    the digest of their ids must see them in order; they pass through one by one.
    """
    spark = paths.sparkSession
    paths = stored(paths)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (paths.select("conv_id", F.substring("path", 1, most_depth * _DIGEST).alias("path"),
                          F.slice("sizes", 1, most_depth).alias("sizes"))
             .orderBy(F.xxhash64("conv_id"), "conv_id").limit(shards * sample).collect())
    if not found:
        return spark.createDataFrame([], _NODE)
    seen = {bytes(r["path"]): r["sizes"] for r in found}
    ordered = sorted(seen)
    splitters = sorted({ordered[i * len(ordered) // shards] for i in range(1, shards)} - {b""})
    skeleton = skeleton_of(splitters)
    lengths = {s[:end * _DIGEST]: seen[s][end - 1] for s in splitters for end in range(1, len(s) // _DIGEST + 1)}
    shared = spark.sparkContext.broadcast((splitters, skeleton))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = [bisect_right(shared.value[0], p) for p in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int32())],
                                             [*batch.schema.names, "shard"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, trie = None, ShardScan(shared.value[1])
        for batch in batches:
            for conv_id, path, sizes, now in zip(*(c.to_pylist() for c in batch.columns)):
                if now != shard and shard is not None:
                    trie.finish()
                shard = now
                trie.meet(conv_id, path, sizes)
            yield _rows(trie)
        if shard is not None:
            trie.finish()
            yield _rows(trie)

    placed = paths.mapInArrow(place, "conv_id long, path binary, sizes array<int>, shard int")
    nodes = stored(placed.repartition("shard").sortWithinPartitions("shard", "path", "conv_id").mapInArrow(scan, _PART))
    top = spark.createDataFrame(
        combine_skeleton(nodes.where("skeleton is not null"), skeleton, lengths), _NODE + ", skeleton long")
    parents = F.broadcast(top.selectExpr("skeleton parent_skeleton", "conv_id above"))
    names = [c.split()[0] for c in _NODE.split(", ")]
    return (nodes.where("skeleton is null").join(parents, "parent_skeleton", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
            .select(*names).unionByName(top.select(*names)))


def _rows(trie: ShardScan) -> pa.RecordBatch:
    columns = zip(*trie.rows) if trie.rows else [[]] * len(_TYPES)
    trie.rows = []
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)],
                                      [c.split()[0] for c in _PART.split(", ")])


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of the whole ``conversations`` table, rebuilt with shared openings."""
    return conversation_trie(rebuild_conversations(read_table(spark, folder, "conversations")))
