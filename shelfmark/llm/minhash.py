"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct five-word shingles.  Each set is hashed
once; the smallest hash in each of 128 ranges forms the signature, and an empty
range borrows from another one in an order that all documents share (optimal
densification).  Signatures are cut into bands, and documents that agree on a
band meet in a bucket.

A bucket links its members only to its smallest member, so a bucket of n
documents offers n - 1 pairs.  Pairs are confirmed on the full sets.  Where a
bucket still holds documents of several components, the members outside its
largest component are compared with those of other components, so no link is
lost to the choice of the first partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.components import connected_components
from shelfmark.llm.corpus import read_table, stored
from shelfmark.llm.text_arrays import mix, shingle_sets

_BINS = 128
_BAND = 4
_TOP = np.uint64(57)  # a hash's leading seven bits name its range


def _probes(attempts: int = 64) -> np.ndarray:
    """For every range, the ranges it borrows from, in order."""
    grid = np.arange(_BINS * attempts, dtype=np.uint64) + np.uint64(1 << 40)
    return (mix(grid) >> _TOP).astype(np.int64).reshape(_BINS, attempts)


_PROBES = _probes()
_PLACES = 1024  # of the parity sketch
_BIT_WORDS, _PARITY_WORDS = [f"s{i}" for i in range(4)], [f"p{i}" for i in range(_PLACES // 64)]
_MARKS = [*_BIT_WORDS, "most", *_PARITY_WORDS]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 128 values for each non-empty sorted set."""
    edges = np.arange(_BINS, dtype=np.uint64) << _TOP
    out = np.zeros((len(sets), _BINS), dtype=np.uint64)
    full = np.zeros((len(sets), _BINS), dtype=bool)
    for i, found in enumerate(sets):
        at = np.minimum(np.searchsorted(found, edges), len(found) - 1)
        out[i] = found[at]
        full[i] = out[i] >> _TOP == edges >> _TOP
    own = full.copy()
    for k in range(_PROBES.shape[1]):
        rows, bins = np.nonzero(~full)
        if not len(rows):
            return out
        source = _PROBES[bins, k]
        good = own[rows, source]
        out[rows[good], bins[good]] = out[rows[good], source[good]]
        full[rows[good], bins[good]] = True
    rows, bins = np.nonzero(~full)  # a set so small that no probe met it: its first value
    out[rows, bins] = np.array([s[0] for s in sets], dtype=np.uint64)[rows] if len(rows) else 0
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """32 bucket keys for each signature; a band's number is part of its key."""
    bands = signature.reshape(len(signature), _BINS // _BAND, _BAND)
    key = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(_BAND):
        key = mix(key + bands[:, :, k])
    return key.view(np.int64)


def bit_sketches(signature: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Two bits of every signature value in four words, then a mismatch bound.

    Sets at least as similar as ``similarity`` differ in fewer positions than
    the bound, by four standard deviations of what the set's filled ranges let
    expect.  Small sets fill few ranges; their bound excludes nothing.
    """
    bits = ((signature >> np.uint64(5)) & np.uint64(3)).reshape(len(signature), 4, 32)
    words = (bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
    filled = _BINS * (1 - np.exp(-sizes / _BINS))
    share = 0.75 * (1 - similarity + 4 * np.sqrt(similarity * (1 - similarity) / filled))
    return np.column_stack([words.view(np.int64), np.ceil(_BINS * share).astype(np.int64)])


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """Words of bits: how many values of a set fall on each of 1024 places, odd or even.

    A value that only one of two sets has changes one bit, so two sketches never
    differ in more bits than the sets differ in values.
    """
    counts = np.bincount((found & np.uint64(_PLACES - 1)).astype(np.int64), minlength=_PLACES)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _may_link(a: str, b: str, size_a: str, size_b: str, percent: int) -> str:
    """SQL: whether sizes and sketches of two sets allow a similarity of ``percent``.

    Sets with a Jaccard similarity of s differ in at most (1 - s) / (1 + s) of
    their summed sizes.  That bound and the one on sizes are exact; they decide
    for small sets, and the bit sketches for large ones.
    """
    differ = " + ".join(
        f"bit_count((({a}{w} ^ {b}{w}) | shiftrightunsigned({a}{w} ^ {b}{w}, 1)) & 6148914691236517205L)"
        for w in _BIT_WORDS)
    odd = " + ".join(f"bit_count({a}{w} ^ {b}{w})" for w in _PARITY_WORDS)
    return (f"100 * least({size_a}, {size_b}) >= {percent} * greatest({size_a}, {size_b})"
            f" and {100 + percent} * ({odd}) <= {100 - percent} * ({size_a} + {size_b})"
            f" and {differ} <= greatest({a}most, {b}most)")


def _sketcher(similarity: float):
    return lambda batches: _sketch(batches, similarity)


def _sketch(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        whole = np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
        keys = np.zeros((len(sets), _BINS // _BAND), dtype=np.int64)
        marks = np.zeros((len(sets), len(_MARKS)), dtype=np.int64)
        some = np.flatnonzero(sizes)
        if len(some):
            signature = signatures([sets[i] for i in some])
            keys[some] = band_keys(signature)
            marks[some, :5] = bit_sketches(signature, sizes[some], similarity)
            marks[some, 5:] = [parity_sketch(sets[i]) for i in some]
        lengths = np.where(sizes > 0, keys.shape[1], 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(whole.view(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                                      pa.array(keys[some].ravel())),
             *(pa.array(np.ascontiguousarray(x)) for x in marks.T)],
            ["doc_id", "n_shingles", "set_id", "bands", *_MARKS])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                if len(x) > len(y):
                    x, y = y, x
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def _linked(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = (docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .mapInArrow(_full_sets, "doc_id long, shingles binary"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .mapInArrow(_confirm(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links lead to, its own included) and ``kept`` (whether that
    is the row's own).  A null, empty or blank text has no shingles and links
    with nothing.  Rows that repeat a ``doc_id`` are each returned.  A row
    without a ``doc_id`` links with nothing, has a null component and is kept.
    """
    docs = docs.select("doc_id", "text")
    sketched = stored(docs.mapInArrow(
        _sketcher(percent / 100), "doc_id long, n_shingles long, set_id long, bands array<long>, "
        + ", ".join(f"{m} long" for m in _MARKS)))
    classes = (sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_id", "n_shingles")
               .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"),
                    *(F.max(m).alias(m) for m in _MARKS)))
    members = classes.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))

    hubs = (members.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("_last"))
            .where("hub <> _last").drop("_last"))
    shared = stored(members.join(hubs, "bucket"))
    stars = shared.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_linked(docs, stars, percent))
    groups = connected_components(links)

    # Buckets that still hold several components: compare across them, but only
    # sets whose sizes and bit sketches allow the similarity, and each pair only in
    # the first bucket that it shares.
    placed = (shared.join(groups, shared["id"] == groups["node"], "left")
              .select("bucket", "id", "n", F.coalesce("component", "id").alias("component")))
    placed = stored(placed)
    sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    main = (sizes.groupBy("bucket").agg(F.max(F.struct("size", "component"))["component"].alias("main"),
                                        F.count(F.lit(1)).alias("parts"))
            .where("parts > 1").drop("parts"))
    split = stored(placed.join(main, "bucket").join(classes.select("id", "bands", *_MARKS), "id"))
    outer = split.where("component <> main").select(
        "bucket", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("component_a"),
        F.col("bands").alias("bands_a"), *(F.col(m).alias(f"a_{m}") for m in _MARKS))
    across = (outer.join(split, "bucket")
              .where("component_a <> component and (component = main or a < id)")
              .where(_may_link("a_", "", "n_a", "n", percent))
              .where("array_intersect(bands_a, bands)[0] = bucket")
              .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
              .join(stars, ["a", "b"], "left_anti"))
    more = stored(_linked(docs, across, percent))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    of_set = (classes.select("set_id", "n_shingles", "id")
              .join(groups, F.col("id") == F.col("node"), "left")
              .select("set_id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    return (sketched.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_id")).alias("set_id"))
            .join(of_set, ["set_id", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near copies: the smallest ``doc_id`` of each group stays.

    Of rows that repeat a ``doc_id`` one stays; rows without one all stay.
    """
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id")
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")))
