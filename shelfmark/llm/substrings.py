"""Remove passages that an earlier document also has, found by suffix order.

A byte goes if it lies in a 50-byte string that also starts in a document with a
smaller ``doc_id``.  Sorting the suffixes of a whole corpus in one place is out of
the question, so the corpus is first cut into short strings that can be sorted
apart.  Every 50-byte window has an anchor, the 20 bytes in it with the smallest
hash; equal windows have equal anchors.  A run of windows with one anchor is one
string, and all strings of an anchor go to the same bucket.

1. Documents are packed into pages, which are written once.
2. Pages name their anchors; buckets answer which ones occur more than once.
3. Pages send the strings of those anchors, each distinct one once.
4. Buckets sort the suffixes of their strings column by column: each round adds
   one symbol of every string to the collection's Burrows-Wheeler transform.
   Neighbours that share 50 bytes are equal windows, and the smallest document
   that has them goes back to the pages.
5. Pages cut out what earlier documents have.

An anchor that a large part of the corpus shares costs one entry per page, not one
per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.corpus import read_table
from shelfmark.llm.text_arrays import prefix_hashes, slices, span_hashes, text_bytes
from shelfmark.session import materialize

WINDOW = 50
_ANCHOR = 20
_RUN = 64  # most windows in one string
_PAGE_BYTES = 4 << 20
_BUCKET_BYTES = 12 << 20
_SORTED_AT_ONCE = 1 << 18
_ENTRY = np.dtype([("anchor", "<u8"), ("first", "<i8"), ("size", "u1")])
_ANSWER = np.dtype([("entry", "<u4"), ("window", "u1"), ("count", "u1"), ("first", "<i8")])


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: their starts, window counts and anchors."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    sums = prefix_hashes(data)
    at = np.arange(len(data) - _ANCHOR + 1)
    least = span_hashes(sums, at, at + _ANCHOR)
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    rest = WINDOW - _ANCHOR + 1 - 16
    least = np.minimum(least[:n], least[rest:rest + n])
    inside = np.ones(n + 1, dtype=bool)  # windows that do not cross a document's end
    for k in range(1, WINDOW):
        cut = bounds[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    inside[n] = False
    new = np.concatenate([[True], (least[1:] != least[:-1]) | ~inside[:n - 1]])
    starts = np.flatnonzero(new & inside[:n])
    edge = np.flatnonzero(np.concatenate([new | ~inside[:n], [True]]))
    counts = edge[np.searchsorted(edge, starts, "right")] - starts
    parts = -(-counts // _RUN)  # periodic text has long runs
    which = np.repeat(np.arange(len(starts)), parts)
    part = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
    return starts[which] + part * _RUN, np.minimum(counts[which] - part * _RUN, _RUN), least[starts[which]]


class Page:
    """Some whole documents, and the distinct strings of their windows."""

    def __init__(self, ids: bytes, sizes: bytes, text: bytes) -> None:
        self.ids = np.frombuffer(ids, np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(np.frombuffer(sizes, np.int64))])
        self.data = np.frombuffer(zstandard.decompress(text, max_output_size=max(1, int(self.bounds[-1]))), np.uint8)
        found, keys = [], []
        for a, b in slices(self.bounds):
            low, high = self.bounds[a], self.bounds[b]
            starts, counts, anchors = anchored_runs(self.data[low:high], self.bounds[a:b + 1] - low)
            if len(starts):
                sums = prefix_hashes(self.data[low:high])
                keys.append(span_hashes(sums, starts, starts + counts + WINDOW - 1) + anchors)
            found.append((starts + low, counts, anchors))
        self.starts, self.counts, self.anchors = (np.concatenate(x) for x in zip(*found)) if found else (
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        self.docs = np.searchsorted(self.bounds, self.starts, "right") - 1
        self.keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)

    def named(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors by bucket: anchors, whether the page has them twice, bucket bounds."""
        anchors, times = np.unique(self.anchors, return_counts=True)
        bucket = (anchors % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return anchors[order], times[order] > 1, np.searchsorted(bucket[order], np.arange(buckets + 1))

    def strings(self, shared: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strings of shared anchors: the distinct ones by bucket, each run's string, bucket bounds.

        A distinct string is given by one run that has it.
        """
        runs = np.flatnonzero(np.isin(self.anchors, shared))
        _, one, string = np.unique(self.keys[runs], return_index=True, return_inverse=True)
        bucket = (self.anchors[runs[one]] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        of_run = np.full(len(self.starts), -1)
        of_run[runs] = place[string]
        return runs[one[order]], of_run, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several spans, one after the other."""
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    return data[at]


def suffix_order(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of some strings in order: the string and the length of each.

    Round j adds to every string's sorted suffixes the one of length j.  The
    transform holds, for each suffix in order, the symbol before it; ranking these
    symbols gives the places of the new suffixes among all.
    """
    n = len(starts)
    owner, length = np.arange(n, dtype=np.int32), np.zeros(n, dtype=np.uint8)
    place = np.arange(n)  # of each string's longest suffix so far
    before = data[starts + sizes - 1] + np.uint8(1)  # 0: nothing stands before; UTF-8 has no byte 255
    for j in range(1, int(sizes.max(initial=0)) + 1):
        active = np.flatnonzero(sizes >= j)
        rank = np.empty(len(before), dtype=np.int64)
        rank[np.argsort(before, kind="stable")] = np.arange(len(before))
        ended = int((before == 0).sum())
        new = rank[place[active]] - ended + n
        total = len(before) + len(active)
        old = np.ones(total, dtype=bool)
        old[new] = False
        merged = []
        left = sizes[active] - j - 1
        symbol = np.where(left >= 0, data[starts[active] + np.maximum(left, 0)] + np.uint8(1), np.uint8(0))
        for was, now in ((before, symbol), (owner, active), (length, j)):
            out = np.empty(total, dtype=was.dtype)
            out[old], out[new] = was, now
            merged.append(out)
        before, owner, length = merged
        place[active] = new
    return owner, length


def earliest_windows(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every window of some strings, the smallest ``first`` of strings that have it.

    The result has the windows of each string in order, string by string.
    """
    sizes = counts + WINDOW - 1
    owner, length = suffix_order(data, starts, sizes)
    whole = length >= WINDOW
    owner, length = owner[whole], length[whole].astype(np.int64)
    begin = starts[owner] + sizes[owner] - length
    equal = np.ones(len(begin), dtype=bool)
    for k in range(WINDOW):  # common prefix with the suffix before
        symbol = data[begin + k]
        equal[1:] &= symbol[1:] == symbol[:-1]
    equal[:1] = False
    groups = np.flatnonzero(~equal)
    least = np.minimum.reduceat(first[owner], groups) if len(groups) else first[:0]
    offsets = np.cumsum(counts) - counts
    out = np.empty(int(counts.sum()), dtype=np.int64)
    out[offsets[owner] + sizes[owner] - length] = np.repeat(least, np.diff(np.append(groups, len(begin))))
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ids = np.asarray(batch.column("doc_id"))
        for a, b in slices(offsets, _PAGE_BYTES):
            text = zstandard.compress(data[offsets[a]:offsets[b]].tobytes(), 3)
            yield pa.RecordBatch.from_pylist([{
                "page": page, "bytes": int(offsets[b] - offsets[a]), "ids": ids[a:b].tobytes(),
                "sizes": np.diff(offsets[a:b + 1]).tobytes(), "text": text}], _PAGE)
            page += 1


_PAGE = pa.schema([("page", pa.int64()), ("bytes", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()),
                   ("text", pa.binary())])
_SENT = pa.schema([("bucket", pa.int32()), ("page", pa.int64()), ("sent", pa.binary())])
_SENT_DDL = "bucket int, page long, sent binary"


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Page]]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            yield row, Page(row["ids"], row["sizes"], row["text"])


def _by_bucket(row: dict, parts: list[bytes]) -> pa.RecordBatch:
    some = [b for b, part in enumerate(parts) if part]
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), pa.array([row["page"]] * len(some), pa.int64()),
         pa.array([parts[b] for b in some], pa.binary())], schema=_SENT)


def _name_anchors(buckets: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, page in _pages(batches):
            anchors, _, cut = page.named(buckets)
            short = np.ascontiguousarray((anchors // np.uint64(buckets)).view(np.uint8).reshape(-1, 8)[:, :5])
            yield _by_bucket(row, [short[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])])
    return name


def _find_shared(table: pa.Table) -> pa.Table:
    """Mark the anchors that several pages name."""
    sent = []
    for part in table["sent"]:
        short = np.frombuffer(part.as_buffer(), np.uint8).reshape(-1, 5)
        wide = np.zeros((len(short), 8), np.uint8)
        wide[:, :5] = short
        sent.append(wide.view(np.uint64).ravel())
    values = np.sort(np.concatenate(sent))
    several = np.unique(values[1:][values[1:] == values[:-1]])
    ends = np.append(several, np.iinfo(np.uint64).max)
    marks = pa.array([np.packbits(ends[np.searchsorted(several, x)] == x).tobytes() for x in sent], pa.binary())
    return pa.table([table["bucket"], table["page"], marks], schema=_SENT)


def _shared_anchors(row: dict, page: Page, buckets: int) -> np.ndarray:
    anchors, twice, cut = page.named(buckets)
    shared = twice.copy()
    for answer in row["marks"] or []:
        a, b = cut[answer["bucket"]], cut[answer["bucket"] + 1]
        shared[a:b] |= np.unpackbits(np.frombuffer(answer["sent"], np.uint8), count=b - a).astype(bool)
    return anchors[shared]


def _send_strings(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, page in _pages(batches):
            one, of_run, cut = page.strings(_shared_anchors(row, page, buckets), buckets)
            entries = np.zeros(len(one), _ENTRY)
            entries["anchor"], entries["size"] = page.anchors[one], page.counts[one]
            first = np.full(len(one), np.iinfo(np.int64).max)
            runs = np.flatnonzero(of_run >= 0)
            np.minimum.at(first, of_run[runs], page.ids[page.docs[runs]])
            entries["first"] = first
            parts = []
            for a, b in zip(cut[:-1], cut[1:]):
                text = _gather(page.data, page.starts[one[a:b]], page.counts[one[a:b]] + WINDOW - 1)
                parts.append(zstandard.compress(
                    np.uint32(b - a).tobytes() + entries[a:b].tobytes() + text.tobytes(), 3) if b > a else b"")
            yield _by_bucket(row, parts)
    return send


def _match(table: pa.Table) -> pa.Table:
    """The smallest document that has each window of a bucket's strings."""
    entries, texts, pages = [], [], []
    for i, part in enumerate(table["sent"]):
        raw = zstandard.decompress(part.as_py())
        n = int(np.frombuffer(raw, np.uint32, 1)[0])
        entries.append(np.frombuffer(raw, _ENTRY, n, 4))
        texts.append(np.frombuffer(raw, np.uint8, offset=4 + n * _ENTRY.itemsize))
        pages.append(np.full(n, i))
    entry, data, page = np.concatenate(entries), np.concatenate(texts), np.concatenate(pages)
    local = np.concatenate([np.arange(len(e)) for e in entries])
    del texts, entries
    counts = entry["size"].astype(np.int64)
    sizes = counts + WINDOW - 1
    starts = np.cumsum(sizes) - sizes
    # Equal strings need to be sorted once; the first document of all copies counts.
    keys = np.concatenate([span_hashes(prefix_hashes(data[starts[a]:starts[b - 1] + sizes[b - 1]]),
                                       starts[a:b] - starts[a], starts[a:b] - starts[a] + sizes[a:b])
                           for a, b in slices(np.append(starts, len(data)))])
    order = np.lexsort((keys, entry["anchor"]))
    anchor, key = entry["anchor"][order], keys[order]
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new = new_anchor | np.concatenate([[True], key[1:] != key[:-1]])
    heads = np.flatnonzero(new)
    string = np.empty(len(order), np.int64)
    string[order] = np.cumsum(new) - 1
    one = order[heads]
    first = np.minimum.reduceat(entry["first"][order], heads)
    group = (np.cumsum(new_anchor) - 1)[heads]
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    offsets = np.cumsum(counts[one]) - counts[one]
    least = np.repeat(first, counts[one])
    # Sort whole anchors together, in parts that fit a processor's cache.
    load = np.cumsum(sizes[one[several]]) // _SORTED_AT_ONCE
    ends = np.flatnonzero((np.diff(group[several], append=-1) != 0) & (np.diff(load, append=-1) != 0)) + 1
    done = 0
    for end in np.unique(np.append(ends, len(several))):
        part = several[done:end]
        if len(part):
            found = earliest_windows(data, starts[one[part]], counts[one[part]], first[part])
            least[_gather(np.arange(len(least)), offsets[part], counts[one[part]])] = found
        done = end
    # Answer in runs of windows with the same first document.
    size = counts
    flat = _gather(least, offsets[string], size)
    owner = np.repeat(np.arange(len(entry)), size)
    head = np.flatnonzero(np.concatenate([[True], (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])]))
    answers = np.zeros(len(head), _ANSWER)
    answers["entry"], answers["first"] = local[owner[head]], flat[head]
    answers["window"] = head - (np.cumsum(size) - size)[owner[head]]
    answers["count"] = np.diff(np.append(head, len(flat)))
    cut = np.searchsorted(page[owner[head]], np.arange(len(table) + 1))
    sent = pa.array([zstandard.compress(answers[a:b].tobytes(), 1) for a, b in zip(cut[:-1], cut[1:])], pa.binary())
    return pa.table([table["bucket"], table["page"], sent], schema=_SENT)


def _remove(buckets: int, whole_characters: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, page in _pages(batches):
            _, of_run, cut = page.strings(_shared_anchors(row, page, buckets), buckets)
            change = np.zeros(len(page.data) + 1, np.int32)
            found = [np.zeros(0, _ANSWER)]
            for answer in row["answers"] or []:
                part = np.frombuffer(zstandard.decompress(answer["sent"]), _ANSWER).copy()
                part["entry"] += np.uint32(cut[answer["bucket"]])
                found.append(part)
            answers = np.sort(np.concatenate(found), order="entry")
            runs = np.flatnonzero(of_run >= 0)
            low, high = (np.searchsorted(answers["entry"], of_run[runs], side) for side in ("left", "right"))
            which = _gather(np.arange(len(answers)), low, high - low)
            run = np.repeat(runs, high - low)
            earlier = answers["first"][which] < page.ids[page.docs[run]]
            answers, run = answers[which[earlier]], run[earlier]
            begin = page.starts[run] + answers["window"]
            np.add.at(change, begin, 1)
            np.add.at(change, begin + answers["count"] + WINDOW - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            out = []
            for doc, a, b in zip(page.ids.tolist(), page.bounds[:-1], page.bounds[1:]):
                cut_out = gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], cut_out, [False]]).astype(np.int8)))
                kept = page.data[a:b][~cut_out].tobytes()
                if whole_characters:
                    kept = kept.decode("utf-8", "ignore").encode()
                out.append((doc, int(b - a), edges.tolist(), kept))
            ids, sizes, spans, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.int64())),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])
    return remove


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Cut out of every text the passages that a document with a smaller id has.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Texts are UTF-8
    bytes; a null text is empty.  Returns one row per input row that has a
    ``doc_id``: ``doc_id``, ``n_bytes``, ``removed`` (bounds of the removed runs:
    start, end, start, end and so on) and ``kept`` (the other bytes).  What is
    removed depends on the input alone, not on what is left of other documents.
    Rows that repeat a ``doc_id`` do not shorten each other.  With
    ``whole_characters``, ``kept`` also loses what is left of a character cut in part.
    """
    pages = materialize(docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        _pack, "page long, bytes long, ids binary, sizes binary, text binary"))
    total = pages.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(4, -(-total // _BUCKET_BYTES))

    def collected(sent: DataFrame, name: str) -> DataFrame:
        return sent.groupBy("page").agg(F.collect_list(F.struct("bucket", "sent")).alias(name))

    marks = materialize(collected(pages.mapInArrow(_name_anchors(buckets), _SENT_DDL).groupBy("bucket")
                                  .applyInArrow(_find_shared, _SENT_DDL), "marks"))
    marked = pages.join(marks, "page", "left")
    answers = (marked.mapInArrow(_send_strings(buckets), _SENT_DDL).groupBy("bucket")
               .applyInArrow(_match, _SENT_DDL))
    return (marked.join(collected(answers, "answers"), "page", "left")
            .mapInArrow(_remove(buckets, whole_characters), "doc_id long, n_bytes long, removed array<long>, kept binary"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the whole ``documents`` table loses to earlier documents."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    ends = F.aggregate("removed", F.lit(0).cast("long"), lambda total, edge: edge - total)
    return cut.select("doc_id", "n_bytes", ends.alias("n_removed"),
                      (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the passages that earlier ones have.

    All documents stay, some with an empty text.  A character that loses a part of
    its bytes goes whole, and ``n_chars`` follows the text.  Of rows that repeat a
    ``doc_id`` one stays; rows without one stay as they are.
    """
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    left = remove_repeats(known, whole_characters=True).select("doc_id", F.col("kept").cast("string").alias("text"))
    cut = known.drop("text").join(left, "doc_id")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns).unionByName(docs.where("doc_id is null"))
