"""Spelling variants: words that one edit turns into a more frequent word.

Words one inserted, deleted or replaced character apart agree everywhere else.
So the place of the edit is cut into windows, and for each window words meet
only where they agree on all that lies outside it.  Such a group is a sorted
list whose neighbours share prefixes.  Every word is compared with the list one
character at a time: a row of the edit matrix, three cells around its diagonal,
belongs to a shared prefix and serves all words that have it, and once no cell
is within one edit, every word with that prefix is skipped.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.corpus import read_table, stored

_NEAR = "word string, n long, n_near long, form_n long, form string"
_NONE = np.iinfo(np.int64).max


def count_words(docs: DataFrame, min_length: int = 5, typo_every: int = 97) -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs: ``word``, ``n``.

    A word is an unbroken run of the letters A-Z, a-z and U+00C0 to U+00FF, with
    only A-Z in lower case.  Made typing errors let the search be measured on clean
    text: where ``typo_every`` divides the CRC-32 of ``<doc_id>:<run>``, that run
    loses the letter at the checksum's remainder by its length, in the whole
    document.  Reads ``doc_id`` and ``text``; null texts have no words, and a null
    id counts as an empty one.
    """
    runs = re.compile(rb"[A-Za-z\xc0-\xff]{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                # Latin-1 holds every letter of a run in one byte, and its lower() changes only A-Z.
                letters = (text.as_py() or "").encode("latin-1", "replace").lower()
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, times in Counter(runs.findall(letters)).items():
                    mark = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                    if mark % typo_every == 0:
                        at = mark % len(run)
                        run = run[:at] + run[at + 1:]
                        if len(run) < min_length:
                            continue
                    total[run] += times
            if len(total) > 500_000:
                yield _counts(total)
                total.clear()
        yield _counts(total)

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counts(total: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([w.decode("latin-1") for w in total], pa.string()), pa.array(list(total.values()), pa.int64())],
        ["word", "n"])


def _outside() -> list[Column]:
    """What words of a group share: the letters before and after the window."""
    before = F.expr("substring(word, 1, low)")
    after = F.expr("right(word, greatest(0, shorter - high))")
    return [F.col("shorter"), F.col("low"), F.col("high"), before, after]


def edit_windows(words: DataFrame, min_length: int, most: int) -> DataFrame:
    """Every word with each window in which an edit may lie.

    ``shorter`` is the length of the shorter word of a pair, so a word stands with
    words of its own length and one letter more, and again as the longer word.
    ``low`` and ``high`` bound the number of letters that the two have in common
    before the edit.  Groups of more than ``most`` words are cut into windows half
    as wide, down to a single place, where few words can agree on all the rest.
    """
    whole = (words.withColumn("shorter", F.explode(F.expr("array(length(word), length(word) - 1)")))
             .where(F.col("shorter") >= min_length)
             .withColumns({"low": F.lit(0), "high": F.col("shorter") + 1}))
    rows, done = _halved(whole), None
    while True:
        large = (rows.where("high - low > 1").groupBy(F.xxhash64(*_outside()).alias("group")).count()
                 .where(F.col("count") > most).select("group"))
        large = stored(large)
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        group = F.xxhash64(*_outside()) == large["group"]
        small = rows.join(large, group, "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = stored(_halved(rows.join(large, group, "left_semi")))


def _halved(rows: DataFrame) -> DataFrame:
    middle = "(low + high) div 2"
    half = F.explode(F.expr(f"array(struct(low, {middle} as high), struct({middle} as low, high))"))
    return (rows.withColumn("half", half)
            .withColumns({"low": F.col("half.low").cast("int"), "high": F.col("half.high").cast("int")}).drop("half"))


def _search(rows: np.ndarray, shared: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) of a sorted list that are one edit apart.

    ``rows`` holds a word in each row, padded with zeros; words of a group agree in
    the first ``shared`` letters.  All queries go through the list side by side.
    """
    n, width = rows.shape
    inner = np.pad(rows[:, shared:], ((0, 0), (1, 2)))
    length = (rows[:, shared:] != 0).sum(axis=1)
    unlike = rows[1:] != rows[:-1]
    common = np.concatenate([[-1], np.where(unlike.any(axis=1), unlike.argmax(axis=1), width)])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    # A node is a prefix that rows share, named by the first of them; ``index`` numbers a depth's nodes.
    heads = np.flatnonzero(common < shared)
    index = np.cumsum(common < shared) - 1
    query, node = queries, heads[index[queries]]
    cells = np.tile(np.array([[2], [0], [1]], np.int8), len(queries))
    for depth in range(width - shared + 1):
        ends = length[node] == depth
        gap = length[query] - depth + 1
        hit = np.flatnonzero(ends & (gap >= 0) & (gap <= 2))
        hit = hit[cells[gap[hit], hit] == 1]
        found.append((query[hit], node[hit]))
        if depth == width - shared:
            break
        after = np.append(heads, n)[index[node] + 1]
        starts = common < shared + depth + 1
        heads, index = np.flatnonzero(starts), np.cumsum(starts) - 1
        first, last = index[node], index[after - 1] + 1
        times = last - first
        parent = np.repeat(np.arange(len(node)), times)
        child = heads[np.arange(len(parent)) - np.repeat(np.cumsum(times) - times - first, times)]
        letter, asked = inner[child, depth + 1], query[parent]
        left, here, right = cells[:, parent]
        new_left = np.minimum(left + (inner[asked, depth] != letter), here + 1)
        new_here = np.minimum(np.minimum(here + (inner[asked, depth + 1] != letter), new_left + 1), right + 1)
        new_right = np.minimum(right + (inner[asked, depth + 2] != letter), new_here + 1)
        alive = np.flatnonzero((np.minimum(np.minimum(new_left, new_here), new_right) <= 1) & (letter != 0))
        query, node = asked[alive], child[alive]
        cells = np.stack([new_left[alive], new_here[alive], new_right[alive]]).astype(np.int8)
        if not len(query):
            break
    return np.concatenate([q for q, _ in found]), np.concatenate([c for _, c in found])


def near_words(words: list[bytes], n: np.ndarray, shorter: int, low: int, high: int,
               block: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how many others are one edit away within the window, and which of them is most frequent.

    All words have ``shorter`` letters or one more.  The second array holds places
    in ``words``, or -1; ties go to the first word in code-point order.
    """
    letters = np.array(words, dtype=f"S{shorter + 1}").view(np.uint8).reshape(len(words), shorter + 1)
    long, after = letters[:, -1] != 0, max(0, shorter - high)
    # The letters outside the window come first, then those within.
    place = np.arange(shorter + 1)
    inside = (place >= low) & (place < shorter + 1 - after)
    moved = letters[:, np.concatenate([place[:low], place[shorter + 1 - after:], place[inside]])]
    short = np.concatenate([place[:low], place[shorter - after:shorter], place[low:shorter - after], place[shorter:]])
    moved[~long] = letters[~long][:, short]
    order = np.argsort(np.ascontiguousarray(moved).view(f"S{shorter + 1}").ravel(), kind="stable")
    moved, long = moved[order], long[order]
    rank = np.empty(len(words), np.int64)
    by_count = np.lexsort((letters.view(f"S{shorter + 1}").ravel(), -n))
    rank[by_count] = np.arange(len(words))
    rank = rank[order]
    times, best = np.zeros(len(words), np.int64), np.full(len(words), _NONE)
    queries = np.flatnonzero(~long)
    for at in range(0, len(queries), block):
        one, two = _search(moved, low + after, queries[at:at + block])
        unlike = moved[one, low + after:] != moved[two, low + after:]
        here = unlike.argmax(axis=1) < high - low  # else the pair belongs to a later window
        one, two = one[here], two[here]
        back = long[two]  # pairs of equal length are found from both sides
        one, two = np.concatenate([one, two[back]]), np.concatenate([two, one[back]])
        times += np.bincount(one, minlength=len(words))
        np.minimum.at(best, one, rank[two])
    out_times, out_best = np.empty_like(times), np.empty_like(best)
    out_times[order] = times
    out_best[order] = np.where(best == _NONE, -1, by_count[np.minimum(best, len(words) - 1)])
    return out_times, out_best


def _near_in_bucket(table: pa.Table) -> pa.Table:
    kinds = np.stack([table.column(c).to_numpy() for c in ("shorter", "low", "high")], axis=1)
    words = [w.encode("latin-1") for w in table.column("word").to_pylist()]
    n = table.column("n").to_numpy()
    order = np.lexsort(kinds.T)
    edges = np.flatnonzero((kinds[order[1:]] != kinds[order[:-1]]).any(axis=1)) + 1
    out: list[tuple] = []
    for rows in np.split(order, edges):
        times, best = near_words([words[i] for i in rows], n[rows], *map(int, kinds[rows[0]]))
        out += [(words[rows[i]].decode("latin-1"), 0, int(times[i]), int(n[rows[best[i]]]),
                 words[rows[best[i]]].decode("latin-1")) for i in np.flatnonzero(times)]
    columns = zip(*out) if out else [[]] * 5
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n", "n_near", "form_n", "form"])


def follow_forms(forms: DataFrame, rounds: int) -> DataFrame:
    """The last form that forms lead to: ``word``, ``root``, for chains of up to ``2 ** rounds`` steps.

    Each round doubles the steps that a word has gone.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    for _ in range(rounds):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def group_spellings(words: DataFrame, min_length: int = 5, factor: int = 2, most: int = 20_000,
                    bucket_rows: int = 100_000) -> DataFrame:
    """Group spelling variants under their most frequent form.

    ``words`` holds distinct words (``word``, ``n``) of at least ``min_length``
    letters from U+0001 to U+00FF; other columns are ignored.  Two words are near if
    one inserted, deleted or replaced letter turns one into the other.  A word's
    ``form`` is its most frequent near word (ties: the first in code-point order), if
    that is at least ``factor`` times as frequent; ``root`` follows forms to the
    last, and is the word itself without one.  Also returns ``n_near``, the number of
    near words, and ``form_n``.  An empty table gives no rows.
    """
    words = stored(words.select("word", "n"))
    size, top, least = words.agg(F.count("*"), F.max("n"), F.min("n")).first()
    if not size:
        return words.selectExpr("word", "n", "0L n_near", "'' form", "0L form_n", "word root")
    buckets = max(1, 4 * size // bucket_rows)
    near = (edit_windows(words, min_length, most)
            .groupBy(F.pmod(F.xxhash64(*_outside()), F.lit(buckets)).alias("bucket"))
            .applyInArrow(_near_in_bucket, _NEAR))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form"))).alias("best")
    own = words.selectExpr("word", "n", "0L n_near", "cast(null as long) form_n", "cast(null as string) form")
    taken = F.col("n") * factor <= -F.col("best.n")
    formed = stored(own.unionByName(near).groupBy("word")
                    .agg(F.sum("n").alias("n"), F.sum("n_near").alias("n_near"), best)
                    .select("word", "n", "n_near", F.when(taken, F.col("best.form")).alias("form"),
                            F.when(taken, -F.col("best.n")).alias("form_n")))
    steps = math.log(max(top / max(least, 1), factor), factor)
    roots = follow_forms(formed.where("form is not null"), math.ceil(math.log2(steps + 1)))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words that the whole ``documents`` table has at least three times."""
    words = count_words(read_table(spark, folder, "documents")).where("n >= 3")
    return group_spellings(words).select("word", "form", "root", "n", "n_near", "form_n")
