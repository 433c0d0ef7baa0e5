"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either are its own character and
word statistics and those of the lines before and after it; a transition score
ties neighbouring lines together.  Forward and backward passes give each line's
chance of being good, and a document's quality is their mean, weighted by line
length.  The field is trained on documents labelled as a whole: all lines of a
document bear its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.corpus import read_table
from shelfmark.llm.text_arrays import mix, slices, text_bytes, word_hashes

_UPPER, _LOWER, _DIGIT, _STOP, _SYMBOL, _SPACE, _OTHER = range(7)
_KIND = np.full(256, _SYMBOL, dtype=np.uint8)
_KIND[128:] = _OTHER
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[:33] = _UPPER, _LOWER, _DIGIT, _SPACE
_KIND[[ord(c) for c in ".,;:'\"-()?"]] = _STOP
_WIDTH = 12


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics of every line of some texts: features, lengths, lines per text.

    ``bounds`` are the texts' bounds within ``data``.  An empty text has one empty
    line.
    """
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([bounds[:-1], breaks]), kind="stable")
    edges = np.append(starts, len(data))
    per_text = np.diff(np.searchsorted(breaks - 1, bounds)) + 1
    length = np.diff(edges)
    kinds, out = _KIND[data], np.zeros((len(starts), _WIDTH), dtype=np.float32)
    size = np.maximum(length, 1)
    for column, kind in enumerate((_UPPER, _DIGIT, _STOP, _SYMBOL, _SPACE, _OTHER)):
        total = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int32)])
        out[:, column] = np.sqrt(np.diff(total[edges]) / size)
    words, at = word_hashes(data, edges)
    n_words = np.diff(at)
    out[:, 6] = np.log1p(length) / 10
    out[:, 7] = np.minimum(length / np.maximum(n_words, 1), 50) / 10
    out[:, 8] = n_words == 0
    # Marks that stand alone, as in tables: a mark between white space or bounds.
    gap = np.concatenate([[True], kinds == _SPACE, [True]])
    alone = np.concatenate([[0], np.cumsum((kinds == _SYMBOL) & gap[:-2] & gap[2:], dtype=np.int32)])
    out[:, 9] = np.minimum(4 * np.diff(alone[edges]) / np.maximum(n_words, 1), 1)
    # Share of word pairs that the text has at least twice, and four times.
    line = np.repeat(np.arange(len(starts)), n_words)
    text = np.repeat(np.arange(len(per_text)), per_text)[line]
    pairs = mix(words + np.roll(words, -1) * np.uint64(3) + mix(text.astype(np.uint64)))
    ends = np.flatnonzero(text != np.roll(text, -1))  # no pair reaches into the next text
    pairs[ends] = mix(~text[ends].astype(np.uint64))
    order = np.argsort(pairs)
    group = np.cumsum(np.concatenate([[0], pairs[order[1:]] != pairs[order[:-1]]])[:len(order)])
    times = np.zeros(len(words), dtype=np.int64)
    times[order] = np.bincount(group)[group] if len(order) else 0
    for column, least in ((10, 2), (11, 4)):
        out[:, column] = np.bincount(line[times >= least], minlength=len(starts)) / np.maximum(n_words, 1)
    return out, length, per_text


def with_neighbours(features: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines around it in its text, and a constant."""
    n = len(features)
    first = np.zeros(n + 1, dtype=bool)
    first[np.concatenate([[0], np.cumsum(per_text)])] = True
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[first[:-1]], after[first[1:]] = features[first[:-1]], features[first[1:]]
    return np.hstack([features, before, after, np.ones((n, 1), np.float32)])


@dataclass
class LineField:
    """Weights of the field: evidence for a good line, and the gain of equal neighbours."""

    weights: np.ndarray
    stay: float

    def good_lines(self, inputs: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Each line's chance of being good, by forward and backward passes."""
        return _marginals(inputs @ self.weights, self.stay, per_text)[0]


def _marginals(evidence: np.ndarray, stay: float, per_text: np.ndarray) -> tuple[np.ndarray, float]:
    """Chances of good lines, and the expected number of equal neighbours.

    Texts run side by side, longest first, so that step t handles the t-th line
    of every text that has one.
    """
    order = np.argsort(-per_text, kind="stable")
    start = (np.cumsum(per_text) - per_text)[order]
    sizes = per_text[order]
    good = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    emit = np.stack([1 - good, good], axis=1)
    move = np.exp(np.array([[stay, 0.0], [0.0, stay]]) - max(stay, 0.0))
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    live = np.searchsorted(-sizes, -np.arange(sizes[0]) - 1, side="right") if len(sizes) else []
    for t, n in enumerate(live):
        at = start[:n] + t
        now = emit[at] * (ahead[at - 1] @ move if t else 1.0)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    equal = 0.0
    for t in range(len(live) - 1, 0, -1):
        at = start[:live[t]] + t
        held = emit[at] * behind[at]
        now = held @ move
        both = ahead[at - 1][:, :, None] * move * held[:, None, :]
        equal += float(((both[:, 0, 0] + both[:, 1, 1]) / both.sum(axis=(1, 2))).sum())
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
    joint = ahead * behind
    return joint[:, 1] / joint.sum(axis=1), equal


def train_field(inputs: np.ndarray, per_text: np.ndarray, labels: np.ndarray, steps: int = 300,
                rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Maximum-likelihood weights, with every line bearing its text's label."""
    target = np.repeat(labels.astype(float), per_text)
    links, n = float((per_text - 1).sum()), len(per_text)
    share = np.repeat(1 / per_text, per_text)  # long texts must not outweigh the others
    field = np.zeros(inputs.shape[1] + 1)
    mean, square = np.zeros_like(field), np.zeros_like(field)
    for step in range(1, steps + 1):
        chance, equal = _marginals(inputs @ field[:-1], field[-1], per_text)
        slope = np.append(inputs.T @ ((target - chance) * share) / n, (links - equal) / max(links, 1)) - decay * field
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        field += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return LineField(field[:-1], float(field[-1]))


def line_window(features: np.ndarray, text: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` neighbouring lines of a text, from a place that its content decides."""
    spare = len(features) - most
    first = crc32(text) % (spare + 1) if spare > 0 else 0
    return features[first:first + most]


def _features(most_lines: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            texts = [data[offsets[i]:offsets[i + 1]] for i in range(len(batch))]
            rows = [line_window(line_features(x, np.array([0, len(x)]))[0], x, most_lines).tobytes() for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())],
                                             ["quality", "lines"])
    return features


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 4000,
                most_lines: int = 1000) -> LineField:
    """Train on at most ``most`` labelled documents, chosen by a hash of ``doc_id``.

    Of a longer text, ``most_lines`` neighbouring lines are used, so that training takes
    bounded memory and time.  Scoring always reads whole texts.

    Documents whose ``crc32(doc_id)`` modulo 4 is 2 are held out and never read
    here.  Labels other than 0 and 1 are ignored.  Without any label, every line's
    chance is one half.
    """
    chosen = (labels.where("quality in (0, 1) and crc32(cast(doc_id as string)) % 4 <> 2")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "quality").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(_features(most_lines), "quality int, lines binary").collect())
    if not rows:
        return LineField(np.zeros(3 * _WIDTH + 1), 0.0)
    rows.sort(key=lambda r: (r["quality"], bytes(r["lines"])))  # the same weights on every run
    lines = [np.frombuffer(r["lines"], np.float32).reshape(-1, _WIDTH) for r in rows]
    per_text = np.array([len(x) for x in lines])
    return train_field(with_neighbours(np.concatenate(lines), per_text), per_text,
                       np.array([r["quality"] for r in rows]))


def text_scores(field: LineField, column: pa.Array) -> np.ndarray:
    """Length-weighted mean of the lines' chances of being good, for every text."""
    data, offsets = text_bytes(column)
    scores = [np.zeros(0)]
    for a, b in slices(offsets):
        features, length, per_text = line_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        good = field.good_lines(with_neighbours(features, per_text), per_text)
        first = np.cumsum(per_text) - per_text
        weight = length + 1.0
        scores.append(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first))
    return np.clip(np.concatenate(scores), 0, 1)


def score_quality(docs: DataFrame, field: LineField, threshold: float = 0.7) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` and ``predicted``.

    Reads ``doc_id`` and ``text``; other columns are ignored.  One row per input
    row.  ``predicted`` is 1 from a score of ``threshold`` on.  A null text is
    scored like an empty one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(text_scores(field, batch.column("text")))], ["doc_id", "score"])

    return (docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
    held_out = F.expr("coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)")
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.7) -> DataFrame:
    """The documents whose quality reaches ``threshold``, by a field learnt from ``labels``."""
    field = fit_quality(docs, read_table(spark, folder, "labels"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(field, batch.column("text")) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
