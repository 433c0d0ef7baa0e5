"""Secrets in texts: fixed patterns, and a conditional random field for the rest.

The patterns find assigned credentials, access keys and long hexadecimal strings.
The field tags every run of letters and digits as the beginning of a secret, its
inside, or outside of any, from the run's shape, the words and marks around it and
what the whole text looks like.  It learns from lines written by templates and from
texts of the corpus in which the patterns mark the secrets, so it also finds
credentials that no pattern describes.  Viterbi decoding picks the likeliest tags.
"""

from __future__ import annotations

import base64
import itertools
import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.corpus import read_table

# Kind, pattern, group whose length counts, and least length.  Kinds are in the order of the results.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
LEARNT = "learnt"
_ORDER = {kind: i for i, kind in enumerate([*(p[0] for p in PATTERNS), LEARNT])}
_LONG_HEX = re.compile(r"[0-9a-f]{16,}")

_OUT, _BEGIN, _IN = range(3)
_LINE_BYTES = 1 << 16
_SHORTEST = 8
_UPPER, _LOWER, _DIGIT, _HIGH = 1, 2, 3, 4
_KIND = np.zeros(256, np.uint8)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = _UPPER, _LOWER, _DIGIT, _HIGH


def _bytes_of(characters: str) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(characters.encode())] = True
    return mask


_JOINER, _QUOTE, _ASSIGN, _SPACED_ASSIGN = (_bytes_of(c) for c in ("+/_.=-", "\"'`", "=:", "=: \"'"))
# Several counts run in one sum, each in bits of its own: digits, capitals and bytes
# beyond ASCII; vowels, hexadecimal digits and changes between kinds.
_FIELD = 20
_COUNTS = [sum((mask.astype(np.int64) << (_FIELD * i)) for i, mask in enumerate(masks)) for masks in (
    (_KIND == _DIGIT, _KIND == _UPPER, _KIND == _HIGH),
    (_bytes_of("aeiouyAEIOUY"), _bytes_of("0123456789abcdefABCDEF")))]


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words as numbers: their first eight bytes, with A-Z in lower case."""
    eight = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)).tobytes(), strides=(1,))[starts]
    kept = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)[np.minimum(ends - starts, 8)]
    return (eight | np.uint64(0x2020202020202020)) & kept


def _keywords(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    return np.unique(_codes(data, np.concatenate([[0], ends[:-1] + 1]), ends))


# Words that tend to stand before a secret, and before other long codes.
_BEFORE = [_keywords("password passwd pass pwd passphrase secret token apikey key auth authorization bearer basic "
                     "credential private access client signature cookie session login"),
           _keywords("commit sha sha256 md5 checksum hash etag id uuid guid isbn version build phone tel order invoice "
                     "http https www file path image color rev revision")]


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """What the fixed patterns match: (start, end, kind), in code points.

    Matches of a kind run from left to right without overlapping; those that are too
    short are dropped afterwards.
    """
    spans = []
    for kind, pattern, group, least in PATTERNS:
        if kind == "access" and "AKIA" not in text:
            continue
        # A hexadecimal match is a whole run, so short runs can be skipped at once.
        found = (_LONG_HEX if kind == "hex" else pattern).finditer(text)
        spans += [(*m.span(), kind) for m in found if m.end(group) - m.start(group) >= least]
    return spans


def text_features(data: np.ndarray) -> np.ndarray:
    """What a whole text looks like: shares of digits, marks and lines, and its length."""
    n = max(len(data), 1)
    count = np.bincount(data, minlength=256)
    marks = count[list(b"=:;{}[]()<>_/\"'#$")].sum()
    return np.array([count[48:58].sum() / n, min(1, 5 * marks / n), min(1, 20 * count[10] / n), np.log1p(n) / 15],
                    np.float32)


def token_features(data: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a stretch of text that can be secret: starts, ends, joined, features.

    A token is a run of letters, digits and bytes beyond ASCII; it is joined to the
    one before if only one or two marks that secrets may hold lie between.  Joined
    tokens of fewer than eight bytes in all are never secret and left out.  ``whole``
    are the features of the text that the stretch is from.
    """
    kind = np.concatenate([[0], _KIND[data], [0]])
    solid = kind != 0
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, bool), np.zeros((0, 0), np.float32)
    padded = np.pad(data, 2, constant_values=32)
    joined = np.zeros(len(starts), bool)
    joined[1:] = ((starts[1:] - ends[:-1] <= 2) & _JOINER[padded[starts[1:] + 1]] & _JOINER[padded[ends[:-1] + 2]])
    first = np.flatnonzero(~joined)
    chain = np.cumsum(~joined) - 1
    size = ends - starts
    reach = np.add.reduceat(size, first)
    keep = np.flatnonzero((reach >= _SHORTEST)[chain])
    codes = _codes(data, starts, ends)
    near = []
    for known in _BEFORE:
        hit = np.concatenate([np.zeros(3, bool), known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes])
        near.append((hit, hit[first] | hit[first + 1] | hit[first + 2]))  # among the three words before a chain
    starts, ends, chain, length = starts[keep], ends[keep], chain[keep], size[keep].astype(np.float32)
    counts = []
    for table, extra in zip(_COUNTS, (None, kind[1:-1] != kind[:-2])):
        total = table[data] if extra is None else table[data] + (extra.astype(np.int64) << (2 * _FIELD))
        total = np.concatenate([[0], np.cumsum(total)])
        own = total[ends] - total[starts]
        counts += [((own >> (_FIELD * i)) & ((1 << _FIELD) - 1)) / length for i in range(3)]
    digits, upper, high, vowels, hexadecimal, changes = counts
    changes -= 1 / length  # the token's own start
    reach, parts = reach[chain], np.bincount(chain)[chain]
    chain_digits = np.bincount(chain, length * digits)[chain] / reach
    before, before2, after = padded[starts + 1], padded[starts], padded[ends + 2]
    quoted = _QUOTE[before] & _QUOTE[after]
    assigned = _ASSIGN[before] | (_SPACED_ASSIGN[before] & _SPACED_ASSIGN[before2])
    blend = (digits > 0) & (digits < 1)
    columns = [np.ones(len(keep)), np.minimum(length, 40) / 20, length >= 8, length >= 12, length >= 16, length >= 20,
               length >= 32, digits, digits == 1, blend, (digits == 1) & (length >= 16), upper,
               (upper > 0) & (upper < 1), high > 0, changes, vowels, hexadecimal == 1, (length >= 8) & blend,
               (length >= 16) & (changes > 0.2), np.minimum(reach, 60) / 20, chain_digits, np.minimum(parts, 6) / 3,
               quoted, assigned, assigned & (reach >= 12), quoted & (reach >= 12), joined[keep]]
    for hit, told in near:
        told = told[chain]
        columns += [hit[keep + 2], hit[keep + 1], hit[keep], told, told & assigned, told & (chain_digits > 0)]
    features = np.empty((len(keep), len(columns) + len(whole)), np.float32)
    for i, column in enumerate(columns):
        features[:, i] = column
    features[:, len(columns):] = whole
    return starts, ends, joined[keep], features


# Gains of moves between tags, from five free ones: begin, leave at once, go on, leave
# later, go on again.  A secret right after another gains what leaving one and
# beginning the next do, so tokens outside between them change nothing.
_MOVES = np.zeros((3, 3, 5))
_MOVES[_OUT, _BEGIN, 0] = _MOVES[_BEGIN, _BEGIN, 0] = _MOVES[_IN, _BEGIN, 0] = 1
_MOVES[_BEGIN, _OUT, 1] = _MOVES[_BEGIN, _BEGIN, 1] = 1
_MOVES[_BEGIN, _IN, 2] = _MOVES[_IN, _IN, 4] = 1
_MOVES[_IN, _OUT, 3] = _MOVES[_IN, _BEGIN, 3] = 1


@dataclass
class SecretField:
    """Weights of the field: evidence for a secret, and gains of moves between tags."""

    weights: np.ndarray
    gains: np.ndarray

    def tags(self, features: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """The likeliest tags of one chain of tokens.

        Tokens that are not joined to others only need their own evidence.  Of the
        joined ones, those without a promising token among them are outside as well.
        """
        tags = np.zeros(len(joined), np.int8)
        if not len(joined):
            return tags
        begin, leave, on, later, again = self.gains
        evidence = features @ self.weights
        first = np.flatnonzero(~joined)
        last = np.append(first[1:], len(joined))
        alone = first[last - first == 1]
        tags[alone] = np.where(evidence[alone] + begin + leave > 0, _BEGIN, _OUT)
        hope = max(0.0, on, again) + max(0.0, begin + max(leave, later))
        best = np.maximum.reduceat(evidence, first)
        for a, b in zip(*(x[(last - first > 1) & (best + hope > 0)] for x in (first, last))):
            tags[a:b] = viterbi(evidence[a:b], _MOVES @ self.gains)
        return tags


def viterbi(evidence: np.ndarray, moves: np.ndarray) -> list[int]:
    """Likeliest tags of joined tokens with an outside token, or nothing, on either side."""
    (oo, ob, _), (bo, bb, bi), (io, ib, ii) = moves.tolist()
    out, begin, inside, back = 0.0, -np.inf, -np.inf, []
    for e in evidence.tolist():
        to_out = max((out + oo, _OUT), (begin + bo, _BEGIN), (inside + io, _IN))
        to_begin = max((out + ob, _OUT), (begin + bb, _BEGIN), (inside + ib, _IN))
        to_in = max((begin + bi, _BEGIN), (inside + ii, _IN))
        back.append((to_out[1], to_begin[1], to_in[1]))
        out, begin, inside = to_out[0], to_begin[0] + e, to_in[0] + e
    tag = max((out + oo, _OUT), (begin + bo, _BEGIN), (inside + io, _IN))[1]
    tags = []
    for came in reversed(back):
        tags.append(tag)
        tag = came[tag]
    return tags[::-1]


def train_field(chains: list[tuple[np.ndarray, np.ndarray, np.ndarray]], steps: int = 250, rate: float = 0.1,
                decay: float = 1e-4) -> SecretField:
    """Maximum-likelihood weights from chains of (features, joined, tags).

    Forward and backward passes give the chances of all tags and moves; chains run
    side by side, longest first.
    """
    chains = sorted((c for c in chains if len(c[2])), key=lambda c: -len(c[2]))
    sizes = np.array([len(c[2]) for c in chains])
    start = np.cumsum(sizes) - sizes
    last = start + sizes - 1
    features, joined, tags = (np.concatenate([c[i] for c in chains]) for i in range(3))
    live = np.searchsorted(-sizes, -np.arange(sizes[0]) - 1, side="right")
    secret = (tags != _OUT).astype(float)
    before = np.roll(tags, 1)
    before[start] = _OUT
    seen = np.zeros((3, 3))
    np.add.at(seen, (before, tags), 1)
    np.add.at(seen, (tags[last], _OUT), 1)
    width = features.shape[1]
    point = np.zeros(width + _MOVES.shape[2])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        move = np.exp(_MOVES @ point[width:])
        move[_OUT, _IN] = 0
        chance = np.exp(np.clip(features @ point[:width], -30, 30))
        emit = np.stack([np.ones_like(chance), chance, chance * joined], axis=1)
        emit /= emit.max(axis=1, keepdims=True)
        ahead, behind = np.empty_like(emit), np.empty_like(emit)
        for t, n in enumerate(live):
            at = start[:n] + t
            now = emit[at] * (ahead[at - 1] @ move if t else move[_OUT])
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        behind[last] = move[:, _OUT]
        for t in range(len(live) - 1, 0, -1):
            at = start[:live[t]] + t
            now = (emit[at] * behind[at]) @ move.T
            behind[at - 1] = now / now.sum(axis=1, keepdims=True)
        came = np.roll(ahead, 1, axis=0)
        came[start] = [1, 0, 0]
        both = came[:, :, None] * move * (emit * behind)[:, None, :]
        expected = (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        final = ahead[last] * move[:, _OUT]
        expected[:, _OUT] += (final / final.sum(axis=1, keepdims=True)).sum(axis=0)
        joint = ahead * behind
        joint /= joint.sum(axis=1, keepdims=True)
        slope = np.append(features.T @ (secret - joint[:, 1:].sum(axis=1)),
                          np.tensordot(seen - expected, _MOVES, 2)) / len(chains) - decay * point
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        point += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return SecretField(point[:width], point[width:])


def template_lines(count: int, seed: int) -> list[tuple[str, list[tuple[int, int]]]]:
    """Made-up lines with the places of the secrets in them; half of the lines have none."""
    draw = random.Random(seed)

    def some(letters: str, least: int, most: int) -> str:
        return "".join(draw.choices(letters, k=draw.randint(least, most)))

    mixed, words = string.ascii_letters + string.digits, "server client value user data main local store index page"
    secrets = [
        lambda: some(mixed, 16, 40), lambda: some(mixed + "+/", 30, 60) + "=", lambda: "ghp_" + some(mixed, 36, 36),
        lambda: "sk-" + some(mixed, 24, 48), lambda: some("0123456789abcdef", 24, 64),
        lambda: "AKIA" + some(string.ascii_uppercase + string.digits, 16, 16),
        lambda: ".".join("eyJ" + base64.urlsafe_b64encode(draw.randbytes(n)).decode().rstrip("=") for n in (18, 30, 24)),
        lambda: some(mixed + "_-", 12, 24)]
    holders = ['password = "{}"', "pwd={}", "api_key: {}", "Authorization: Bearer {}", "secret_key='{}'", "export TOKEN={}",
               '"access_token": "{}",', "login with passphrase {} please", "client secret: {}", "{}", "my key is {}"]
    plain = [
        lambda: "-".join(some("0123456789abcdef", n, n) for n in (8, 4, 4, 4, 12)), lambda: some(string.digits, 1, 9),
        lambda: f"{draw.randint(1, 9)}.{draw.randint(0, 20)}.{draw.randint(0, 99)}",
        lambda: "_".join(draw.choices(words.split(), k=4)), lambda: "/".join(draw.choices(words.split(), k=5)) + ".html",
        lambda: "".join(w.title() for w in draw.choices(words.split(), k=3)), lambda: f"+49 {some(string.digits, 9, 11)}",
        lambda: f"20{draw.randint(10, 29)}-0{draw.randint(1, 9)}-1{draw.randint(0, 9)}", lambda: "your-password-here"]
    others = ["id = {}", "see {} for more", 'version: "{}"', "https://www.example.org/{}", "call {} today", "token count: {}",
              "password: {}", "the key {} opens it", "{}", "order {} was sent"]
    lines = []
    for i in range(count):
        holder, value = (draw.choice(holders), draw.choice(secrets)()) if i % 2 else (draw.choice(others), draw.choice(plain)())
        around = [" ".join(draw.choices([*words.split(), "the", "of", "and"], k=draw.randint(0, 6))) for _ in range(2)]
        line = f"{around[0]} {holder.format(value)} {around[1]}"
        at = line.index(value, len(around[0]) + 1 + holder.index("{"))
        lines.append((line, [(at, at + len(value))] if i % 2 else []))
    return lines


def labelled_chain(text: str, secrets: list[tuple[int, int]],
                   whole: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, joins and tags of a text whose secrets are known, in code points."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, joined, features = token_features(data, text_features(data) if whole is None else whole)
    tags = np.zeros(len(starts), np.int8)
    for start, end in secrets:
        start, end = (len(text[:x].encode()) for x in (start, end))
        inner = np.flatnonzero((starts >= start) & (ends <= end))
        tags[inner] = _BEGIN
        tags[inner[1:][joined[inner[1:]]]] = _IN
    return features, joined, tags


def fit_secrets(docs: DataFrame, templates: int = 3000, texts: int = 1000, window: int = 400) -> SecretField:
    """Train on ``templates`` made-up lines and on stretches of at most ``texts`` documents.

    Each document, chosen by a hash of ``doc_id``, gives up to three stretches of
    ``window`` code points: at its start and at the first matches of the patterns,
    which also label them.
    """
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in filter(None, batch.column("text").to_pylist()):
                spans = [(m.start(2) if kind == "assign" else m.start(), m.end())
                         for kind, pattern, group, least in PATTERNS for m in pattern.finditer(text)
                         if m.end(group) - m.start(group) >= least]
                whole = text_features(np.frombuffer(text.encode(), np.uint8)).tolist()
                for at in sorted({0, *(max(0, s[0] - window // 2) for s in sorted(spans)[:2])}):
                    inner = [s - at for a, b in spans if at <= a and b <= at + window for s in (a, b)]
                    rows.append((text[at:at + window], inner, whole))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, [
                    pa.string(), pa.list_(pa.int64()), pa.list_(pa.float64())])], ["text", "spans", "whole"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")
            .mapInArrow(cut, "text string, spans array<long>, whole array<double>").collect())
    rows.sort(key=lambda r: (r["text"], r["spans"]))  # the same weights on every run
    chains = [labelled_chain(r["text"], list(zip(r["spans"][::2], r["spans"][1::2])),
                             np.array(r["whole"], np.float32)) for r in rows]
    return train_field(chains + [labelled_chain(*line) for line in template_lines(templates, seed=1)])


def _stretches(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Whole lines, several at a time; a line of more than 64 KB is cut, at a space if it has one."""
    at = 0
    while at < len(data):
        end = min(at + _LINE_BYTES, len(data))
        if end < len(data):
            for mark in (10, 32):
                cut = np.flatnonzero(data[at:end] == mark)
                if len(cut):
                    end = at + int(cut[-1]) + 1
                    break
            else:
                while end > at + 1 and data[end] & 0xC0 == 0x80:
                    end -= 1
        yield at, end
        at = end


def _padding(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of the up to two equals signs that end a base64 string follow each place."""
    after = np.pad(data, (0, 2))
    one = after[ends] == 61
    return one + (one & (after[ends + 1] == 61)).astype(np.int64)


def apart(spans: list[tuple[int, int]], known: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The spans that no known one overlaps; both lists are in order of their start."""
    starts = [start for start, *_ in known]
    reach = [0, *itertools.accumulate((end for _, end, _ in known), max)]
    return [(a, b) for a, b in spans if reach[bisect_left(starts, b)] <= a]


def learnt_spans(field: SecretField, text: str) -> list[tuple[int, int]]:
    """Secrets that the field finds in a text, in code points."""
    data = np.frombuffer(text.encode(), np.uint8)
    whole, found = text_features(data), []
    for at, end in _stretches(data):
        starts, ends, joined, features = token_features(data[at:end], whole)
        tags = field.tags(features, joined)
        first = np.flatnonzero(tags == _BEGIN)
        if len(first):
            stop = np.append(np.flatnonzero(tags != _IN), len(tags))
            last = stop[np.searchsorted(stop, first, "right")] - 1
            found += zip(at + starts[first], at + ends[last] + _padding(data[at:end], ends[last]))
    if len(data) == len(text) or not found:
        return [(int(a), int(b)) for a, b in found]
    points = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80, dtype=np.int64)])
    return [(int(points[a]), int(points[b])) for a, b in found]


def find_secrets(docs: DataFrame, field: SecretField) -> DataFrame:
    """Secrets of every whole text: ``doc_id`` and ``found``, a list of (start, end, kind).

    Places count code points; the list is in order of start, then of kind.  Spans of
    the kind ``learnt`` are the field's, as far as no pattern matches there.  Reads
    ``doc_id`` and ``text``; other columns are ignored.  One row per input row; null
    and empty texts have no secrets.
    """
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans = pattern_spans(text)
                spans += [(a, b, LEARNT) for a, b in apart(learnt_spans(field, text), sorted(spans))]
                spans.sort(key=lambda s: (s[0], _ORDER[s[2]]))
                rows.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind))], ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, found array<struct<start: long, end: long, kind: string>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the whole ``documents`` table, counted by pattern and listed."""
    docs = read_table(spark, folder, "documents")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind, *_ in PATTERNS]
    base = F.expr(listed.format(f"filter(found, s -> s.kind <> '{LEARNT}')"))
    return find_secrets(docs, fit_secrets(docs)).select(
        "doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), F.expr(listed.format("found")).alias("spans"))
