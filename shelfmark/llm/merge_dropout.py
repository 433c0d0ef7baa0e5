"""Varied but reproducible BPE segmentation, and its lossless decoding.

Texts are segmented by a SentencePiece model's merges.  Candidate merges wait in
an agenda, best score first, and each one that is tried is skipped if its keyed hash
says so.  So the same word is cut in different ways, as merge-dropout does in
training.  The key is made of the seed, the document, its text, the reading and the
word's place: a run that is repeated, or a task that is retried, gives the same tokens,
and another reading of the same document gives others.  Whatever is skipped, the
pieces spell the text, and characters without a piece are spelt in bytes.

Thousands of words go through their agendas side by side, one try at a time, so that
no Python runs for a single word and nothing needs to be cached.  Only words of more
than 64 characters are merged one by one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from shelfmark.llm.corpus import read_table
from shelfmark.llm.text_arrays import mix

_SPACE = "▁"  # stands for a space in pieces
_SHORT = 64  # most characters of a word that is merged beside others
_CELLS = 1 << 18  # characters merged side by side
_WINDOW = 1 << 20  # characters of text handled at a time
_NEVER = np.iinfo(np.int32).max
_GONE = -2  # a place whose character is part of the piece before it
_STEP = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """Which two symbols merge, and how early: a hash table for many lookups at once.

    A symbol is a piece, or a character that only occurs within pieces.
    """

    def __init__(self, pairs: dict[tuple[int, int], int], symbols: int) -> None:
        self.symbols, self.bits = symbols, max(4, int(8 * len(pairs) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.orders = np.full(1 << self.bits, -1, np.int32)
        keys = np.array([a * symbols + b for a, b in pairs], np.int64)
        orders, place, self.probes = np.array(list(pairs.values()), np.int32), self._place(keys), 0
        while len(keys):
            self.probes += 1
            free = np.flatnonzero(self.keys[place] == -1)
            first = free[np.unique(place[free], return_index=True)[1]]  # one key for each free place
            self.keys[place[first]], self.orders[place[first]] = keys[first], orders[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, orders, place = keys[left], orders[left], (place[left] + 1) & ((1 << self.bits) - 1)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _STEP) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Agenda entries: the merge's order and the place ``at`` of its left symbol in one number."""
        keys = left.astype(np.int64) * self.symbols + right
        keys[(left < 0) | (right < 0)] = -3
        place = self._place(keys)
        found = self.keys[place]
        out = np.where(found == keys, self.orders[place] * _SHORT + at, _NEVER).astype(np.int32)
        rest = np.flatnonzero((found != keys) & (found != -1) & (keys >= 0))
        for _ in range(self.probes - 1):
            if not len(rest):
                break
            place[rest] = (place[rest] + 1) & ((1 << self.bits) - 1)
            found = self.keys[place[rest]]
            hit = rest[found == keys[rest]]
            out[hit] = self.orders[place[hit]] * _SHORT + at[hit]
            rest = rest[(found != keys[rest]) & (found != -1)]
        return out


class MergeDropout:
    """Encoder and decoder for a BPE model with byte pieces; ``dropout`` is the share of merges skipped."""

    def __init__(self, model: bytes, dropout: float = 0.1, seed: int = 7) -> None:
        vocabulary = SentencePieceProcessor(model_proto=model)
        pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())]
        self.byte_ids = np.array([vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = {i for i in range(len(pieces)) if vocabulary.is_control(i) or vocabulary.is_unknown(i)}
        special.update(self.byte_ids.tolist())
        symbols = {p: i for i, p in enumerate(pieces) if i not in special}
        if any(_SPACE in p.lstrip(_SPACE) for p in symbols):
            raise ValueError("pieces that span words are not supported")
        self.spelt = [b"" if i in special else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        for b, i in enumerate(self.byte_ids.tolist()):
            self.spelt[i] = bytes([b])
        self.n_pieces = len(pieces)
        by_score = sorted(symbols.items(), key=lambda item: -vocabulary.get_score(item[1]))
        for c in sorted({c for p in symbols for c in p}):
            symbols.setdefault(c, len(pieces) + len(symbols))
        pairs, order, last = {}, -1, None
        merged: list[int] = [0]
        #: Pieces with equal scores are merged from left to right, so their order doesn't name them.
        self.tied: dict[tuple[int, int], int] = {}
        for piece, i in by_score:
            if len(piece) > 1:
                if (score := vocabulary.get_score(i)) == last:
                    merged[-1] = -1
                else:
                    order, last = order + 1, score
                    merged.append(i)
                for cut in range(1, len(piece)):
                    if piece[:cut] in symbols and piece[cut:] in symbols:
                        pair = symbols[piece[:cut]], symbols[piece[cut:]]
                        pairs[pair], self.tied[pair] = order, i
        self.merged = np.array(merged[1:] or [0], np.int32)
        self.orders = pairs
        self.tied = {pair: i for pair, i in self.tied.items() if self.merged[pairs[pair]] < 0}
        self.table = MergeTable(pairs, max(symbols.values(), default=0) + 1)
        self.characters = np.full(0x110000, -1, np.int32)
        for c, i in symbols.items():
            if len(c) == 1:
                self.characters[ord(c)] = i
        # A mark that stands in the text itself must not be read as a space.
        self.characters[32], self.characters[ord(_SPACE)] = self.characters[ord(_SPACE)], -1
        self.seed, self.bound = seed, np.uint64(min(int(dropout * 2 ** 64), 2 ** 64 - 1))

    def skipped(self, keys: np.ndarray, attempt: int | np.ndarray) -> np.ndarray:
        """Whether words with these keys skip the merge that they try now."""
        return mix(keys + np.uint64(1) + np.asarray(attempt, np.uint64) * _STEP) < self.bound

    def merge_words(self, symbols: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Merge words side by side.

        ``symbols`` has a word in each column, padded with -1.  In the result a piece
        stands where it starts, and the places it covers are marked as gone.
        """
        done = symbols.copy()
        height, width = symbols.shape
        place = np.arange(height, dtype=np.int32)[:, None]
        # One more row, so that the places before the first and after the last exist.
        now = np.vstack([symbols, np.full((1, width), -1, np.int32)])
        agenda = np.full((height + 1, width), _NEVER, np.int32)
        agenda[:-1] = self.table(now[:-1].ravel(), now[1:].ravel(), np.repeat(place, width)).reshape(height, width)
        after = np.repeat(np.append(place[1:], [[height], [height]], axis=0), width, axis=1)
        before = np.repeat(np.append(place - 1, [[height]], axis=0), width, axis=1)
        before[0] = height
        word, attempt = np.arange(width), 0
        while True:
            best = agenda.min(axis=0)
            live = best < _NEVER
            if (count := int(live.sum())) < 0.8 * len(word):
                done[:, word[~live]] = now[:-1, ~live]
                if not count:
                    return done
                now, agenda, after, before = (np.ascontiguousarray(x[:, live]) for x in (now, agenda, after, before))
                word, keys, best, live = word[live], keys[live], best[live], live[live]
            size = len(word)
            flat, waiting, follow, precede = now.ravel(), agenda.ravel(), after.ravel(), before.ravel()
            column = np.flatnonzero(live)
            best = best[column]
            at = best % _SHORT
            skip = self.skipped(keys[column], attempt)
            attempt += 1
            waiting[at[skip] * size + column[skip]] = _NEVER
            merge = ~skip
            column, at, piece = column[merge], at[merge], self.merged[best[merge] // _SHORT]
            here = at * size + column
            eaten = follow[here] * size + column
            for i in np.flatnonzero(piece < 0):
                piece[i] = self.tied[int(flat[here[i]]), int(flat[eaten[i]])]
            beyond, ahead = follow[eaten], precede[here]
            flat[here], flat[eaten], waiting[eaten] = piece, _GONE, _NEVER
            follow[here] = beyond
            precede[beyond * size + column] = at
            waiting[here] = self.table(piece, flat[beyond * size + column], at)
            waiting[ahead * size + column] = self.table(flat[ahead * size + column], piece, ahead)

    def merge_long(self, symbols: np.ndarray, key: np.uint64) -> np.ndarray:
        """The same for one word of any length, with the agenda in a heap."""
        now, last, order = symbols.tolist(), len(symbols), self.orders.get
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        agenda = [(o, i, *pair) for i, pair in enumerate(zip(now, now[1:])) if (o := order(pair)) is not None]
        heapify(agenda)
        # Each merge puts two others on the agenda at most.
        skips = iter(self.skipped(np.full(4 * last, key), np.arange(4 * last)).tolist())
        while agenda:
            o, i, left, right = heappop(agenda)
            j = after[i]
            if now[i] != left or j >= last or now[j] != right:
                continue  # one of its parts has been merged elsewhere
            if next(skips):
                continue
            piece = int(self.merged[o])
            now[i], now[j] = self.tied[left, right] if piece < 0 else piece, _GONE
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                if (o := order((now[i], now[k]))) is not None:
                    heappush(agenda, (o, i, now[i], now[k]))
            if (h := before[i]) >= 0 and (o := order((now[h], now[i]))) is not None:
                heappush(agenda, (o, h, now[h], now[i]))
        return np.array(now, np.int32)

    def _window(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Token ids of some stretches of text that begin with a word, each with its key."""
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        bounds = np.cumsum([0, *map(len, texts)])
        space = points == 32
        opens = space & ~np.concatenate([[False], space[:-1]])
        opens[bounds[:-1]] = True
        starts = np.flatnonzero(opens)
        lengths = np.diff(np.append(starts, len(points)))
        text = np.searchsorted(bounds, starts, "right") - 1
        word_keys = mix(np.array(keys, np.uint64)[text] + (starts - bounds[text]).astype(np.uint64) * _STEP)
        out = self.characters[points]
        by_length = np.argsort(lengths, kind="stable")
        at, short = int(np.searchsorted(lengths[by_length], 2)), int(np.searchsorted(lengths[by_length], _SHORT, "right"))
        while at < short:
            # Words of nearly equal length share a block.
            height = int(lengths[by_length[at]])
            height += height // 4
            end = min(at + max(1, _CELLS // height), int(np.searchsorted(lengths[by_length], height, "right")), short)
            words = by_length[at:end]
            height = int(lengths[words[-1]])
            place = starts[words] + np.arange(height)[:, None]
            inside = np.arange(height)[:, None] < lengths[words]
            merged = self.merge_words(np.where(inside, out[np.minimum(place, len(out) - 1)], -1).astype(np.int32), word_keys[words])
            out[place[inside]] = merged[inside]
            at = end
        for word in by_length[short:]:
            part = slice(starts[word], starts[word] + lengths[word])
            out[part] = self.merge_long(out[part], word_keys[word])
        kept = np.flatnonzero(out != _GONE)
        ids = out[kept]
        counts = np.ones(len(ids), np.int64)
        bare = np.flatnonzero((ids < 0) | (ids >= self.n_pieces))  # characters without a piece
        if len(bare):
            spelt = [chr(c).encode() for c in points[kept[bare]]]
            counts[bare] = list(map(len, spelt))
            in_bytes = np.zeros(len(ids), bool)
            in_bytes[bare] = True
            ids = np.repeat(ids, counts)
            ids[np.repeat(in_bytes, counts)] = self.byte_ids[np.frombuffer(b"".join(spelt), np.uint8)]
        edges = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(kept, bounds)]
        return [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]

    def encode_all(self, texts: list[str], names: list[tuple]) -> list[np.ndarray]:
        """Token ids of texts, as the model's own encoder gives them without dropout.

        ``names`` tells texts apart, so that equal ones draw their own skips.  Texts are
        handled in windows of about a million characters; a longer one is cut between
        words.
        """
        parts: list[list[np.ndarray]] = [[] for _ in texts]
        waiting: list[tuple[int, str, int]] = []
        size = 0

        def flush() -> None:
            if waiting:
                for (i, _, _), ids in zip(waiting, self._window([w[1] for w in waiting], [w[2] for w in waiting])):
                    parts[i].append(ids)
                waiting.clear()

        for i, (text, name) in enumerate(zip(texts, names)):
            if not text:
                continue
            key = xxh64_intdigest(text, xxh64_intdigest(f"{self.seed} {name}"))
            text, at = " " + text, 0
            while at < len(text):
                end = len(text)
                if end - at > _WINDOW:
                    end = _word_start(text, at, at + _WINDOW)
                waiting.append((i, text[at:end], (key + at) % 2 ** 64))
                size += end - at
                if size >= _WINDOW:
                    flush()
                    size = 0
                at = end
        flush()
        return [np.concatenate(p) if p else np.zeros(0, np.int32) for p in parts]

    def encode(self, text: str, key: int | None = 0, reading: int | None = 0) -> np.ndarray:
        """Token ids of one text."""
        return self.encode_all([text], [(key, reading)])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell."""
        return b"".join(map(self.spelt.__getitem__, ids.tolist()))[1:].decode()


def _word_start(text: str, low: int, near: int) -> int:
    """A place after ``low`` where a word starts, the last one up to ``near`` if there is any."""
    while (at := text.rfind(" ", low + 1, near)) > 0:
        while at > low and text[at - 1] == " ":
            at -= 1
        if at > low:
            return at
        break
    at = near
    while (at := text.find(" ", at)) > 0 and text[at - 1] == " ":
        at += 1
    return at if at > 0 else len(text)


@lru_cache(maxsize=2)
def worker_encoder(model: bytes, dropout: float, seed: int) -> MergeDropout:
    """One encoder per worker process: its tables are the same for all tasks."""
    return MergeDropout(model, dropout, seed)


def encode_texts(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 7) -> DataFrame:
    """Segment every whole text with merge-dropout and check that it decodes.

    Reads ``doc_id``, ``text`` and, if there is one, ``reading``, which tells apart
    the times a document is read and is returned as well; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``token_ids``, ``n_tokens`` and
    ``lossless`` (the ids decode to the text).  A null or empty text has no tokens.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model.value, dropout, seed)
        for whole in batches:
            for at in range(0, len(whole), 500):  # keeps a batch of long texts small
                batch = whole.slice(at, 500)
                doc_ids, texts, readings = (batch.column(c).to_pylist() for c in ("doc_id", "text", "reading"))
                texts = [text or "" for text in texts]
                found = encoder.encode_all(texts, list(zip(doc_ids, readings)))
                exact = [encoder.decode(ids) == text for ids, text in zip(found, texts)]
                sizes = np.array([len(ids) for ids in found], np.int32)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("reading"),
                     pa.ListArray.from_arrays(offsets, np.concatenate(found)), pa.array(sizes), pa.array(exact, pa.bool_())],
                    ["doc_id", "reading", "token_ids", "n_tokens", "lossless"])

    read = "reading" in docs.columns
    reading = F.col("reading").cast("long") if read else F.lit(0).cast("long")
    tokens = docs.select("doc_id", "text", reading.alias("reading")).mapInArrow(
        encode, "doc_id long, reading long, token_ids array<int>, n_tokens int, lossless boolean")
    return tokens if read else tokens.drop("reading")


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token ids of the whole ``documents`` table.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    return tokenize_documents(spark, read_table(spark, folder, "documents"), folder, model_file)


def tokenize_documents(spark: SparkSession, docs: DataFrame, folder: str,
                       model_file: str | None = None) -> DataFrame:
    """Token ids of the given documents, in rows as :func:`encode_texts` describes them."""
    return encode_texts(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
