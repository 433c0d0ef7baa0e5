"""Exact token counts of whole texts, without shuffling words.

A text is cut into pre-tokens: a run of ASCII white space with the run of
other characters after it.  The vocabulary's own split never joins two of
them, so the text's token count is the sum of theirs.  Tasks look lengths up in
two tiers: a broadcast table of frequent pre-tokens, then each worker's cache,
which encodes what it misses.  Texts where pre-tokens could depend on each
other (special strings, rare white space) are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmark.llm.corpus import read_table

_PRE_TOKEN = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
_RARE_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition's text, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TokenLengths(dict):
    """Token counts of pre-tokens: the frequent ones, then those met so far.

    Once ``most`` pre-tokens are held, the cached ones are forgotten.  Those of more
    than ``longest`` characters are never held: where a text has no spaces, one may be the
    whole text.
    """

    longest = 100

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int], most: int = 250_000) -> None:
        super().__init__(frequent)
        self.tokenizer, self.frequent, self.most = tokenizer, frequent, most
        self.whole = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> int:
        if len(piece) > self.longest:
            return len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) >= self.most:
            self.clear()
            self.update(self.frequent)
        self[piece] = n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return n

    def of_text(self, text: str) -> int:
        if _RARE_SPACE.search(text) or any(t in text for t in self.whole):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.__getitem__, _PRE_TOKEN.findall(text)))


def frequent_lengths(docs: DataFrame, tokenizer: Tokenizer, rows: int = 1000,
                     chars: int = 5000, most: int = 30_000) -> dict[str, int]:
    """Lengths of the pre-tokens that a small sample of texts uses most.

    The sample only decides which lookups are answered first; counts never
    depend on it.  Its size is bounded by ``rows`` and ``chars``.
    """
    sample = docs.select(F.substring("text", 1, chars).alias("text")).where("text is not null").limit(rows)
    seen = Counter(p for row in sample.collect() for p in _PRE_TOKEN.findall(row["text"]))
    pieces = [p for p, _ in seen.most_common(most)]
    encoded = tokenizer.encode_batch(pieces, add_special_tokens=False)
    return {p: len(e.ids) for p, e in zip(pieces, encoded)}


@lru_cache(maxsize=2)
def worker_lengths(definition: str, frequent: tuple[tuple[str, int], ...]) -> TokenLengths:
    """One cache per worker process, so that later tasks find what earlier ones met."""
    return TokenLengths(load_tokenizer(definition), dict(frequent))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Token count of every text, as the tokenizer gives it for the whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  A null text counts as empty.
    """
    docs = docs.select("doc_id", "text")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, tuple(frequent_lengths(docs, load_tokenizer(definition)).items())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = worker_lengths(*shared.value)
        for batch in batches:
            sizes, counts = [], []
            for value in batch.column("text"):
                value = value.as_py() or ""
                sizes.append(len(value.encode()))
                counts.append(lengths.of_text(value))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return (docs.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Byte-level BPE token counts of the whole ``documents`` table.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
