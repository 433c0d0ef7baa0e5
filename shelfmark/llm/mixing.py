"""Mix sources to target weights by temperature, as a schedule of blocks.

A source's weight is its share of all words raised to an exponent: 1 keeps the
natural shares, 0 makes all sources equal.  The exponent is found by bisection,
so that the weights reach a target entropy or no source repeats more often than
a limit.  The budget is chosen so that the least repeated source is read once:
no document is left out.  Each pass over a source is a new permutation by keyed
hash, the last one ends where the source's budget ends, and the passes are cut
into blocks that all hold the sources in the target weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.corpus import range_bits, read_table, running
from shelfmark.session import materialize


#: Scripts written without spaces.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: A word, with the space before it: one character of these scripts, or up to 12 others.
_WORD = rf"\s*(?:[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,12}})"


def tempered(shares: list[float], exponent: float) -> list[float]:
    """Shares raised to ``exponent`` and normalised."""
    powers = [p ** exponent for p in shares]
    return [x / sum(powers) for x in powers]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w)


def bisect_exponent(good: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] that is good, if larger ones are good too."""
    low, high = 0.0, 1.0
    if good(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if good(middle) else (middle, high)
    return high


def mixing_exponent(shares: list[float], max_repeats: float | None = None,
                    target_entropy: float | None = None) -> float:
    """The exponent for a repetition limit or a target entropy (in nats).

    A limit takes the most even weights that keep every source within
    ``max_repeats`` passes for one pass over the largest.  An entropy beyond
    what the sources allow gives the nearest exponent.
    """
    if max_repeats is not None:
        widest = min(shares) / max(shares)
        return bisect_exponent(lambda x: widest ** (x - 1) <= max_repeats * (1 + 1e-12))
    return bisect_exponent(lambda x: entropy(tempered(shares, x)) <= target_entropy)


def mixing_schedule(docs: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None,
                    block_words: int = 250_000, seed: int = 7) -> DataFrame:
    """When each document is read in a mixture of its sources.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored.  Returns
    one row for each time a document is read: ``doc_id``, ``source``, ``n_words``,
    ``weight`` (of the source), ``pass`` (from 0), ``block`` (from 0) and ``place``
    (from 0 in each block).  Words are runs without space, cut after 12 characters;
    in scripts written without spaces each character counts as one.  Every input row is read at least once.  A null source
    counts as the empty name, a null text as empty; a source without any word is
    read once and has weight 0.
    """
    marks = F.regexp_replace(F.coalesce("text", F.lit("")), _WORD, "w")
    words = F.length(F.translate(marks, " \t\n\x0b\f\r", "")).cast("long")  # space is left at the end only
    rows = materialize(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), words.alias("n_words")))
    totals = materialize(rows.groupBy("source").agg(
        F.sum("n_words").alias("total"), F.count(F.lit(1)).alias("rows")))
    n_rows, all_words, least, most = totals.agg(
        F.sum("rows"), F.sum("total"), F.min(F.when(F.col("total") > 0, F.col("total"))), F.max("total")).first()
    exponent, scale, budget = 1.0, 1.0, 0.0
    share = F.col("total") / float(all_words or 1)
    if all_words:
        sources = totals.where("total > 0")

        def spread(x: float) -> float:
            """Entropy of the weights for an exponent."""
            power = F.pow(share, F.lit(x))
            whole, logs = sources.agg(F.sum(power), F.sum(power * F.log(share))).first()
            return math.log(whole) - x * logs / whole

        if max_repeats is not None:  # depends on the smallest and the largest source alone
            exponent = mixing_exponent([least / all_words, most / all_words], max_repeats)
        else:
            exponent = bisect_exponent(lambda x: spread(x) <= target_entropy)
        scale = sources.agg(F.sum(F.pow(share, F.lit(exponent)))).first()[0]
        budget = most * scale / (most / all_words) ** exponent
    weight = F.when(F.col("total") > 0, F.pow(share, F.lit(exponent)) / scale)
    repeats = F.greatest(F.lit(1.0), F.round(F.try_divide(F.col("weight") * budget, "total"), 9))
    plan = (totals.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
            .withColumn("repeats", F.coalesce(repeats, F.lit(1.0)))
            .select("source", "total", "weight", "repeats"))
    passes = (rows.join(plan, "source")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)))
              .withColumn("order", F.xxhash64(F.lit(seed), "pass", "doc_id")))
    bits = range_bits(n_rows or 0)
    at = F.try_divide(F.col("pass") * F.col("total") + F.col("start"), F.col("repeats") * F.col("total"))
    blocks = max(1, math.ceil(budget / block_words))
    read = (running(passes, ["source", "pass"], "order", "doc_id", "start", bits, F.col("n_words"))
            .withColumn("at", F.coalesce(at, F.lit(0.0)))
            .where("pass = 0 or at < 1")
            .withColumn("block", F.least(F.floor(F.col("at") * blocks), F.lit(blocks - 1)).cast("long")))
    return (running(read.withColumn("turn", F.xxhash64(F.lit(seed), "order")), ["block"], "turn", "doc_id",
                    "place", bits)
            .select("doc_id", "source", "n_words", "weight", "pass", "block", "place"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The reading schedule of the whole ``documents`` table."""
    return mixing_schedule(read_table(spark, folder, "documents"))


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as the schedule reads them: repeated by weight, in block order.

    A column ``reading`` is added: the block times 2 to the 32 plus the place in it.  It
    differs each time a document is read, and sorting by it gives the schedule's order
    back wherever the rows have been stored since.  Any other columns are kept, whatever
    their names.  Of rows that repeat a ``doc_id`` one is read; each row without one is
    read too.  Null texts and sources count as empty, and no documents give no rows.
    """
    docs = docs.drop("reading")
    # Numbers tell rows without an id apart; they are stored, as another run could deal them anew.
    unnamed = materialize(docs.where("doc_id is null").withColumn("_row", F.monotonically_increasing_id() + 1))
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("_row", F.lit(0).cast("long"))
    keyed = named.unionByName(unnamed).withColumn("_key", F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), "_row"))
    schedule = mixing_schedule(keyed.select(F.col("_key").alias("doc_id"), "source", "text")).select(
        F.col("doc_id").alias("_key"), (F.shiftleft("block", 32) + F.col("place")).alias("reading"))
    return (keyed.join(schedule, "_key").repartitionByRange("reading").sortWithinPartitions("reading")
            .select(*docs.columns, "reading"))
