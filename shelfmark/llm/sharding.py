"""Even shards that keep linked documents together, by balanced label propagation.

Documents start in shards by hash.  In each round every group of linked
documents votes: its leading shard is the one that holds most of it, and its
other members ask to move there.  A group too large for one shard has as many
leading shards as it needs.  Quotas then make the sizes exact: rows beyond a
shard's quota go to shards with room, documents without links first, since
moving them cuts no link.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.corpus import range_bits, read_table, running
from shelfmark.session import materialize

#: Groups above this size are cut at a quota by document, smaller ones stay whole.
_LARGE_GROUP = 1000


def _interval(position: Column, starts: list[int]) -> Column:
    """Index of the last interval that starts at or before ``position``."""
    ends = F.array(*(F.lit(s).cast("long") for s in starts))
    return F.size(F.filter(ends, lambda s: s <= position)) - 1


def _pick(values: list[int], index: Column) -> Column:
    return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), (index + 1).cast("int"))


def _within_quotas(rows: DataFrame, shards: int, total: int, bits: int) -> DataFrame:
    """Place rows in the shards they ask for, as far as the quotas allow.

    Adds ``slot``, the row's place in its shard.  Rows are numbered within the
    shard they ask for; those past its quota fill the places that other shards
    have left, in order.
    """
    asked = {r["wish"]: r["n"] for r in rows.groupBy("wish").agg(F.count(F.lit(1)).alias("n")).collect()}
    held = [asked.get(j, 0) for j in range(shards)]
    quota = [total // shards + (j < total % shards) for j in range(shards)]
    past = [0, *accumulate(max(0, h - q) for h, q in zip(held, quota))]
    open_shards = [j for j in range(shards) if held[j] < quota[j]] or [0]
    room = [0, *accumulate(quota[j] - held[j] for j in open_shards)]
    wish = F.col("wish")
    spare = F.col("number") - _pick(quota, wish) + _pick(past, wish)
    opening = _interval(spare, room[:-1])
    stays = F.col("number") < _pick(quota, wish)
    return (running(rows, ["wish"], "place", "doc_id", "number", bits)
            .withColumn("shard", F.when(stays, wish).otherwise(_pick(open_shards, opening)).cast("int"))
            .withColumn("slot", F.when(stays, F.col("number")).otherwise(
                spare - _pick(room[:-1], opening) + _pick([held[j] for j in open_shards], opening)))
            .drop("wish", "place", "number"))


def balanced_shards(rows: DataFrame, shards: int, rounds: int = 2) -> DataFrame:
    """Put rows into ``shards`` shards whose row counts differ by one at most.

    ``rows`` has ``doc_id`` and ``link``; rows with equal links are linked, a
    null link links with nothing.  Other columns are carried along.  Adds
    ``shard`` and ``slot`` (from 0 without gaps in each shard).  Rows that repeat
    a ``doc_id`` or lack one are placed like any other row.
    """
    spot = F.xxhash64(F.lit("shard"), "doc_id")
    rows = materialize(rows.withColumn("shard", F.pmod(spot, F.lit(shards)).cast("int")))
    total = rows.count()
    if not total:
        return rows.withColumn("slot", F.lit(0).cast("long"))
    quota, bits = max(1, total // shards), range_bits(total // shards)
    for _ in range(rounds):
        votes = rows.where("link is not null").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
        leaders = materialize(votes.groupBy("link").agg(
            F.sum("n").alias("members"),
            F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "shard"))).alias("ranked"))
            .where("members > 1")
            .select("link", "members", F.slice(
                "ranked.shard", F.lit(1), F.ceil(F.col("members") / quota).cast("int")).alias("leaders")))  # lets Spark split a hot link
        leading = F.element_at("leaders", (F.pmod(spot, F.size("leaders")) + 1).cast("int"))
        half, quarter = F.lit(-(1 << 63)), F.lit(1 << 62)
        asking = (rows.drop("slot").join(leaders, "link", "left")
                  .withColumn("wish", F.when(F.col("leaders").isNull() | F.array_contains("leaders", F.col("shard")),
                                             F.col("shard")).otherwise(leading))
                  .withColumn("place", F.when(F.col("members").isNull(), F.shiftrightunsigned(spot, 1).bitwiseOR(half))
                              .when(F.col("members") > _LARGE_GROUP, F.shiftrightunsigned(spot, 2))
                              .otherwise(F.shiftrightunsigned(F.xxhash64("link"), 2).bitwiseOR(quarter)))
                  .drop("leaders", "members", "shard"))
        rows = materialize(_within_quotas(materialize(asking), shards, total, bits))
    return rows


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents in even shards, with equal texts together where they fit.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and 8 more), ``text_crc32``, ``law``
    (``rows``: row counts are at most one apart), ``shard``, ``slot`` and
    ``grown_shard`` (null, as adding a shard deals all rows anew).  A null text
    has no bytes and is linked with nothing.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("link"))
    return balanced_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
