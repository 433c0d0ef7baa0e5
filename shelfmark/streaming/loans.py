"""Streaming jobs on the loan topic besides popularity.

* ``run_enrichment`` -- loan events joined to the catalogue and members
  (a stream-static join per micro-batch), one row per message.
* ``run_recommendation_stream`` -- members who borrow get fresh
  recommendations from their latest ledger loan, appended to the
  recommendation log each micro-batch.

Both write outputs partitioned by batch id, so a replayed batch replaces
its own rows, and both drop messages an earlier batch already handled
(redelivered copies).
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import loan_events as le
from shelfmark.operators import reports as r
from shelfmark.operators import similarity as s
from shelfmark.plans.recommend import TOP_K
from shelfmark.schemas import RECOMMENDATIONS
from shelfmark.sources.versioned import (VersionedTable, path_exists, read_output,
                                         write_batch_partition)
from shelfmark.streaming.redelivery import drop_processed


def run_enrichment(spark: SparkSession, messages: DataFrame, books: DataFrame,
                   members: DataFrame, out_root: str, trigger: dict | None = None,
                   await_end: bool = True):
    """Start the enrichment job; output under ``out_root/enriched``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        events = drop_processed(spark, le.accepted_loan_events(batch),
                                os.path.join(out_root, "enriched"), batch_id).persist()
        try:
            arrivals = events.select(*le.MESSAGE_KEY, "arrival_ts")
            enriched = le.enrich_loan_events(events, books, members).join(arrivals, le.MESSAGE_KEY)
            write_batch_partition(enriched.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                                  os.path.join(out_root, "enriched"))
        finally:
            events.unpersist()

    query = (messages.writeStream.foreachBatch(write)
             .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "enrich"))
             .trigger(**(trigger or {"availableNow": True})).start())
    if await_end:
        query.awaitTermination()
    return query


def run_recommendation_stream(spark: SparkSession, messages: DataFrame, loans: DataFrame,
                              books: DataFrame, out_root: str, trigger: dict | None = None,
                              await_end: bool = True):
    """Start the recommendation job.

    Book vectors do not change while the job runs.  Every start writes them
    as a new complete version, so a start after an interrupted write or a
    changed catalogue is safe; every micro-batch reads only the loans of the
    members it saw and scores their distinct latest-loan books.
    """
    stored = VersionedTable(spark, os.path.join(out_root, "book_vectors"))
    vectors = s.unit_vectors(books)
    stored.write(vectors)
    vectors = stored.read(vectors.schema)
    all_books = books.select("book_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        users = le.accepted_loan_events(batch).select("user_id").distinct()
        mine = (r.last_loan_per_user(loans.join(users, "user_id", "left_semi"))
                .select("user_id", F.col("book_id").alias("seed")))
        top = s.top_similar(vectors, all_books, mine.select("seed").distinct(), TOP_K)
        now = datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0)
        recs = (mine.join(top, "seed")
                .select("user_id", "rank", F.col("seed").alias("seed_book_id"), "book_id", "score",
                        F.lit(now).cast("timestamp").alias("created_ts"),
                        F.lit(batch_id).cast("bigint").alias("batch_id")))
        write_batch_partition(recs, os.path.join(out_root, "recommendation_log"))

    query = (messages.writeStream.foreachBatch(write)
             .option("checkpointLocation", os.path.join(out_root, "_checkpoints", "recommend"))
             .trigger(**(trigger or {"availableNow": True})).start())
    if await_end:
        query.awaitTermination()
    return query


def latest_stream_recommendations(spark: SparkSession, out_root: str) -> DataFrame:
    """Each member's rows from the latest batch that recommended to them."""
    path = os.path.join(out_root, "recommendation_log")
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "user_id bigint, rank int, seed_book_id bigint, book_id bigint, score double")
    log = read_output(spark, path, RECOMMENDATIONS)
    newest = log.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return (log.join(newest, ["user_id", "batch_id"])
            .select("user_id", "rank", "seed_book_id", "book_id", "score"))
