"""Popularity jobs in batch: ledger windows, KPI rebuild and merge,
loan ingestion from the topic, and publishing ledger loans as messages.

Jobs that change tables write into a fresh folder under the session's
shared folder (a new complete version per table) and return what they
wrote.  The SQL constants state the results in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import loan_events as le
from shelfmark.operators import windows as w
from shelfmark.operators.ordering import assign_ids
from shelfmark.plans.loan_topic import ACCEPTED_LOAN_EVENTS_SQL
from shelfmark.session import materialize, run_dir
from shelfmark.sources.tables import Library
from shelfmark.schemas import KPI, LOANS_ADDED, TOPIC_MESSAGE
from shelfmark.sources.versioned import (VersionedTable, next_batch, path_exists,
                                         read_output, write_batch_partition)
from shelfmark.sources.topics import append_messages, with_appended
from shelfmark.streaming.redelivery import drop_processed

LEDGER_WINDOW_COUNTS_SQL = """
WITH expanded AS (
  SELECT date_trunc('minute', loan_ts) - INTERVAL (o) MINUTE AS window_start, book_id, loan_ts
  FROM loans, range(0, 5) r(o)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, book_id,
       count(*) AS loan_count, max(loan_ts) AS last_loan_ts
FROM expanded GROUP BY window_start, book_id
"""

KPI_REBUILD_SQL = """
WITH expanded AS (
  SELECT date_trunc('minute', loan_ts) - INTERVAL (o) MINUTE AS window_start, book_id, loan_ts
  FROM loans, range(0, 5) r(o)
), counts AS (
  SELECT book_id, count(*) AS loan_count, max(loan_ts) AS last_loan_ts
  FROM expanded GROUP BY window_start, book_id
)
SELECT book_id, arg_max(loan_count, (last_loan_ts, loan_count)) AS loan_count,
       max(last_loan_ts) AS last_loan_ts
FROM counts GROUP BY book_id
"""

UPSERT_KPI_SQL = ACCEPTED_LOAN_EVENTS_SQL + """
, expanded AS (
  SELECT date_trunc('minute', loan_ts) - INTERVAL (o) MINUTE AS window_start, book_id, loan_ts
  FROM accepted, range(0, 5) r(o)
), counts AS (
  SELECT book_id, count(*) AS loan_count, max(loan_ts) AS last_loan_ts
  FROM expanded GROUP BY window_start, book_id
), cands AS (
  SELECT book_id, loan_count, last_loan_ts FROM kpi
  UNION ALL SELECT book_id, loan_count, last_loan_ts FROM counts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY book_id
                               ORDER BY last_loan_ts DESC NULLS LAST, loan_count DESC NULLS LAST) AS r
  FROM cands
)
SELECT book_id, loan_count, last_loan_ts FROM ranked WHERE r = 1
"""

LOAN_INGEST_SQL = ACCEPTED_LOAN_EVENTS_SQL + """
, fresh AS (
  SELECT a.* FROM accepted a
  WHERE a.book_id IN (SELECT book_id FROM books) AND a.user_id IN (SELECT user_id FROM members)
)
SELECT msg_partition, msg_offset,
       (SELECT max(loan_id) FROM loans)
         + row_number() OVER (ORDER BY loan_ts, msg_partition, msg_offset) AS loan_id,
       loan_ts, book_id, user_id
FROM fresh
"""

PUBLISH_LOAN_EVENTS_SQL = """
SELECT loan_id,
       '{"user_id": ' || user_id || ', "book_id": ' || book_id || ', "timestamp": '
         || CAST(floor(epoch_us(loan_ts) / 1000000) AS BIGINT) || '}' AS value
FROM loans
"""


def ledger_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sliding-window loan counts rebuilt from the loan ledger."""
    return w.window_loan_counts(Library(spark, root).loans)


def rebuild_kpi(spark: SparkSession, loans: DataFrame, kpi_base: str) -> DataFrame:
    """Recompute the KPI table from the ledger by the window rule and write it
    as a new complete version under ``kpi_base``; returns the version read back."""
    kpi = w.kpi_from_counts(w.window_loan_counts(loans))
    table = VersionedTable(spark, kpi_base)
    table.write(kpi)
    return table.read(KPI)


def kpi_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the KPI table from the ledger into a fresh run folder."""
    return rebuild_kpi(spark, Library(spark, root).loans,
                       os.path.join(run_dir(spark, "kpi-rebuild"), "kpi"))


def merge_counts_into_kpi(spark: SparkSession, kpi: DataFrame, counts: DataFrame,
                          kpi_base: str) -> DataFrame:
    """Write ``kpi`` merged with window ``counts`` as a new version under ``kpi_base``."""
    table = VersionedTable(spark, kpi_base)
    table.write(w.merge_kpi(kpi, counts))
    return table.read(KPI)


def upsert_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Merge the loan topic's window counts into the library's KPI table."""
    lib = Library(spark, root)
    counts = w.window_loan_counts(le.accepted_loan_events(lib.loan_messages))
    return merge_counts_into_kpi(spark, lib.kpi, counts,
                                 os.path.join(run_dir(spark, "upsert-kpi"), "kpi"))


LEDGER_COLUMNS = ["loan_id", "loan_ts", "book_id", "user_id"]


def current_ledger(spark: SparkSession, base_loans: DataFrame, out_root: str) -> DataFrame:
    """The base ledger plus every loan the ingestion runs under ``out_root`` appended."""
    added = os.path.join(out_root, "loans_added")
    ledger = base_loans.select(*LEDGER_COLUMNS)
    if path_exists(spark, added):
        ledger = ledger.unionByName(read_output(spark, added, LOANS_ADDED).select(*LEDGER_COLUMNS))
    return ledger


def ingest_loans(spark: SparkSession, messages: DataFrame, loans: DataFrame, books: DataFrame,
                 members: DataFrame, out_root: str) -> DataFrame:
    """Append loan events from the topic to the ledger.

    Accepted events naming a known book and member become loans with new
    ids above every existing id, increasing with (loan_ts, msg_partition,
    msg_offset).  Only the new rows are written: ``loans_added`` under
    ``out_root`` holds one partition per run (message key, arrival time and
    the loan), so the ledger is the base table plus these partitions and no
    run copies it.  ``refused`` holds rejected messages and orphans with a
    reason.  Messages an earlier run already appended are skipped, so a
    re-run adds no loan twice.  Returns the loans added by this run.
    """
    added_dir = os.path.join(out_root, "loans_added")
    refused_dir = os.path.join(out_root, "refused")
    run = next_batch(spark, added_dir, refused_dir)
    # Decoded once and reused by the range check, the new loans and the refusals.
    parsed = le.parse_loan_events(messages).persist()
    try:
        accepted = parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")
        accepted = drop_processed(spark, accepted, added_dir, run)
        flagged = le.flag_unknown_references(accepted, books, members)
        fresh = flagged.where(F.col("reason").isNull()).drop("reason")
        start = (current_ledger(spark, loans, out_root).agg(F.max("loan_id").alias("m"))
                 .first().m or 0)
        numbered = assign_ids(fresh, start, ["loan_ts", "msg_partition", "msg_offset"], "loan_id")
        tag = F.lit(run).cast("bigint").alias("batch_id")
        write_batch_partition(numbered.select(*le.MESSAGE_KEY, "arrival_ts", *LEDGER_COLUMNS, tag),
                              added_dir)
        refused = (parsed.where(F.col("reject_reason").isNotNull())
                   .select(*le.MESSAGE_KEY, F.col("reject_reason").alias("reason"))
                   .unionByName(flagged.where(F.col("reason").isNotNull())
                                .select(*le.MESSAGE_KEY, "reason")))
        write_batch_partition(refused.select("*", tag), refused_dir)
    finally:
        parsed.unpersist()
    return (read_output(spark, added_dir, LOANS_ADDED).where(F.col("batch_id") == run)
            .select(*le.MESSAGE_KEY, *LEDGER_COLUMNS))


def loan_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole loan topic into the ledger (fresh run folder)."""
    lib = Library(spark, root)
    return ingest_loans(spark, lib.loan_messages, lib.loans, lib.books, lib.members,
                        run_dir(spark, "loan-ingest"))


def loan_message() -> Column:
    """A loan as the JSON text the popularity job reads.

    Fixed key order and spacing; the time is whole epoch seconds, rounded
    down (integer arithmetic, exact for any timestamp).
    """
    seconds = F.expr("(unix_micros(loan_ts) - pmod(unix_micros(loan_ts), 1000000)) div 1000000")
    return F.format_string('{"user_id": %d, "book_id": %d, "timestamp": %d}',
                           F.col("user_id"), F.col("book_id"), seconds)


def loan_message_values(loans: DataFrame) -> DataFrame:
    """``(loan_id, value)``: the message of each loan."""
    return loans.select("loan_id", loan_message().alias("value"))


def publish_events(df: DataFrame, path: str | None = None, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Write ``(…, value)`` rows to a topic (``fmt="kafka"`` with its options)
    or to a folder of files."""
    writer = df.write.format(fmt)
    if options:
        writer = writer.options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("errorifexists").save(path)


def announce_loans(loans: DataFrame, topic: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Add a message for each loan to a topic folder; returns ``(loan_id, value)`` as read back.

    The loan id is the message key, so a message can be traced to its loan.
    """
    sent = append_messages(loan_message_values(loans), ["loan_id"], topic, path, batch_id, key_col="loan_id")
    return sent.select(F.col("msg_key").cast("string").cast("bigint").alias("loan_id"),
                       F.col("msg_value").cast("string").alias("value"))


def publish_loan_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish every ledger loan as a loan-topic message into a fresh topic folder."""
    out = os.path.join(run_dir(spark, "publish-loans"), "loan_topic")
    return announce_loans(Library(spark, root).loans, spark.createDataFrame([], TOPIC_MESSAGE), out, 1)


_LENT = ("request_id bigint, loan_id bigint, loan_ts timestamp, book_id bigint, user_id bigint, "
         "value string, batch_id bigint")
_REFUSED = "request_id bigint, run_time timestamp, batch_id bigint"


def lend(spark: SparkSession, requests: DataFrame, books: DataFrame, members: DataFrame,
         loans: DataFrame, run_time: datetime.datetime, out_root: str, topic: DataFrame | None = None) -> DataFrame:
    """Lend (book, member) pairs at ``run_time`` and announce each loan.

    A request naming an unknown or null book or member is refused.  Accepted
    ones get ids above every existing loan, in request order.  Under
    ``out_root``, ``refused_requests`` holds refusals with a reason,
    ``loans_lent`` the loans with their messages, and ``loan_topic`` the messages in
    the topic's own columns, at offsets that ``topic`` doesn't use.  A request is
    handled once for each run time, so repeating a run lends nothing, and requests
    that come later can still be lent at the same time.
    """
    time = int(run_time.timestamp())
    lent_dir, refused_dir, topic_dir = (os.path.join(out_root, name)
                                        for name in ("loans_lent", "refused_requests", "loan_topic"))
    lent = read_output(spark, lent_dir, _LENT)
    now = F.timestamp_seconds(F.lit(time))
    handled = (lent.where(F.col("loan_ts") == now).select("request_id")
               .unionByName(read_output(spark, refused_dir, _REFUSED).where(F.col("run_time") == now)
                            .select("request_id")))
    waiting = requests.select("request_id", "book_id", "user_id").join(handled, "request_id", "left_anti")
    flagged = materialize(le.flag_unknown_references(waiting, books, members))
    if not flagged.isEmpty():
        batch = next_batch(spark, lent_dir, refused_dir)
        tag = F.lit(batch).cast("bigint").alias("batch_id")
        start = (loans.select("loan_id").unionByName(lent.select("loan_id"))
                 .agg(F.max("loan_id")).first()[0] or 0)
        accepted = (assign_ids(flagged.where(F.col("reason").isNull()), start, ["request_id"], "loan_id")
                    .withColumn("loan_ts", now))
        new = materialize(accepted.join(loan_message_values(accepted), "loan_id"))
        write_batch_partition(new.select("request_id", *LEDGER_COLUMNS, "value", tag), lent_dir)
        write_batch_partition(flagged.where(F.col("reason").isNotNull())
                              .select("request_id", "book_id", "user_id", "reason", now.alias("run_time"), tag),
                              refused_dir)
        lent = read_output(spark, lent_dir, _LENT)
    # Announced last and from what was written: a run that failed before is made up for here.
    announced = read_output(spark, topic_dir, "msg_key binary").select(
        F.col("msg_key").cast("string").cast("bigint").alias("loan_id"))
    silent = lent.join(announced, "loan_id", "left_anti")
    if not silent.isEmpty():
        empty = spark.createDataFrame([], TOPIC_MESSAGE)
        announce_loans(silent, empty if topic is None else topic, topic_dir, next_batch(spark, topic_dir))
    return lent.where(F.col("loan_ts") == now).select("request_id", *LEDGER_COLUMNS, "value")


RUN_TIME = datetime.datetime(2025, 4, 1, tzinfo=datetime.timezone.utc)


def lend_books(spark: SparkSession, root: str, run_time: datetime.datetime = RUN_TIME) -> DataFrame:
    """Lend the library's waiting requests at ``run_time`` (fresh run folder)."""
    lib = Library(spark, root)
    return lend(spark, lib.loan_requests, lib.books, lib.members, lib.loans, run_time, run_dir(spark, "lend-books"))


def lend_and_count(spark: SparkSession, lib: Library, run_time: datetime.datetime, out_root: str) -> DataFrame:
    """Lend the waiting requests, then bring the KPI table up to date from the whole topic.

    The announcements join the topic that already holds ``loan_messages``; both are
    read and counted as any topic messages.  The KPI table grows by a new version.
    """
    lend(spark, lib.loan_requests, lib.books, lib.members, lib.loans, run_time, out_root, lib.loan_messages)
    topic = with_appended(lib.loan_messages, os.path.join(out_root, "loan_topic"))
    counts = w.window_loan_counts(le.accepted_loan_events(topic))
    return merge_counts_into_kpi(spark, lib.kpi, counts, os.path.join(out_root, "kpi"))


def lend_and_update_popularity(spark: SparkSession, root: str, run_time: datetime.datetime = RUN_TIME) -> DataFrame:
    """Lend the library's waiting requests and return the KPI table afterwards (fresh run folder)."""
    return lend_and_count(spark, Library(spark, root), run_time, run_dir(spark, "lend-and-count"))


LEND_BOOKS_SQL = """
SELECT request_id,
       (SELECT max(loan_id) FROM loans) + row_number() OVER (ORDER BY request_id) AS loan_id,
       TIMESTAMP '2025-04-01 00:00:00' AS loan_ts, book_id, user_id,
       '{"user_id": ' || user_id || ', "book_id": ' || book_id || ', "timestamp": 1743465600}' AS value
FROM loan_requests
WHERE book_id IN (SELECT book_id FROM books) AND user_id IN (SELECT user_id FROM members)
"""

LEND_AND_UPDATE_POPULARITY_SQL = UPSERT_KPI_SQL.replace("""SELECT date_trunc('minute', loan_ts) - INTERVAL (o) MINUTE AS window_start, book_id, loan_ts
  FROM accepted,""", """SELECT date_trunc('minute', loan_ts) - INTERVAL (o) MINUTE AS window_start, book_id, loan_ts
  FROM (SELECT book_id, loan_ts FROM accepted UNION ALL
        SELECT book_id, TIMESTAMP '2025-04-01' FROM loan_requests
        WHERE book_id IN (SELECT book_id FROM books) AND user_id IN (SELECT user_id FROM members)),""")
