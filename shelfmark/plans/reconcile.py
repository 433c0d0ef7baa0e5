"""The loan ledger against the loan topic: what either of them misses.

The lending desk writes both separately, so a loan can reach one and not the other.
Loans carry no message id; a ledger loan and an event match if member, book and whole
second agree, and what counts is how many of each there are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import loan_events as le
from shelfmark.plans.landed import LANDED_EVENTS_SQL
from shelfmark.plans.popularity import loan_message
from shelfmark.session import materialize, run_dir
from shelfmark.sources.tables import Library
from shelfmark.sources.topics import append_messages, with_appended
from shelfmark.sources.versioned import next_batch, write_batch_partition

RECONCILE_LEDGER_WITH_TOPIC_SQL = LANDED_EVENTS_SQL + """
SELECT user_id, book_id, loan_ts, count(*) FILTER (WHERE ledger) AS ledger_count,
       count(*) FILTER (WHERE NOT ledger) AS event_count
FROM (SELECT user_id, book_id, date_trunc('second', loan_ts) AS loan_ts, true AS ledger FROM loans
      UNION ALL SELECT user_id, book_id, loan_ts, false FROM events)
GROUP BY user_id, book_id, loan_ts HAVING ledger_count <> event_count
"""

_LOAN = ["user_id", "book_id", "loan_ts"]


def ledger_topic_differences(loans: DataFrame, events: DataFrame) -> DataFrame:
    """Loans that ledger and topic have in different numbers: both counts of each.

    The two sides are counted together, so no join pairs up a loan that either side
    holds very often.
    """
    ledger = loans.select("user_id", "book_id", F.date_trunc("second", "loan_ts").alias("loan_ts"), F.lit(1).alias("ours"))
    both = ledger.unionByName(events.select(*_LOAN, F.lit(0).alias("ours")))
    return (both.groupBy(*_LOAN).agg(F.sum("ours").alias("ledger_count"), F.sum(1 - F.col("ours")).alias("event_count"))
            .where(F.col("ledger_count") != F.col("event_count")))


def reconcile(spark: SparkSession, loans: DataFrame, topic: DataFrame, out_root: str) -> DataFrame:
    """Announce ledger loans that the topic misses, and list events that the ledger misses.

    The topic is ``topic`` and what earlier runs added under ``out_root/loan_topic``;
    missing messages are added there in the topic's own columns.  Surplus events go to
    ``out_root/surplus_events`` for review, one partition for each run.  Returns the
    differences that this run found; a run right after another finds no missing message.
    """
    added, surplus = os.path.join(out_root, "loan_topic"), os.path.join(out_root, "surplus_events")
    topic = with_appended(topic, added)
    found = materialize(ledger_topic_differences(loans, le.accepted_loan_events(topic)))
    run = next_batch(spark, added, surplus)
    lacking = (found.where(F.col("ledger_count") > F.col("event_count"))
               .withColumn("copy", F.explode(F.expr("sequence(1, ledger_count - event_count)"))))
    if not lacking.isEmpty():
        append_messages(lacking.select(*_LOAN, "copy", loan_message().alias("value")), [*_LOAN, "copy"], topic, added, run)
    write_batch_partition(found.where(F.col("event_count") > F.col("ledger_count"))
                          .select("*", F.lit(run).cast("bigint").alias("batch_id")), surplus)
    return found


def reconcile_ledger_with_topic(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the library's ledger with its landed loan topic (fresh run folder)."""
    lib = Library(spark, root)
    return reconcile(spark, lib.loans, lib.landed_loan_messages, run_dir(spark, "reconcile-loans"))
