"""Batch jobs that append to tables: ids, re-runs and replays."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from shelfmark.plans.catalog import current_catalogue, load_isbn_file
from shelfmark.plans.popularity import current_ledger, ingest_loans, lend
from shelfmark.sources.files import read_isbn_list
from shelfmark.sources.tables import Library
from tests.conftest import data_dir


def test_loan_ingest_rerun_adds_nothing(spark):
    lib = Library(spark, os.path.join(data_dir(), "sf0.001"))
    out = tempfile.mkdtemp(prefix="shelfmark-ingest-")
    first = ingest_loans(spark, lib.loan_messages, lib.loans, lib.books, lib.members, out)
    added = first.collect()
    assert added
    top = lib.loans.agg(F.max("loan_id")).first()[0]
    ids = sorted(r.loan_id for r in added)
    assert ids == list(range(top + 1, top + 1 + len(added)))
    by_order = sorted(added, key=lambda r: (r.loan_ts, r.msg_partition, r.msg_offset))
    assert [r.loan_id for r in by_order] == ids
    again = ingest_loans(spark, lib.loan_messages, lib.loans, lib.books, lib.members, out)
    assert again.count() == 0
    ledger = current_ledger(spark, lib.loans, out)
    assert ledger.count() == lib.loans.count() + len(added)
    assert ledger.select("loan_id").distinct().count() == ledger.count()


def test_bulk_load_rerun_adds_nothing(spark):
    lib = Library(spark, os.path.join(data_dir(), "odd"))
    out = tempfile.mkdtemp(prefix="shelfmark-bulk-")
    first = load_isbn_file(spark, lib.isbn_lines, lib.provider_records, lib.books, out).collect()
    assert first
    assert len({r.isbn for r in first}) == len(first)
    again = load_isbn_file(spark, lib.isbn_lines, lib.provider_records, lib.books, out)
    assert again.count() == 0
    catalogue = current_catalogue(spark, lib.books, out)
    assert catalogue.count() == lib.books.count() + len(first)
    assert catalogue.select("book_id").distinct().count() == catalogue.count()


def test_published_messages_parse_back(spark):
    """Ledger loans published as topic messages decode to the same loans."""
    from shelfmark.operators.loan_events import parse_loan_events
    from shelfmark.plans.popularity import loan_message_values

    lib = Library(spark, os.path.join(data_dir(), "odd"))
    values = loan_message_values(lib.loans)
    as_topic = values.select(F.col("loan_id").alias("msg_offset"),
                             F.lit(0).alias("msg_partition"),
                             F.current_timestamp().alias("arrival_ts"),
                             F.lit(None).cast("binary").alias("msg_key"),
                             F.col("value").cast("binary").alias("msg_value"))
    back = parse_loan_events(as_topic)
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    loans = lib.loans.select(F.col("loan_id").alias("msg_offset"), F.col("user_id").alias("u"),
                             F.col("book_id").alias("b"),
                             F.date_trunc("second", "loan_ts").alias("t"))
    joined = back.join(loans, "msg_offset")
    mismatched = joined.where((F.col("user_id") != F.col("u")) | (F.col("book_id") != F.col("b"))
                              | (F.col("loan_ts") != F.col("t")))
    assert joined.count() == loans.count()
    assert mismatched.count() == 0
    sample = values.first().value
    assert sample.startswith('{"user_id": ') and ', "book_id": ' in sample \
        and ', "timestamp": ' in sample


def test_refusals_of_every_run_are_kept(spark):
    lib = Library(spark, os.path.join(data_dir(), "sf0.001"))
    out = tempfile.mkdtemp(prefix="shelfmark-refused-")
    for text in ("no isbn", "nor this"):
        lines = spark.createDataFrame([(1, text)], "line_no long, line string")
        assert load_isbn_file(spark, lines, lib.provider_records, lib.books, out).count() == 0
    refused = spark.read.parquet(os.path.join(out, "refused_lines"))
    assert {(r.batch_id, r.isbn) for r in refused.collect()} == {(1, "noisbn"), (2, "northis")}
    for _ in range(2):
        ingest_loans(spark, lib.loan_messages.limit(20), lib.loans, lib.books.limit(0), lib.members, out)
    runs = spark.read.parquet(os.path.join(out, "refused")).groupBy("batch_id").count().collect()
    assert len(runs) == 2 and len({r["count"] for r in runs}) == 1


def test_lending_twice_at_one_time_lends_once(spark):
    lib = Library(spark, os.path.join(data_dir(), "sf0.001"))
    out = tempfile.mkdtemp(prefix="shelfmark-lend-")
    book, user = lib.books.first().book_id, lib.members.first().user_id
    asked = spark.createDataFrame([(3, book, user), (1, book, user), (2, None, user), (4, -1, user)],
                                  "request_id long, book_id long, user_id long")
    noon = datetime.datetime(2025, 4, 1, 12, tzinfo=datetime.timezone.utc)
    first = lend(spark, asked, lib.books, lib.members, lib.loans, noon, out).orderBy("request_id").collect()
    top = lib.loans.agg(F.max("loan_id")).first()[0]
    assert [(r.request_id, r.loan_id) for r in first] == [(1, top + 1), (3, top + 2)]
    assert first[0].value == f'{{"user_id": {user}, "book_id": {book}, "timestamp": 1743508800}}'
    assert lend(spark, asked, lib.books, lib.members, lib.loans, noon, out).count() == 2
    later = lend(spark, asked, lib.books, lib.members, lib.loans, noon + datetime.timedelta(hours=1), out)
    assert sorted(r.loan_id for r in later.collect()) == [top + 3, top + 4]
    assert spark.read.parquet(os.path.join(out, "loan_topic")).count() == 4
    assert spark.read.parquet(os.path.join(out, "refused_requests")).count() == 4


def test_isbn_lists_are_numbered_by_path(spark):
    folder = tempfile.mkdtemp(prefix="shelfmark-lists-")
    for name, lines in (("a.txt", ["1"]), ("b.txt", ["2", "3", "4" * 50])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    rows = read_isbn_list(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "1"), (2, "2"), (3, "3"), (4, "4" * 50)]


def _loans_a_minute_apart(spark, n=400):
    return spark.range(n).selectExpr("id % 3 AS book_id", "timestamp_seconds(1704067200 + id * 37) AS loan_ts",
                                     "timestamp_seconds(1704067200 + id * 37 + id % 7 * 200) AS arrival_ts",
                                     "0 AS msg_partition", "id AS msg_offset")


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
