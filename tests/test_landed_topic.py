"""Jobs over a loan topic in several files, and topics that jobs write themselves.

The loans and messages here are made up for the tests.
"""

import datetime
import json
import random

import pytest
from pyspark.sql import functions as F
from shelfmark.operators.loan_events import accepted_loan_events
from shelfmark.plans import catalog
from shelfmark.plans.recommend import recommendations
from shelfmark.schemas import BOOKS, LANDED_MESSAGE, PROVIDER_RECORDS

START = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)


def _message(offset, file_no, minute, book=1, user=1):
    value = json.dumps({"user_id": user, "book_id": book, "timestamp": int(START.timestamp()) + 60 * minute})
    return (offset, 0, START + datetime.timedelta(hours=file_no, seconds=offset), None, value.encode(), file_no)


@pytest.fixture
def messages(spark):
    rows = [_message(1, 2, 0), _message(2, 2, 1), _message(3, 10, 60), _message(4, 10, 61, 2),
            _message(5, 11, 90), _message(6, 12, 0), _message(7, 12, 88), _message(7, 12, 88), _message(8, 12, 0, 3),
            (9, 0, START, None, b"junk", 12)]
    return spark.createDataFrame(rows, LANDED_MESSAGE)


def _counts(df, column="loan_count"):
    return {(r.window_start.minute + 60 * r.window_start.hour, r.book_id): r[column] for r in df.collect()}


def test_ties_between_provider_records(spark):
    def record(isbn, title="t", authors=("X Y",), year="2001", language="en", provider="p"):
        return (provider, 1, isbn, title, None if authors is None else list(authors), year, language, START)

    ties = [[record("a", year=None), record("a")], [record("b", authors=None), record("b")],
            [record("c", language=None), record("c", language="zz")], [record("d", title=None), record("d", title="")],
            [record("e", authors=("B",)), record("e", authors=(None, "Z"))],
            [record("f", year="9", provider="a"), record("f", year="1", provider="b")]]
    for order in (1, -1):
        table = spark.createDataFrame([r for pair in ties for r in pair[::order]], PROVIDER_RECORDS)
        best = {r.isbn: r for r in catalog.c.best_provider_records(table).collect()}
        assert (best["a"].year, best["b"].authors, best["c"].language) == ("2001", ["X Y"], "zz")
        assert (best["d"].title, best["e"].authors, best["f"].year) == ("", [None, "Z"], "9")


def test_filling_gaps_twice_fills_nothing_more(spark, tmp_path):
    rows = [(1, "1", "A", None, None, None, None), (2, "2", "B", 0, " ", None, "Only"), (3, None, "C", None, None, None, None),
            (4, "4", "D", None, None, None, None), (5, "5", "E", None, "de", "F", "L")]
    fetched = [("p", 1, isbn, "other", authors, year, language, START) for isbn, authors, year, language in (
        ("1", ["Ann B. Cole"], "1999", "fr"), ("2", ["Ann Cole"], "1999", "fr"), ("4", ["x" * 129], "c. 1999", "long"),
        ("5", [], "2001", None))] + [("q", 2, "4", "worse", ["Q R"], "2002", "en", START)]
    books, fetches = spark.createDataFrame(rows, BOOKS), spark.createDataFrame(fetched, PROVIDER_RECORDS)
    gained = catalog.fill_gaps(spark, books, fetches, str(tmp_path)).orderBy("book_id").collect()
    assert [tuple(r) for r in gained] == [(1, "1", "A", 1999, "fr", "Ann B.", "Cole"), (5, "5", "E", 2001, "de", "F", "L")]
    written = catalog.VersionedTable(spark, f"{tmp_path}/books").read(BOOKS)
    assert written.count() == 5
    assert catalog.fill_gaps(spark, written, fetches, str(tmp_path)).isEmpty()
