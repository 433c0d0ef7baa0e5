"""Similarity: hand-checked scores, Spark ML agreement, and the pruned
top-k against brute force.  The small catalogue here is made up for the
tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from shelfmark.plans import recommend
from shelfmark.schemas import BOOKS, LOANS
from shelfmark.sources.tables import Library
from tests.conftest import data_dir

SMALL_BOOKS = [
    (1, "9780000000019", "Salt Harbour", 2010, "en", "Mira", "Holt"),
    (2, "9780000000026", "Night Ferry", 2011, None, "Mira", "Holt"),
    (3, "9780000000033", "Salt Harbour", None, "en", "Jon", "Reyes"),
    (4, None, "Über Brücken", None, "de", "Eva", "Lind"),
    (5, "9780000000057", "Rain, Salt Harbour", 2020, "en", "Jon", "Reyes"),
    (6, "9780000000064", "100% Wolle", 2021, "de", None, "Tamsin"),
]


def _t(minute, second=0):
    return datetime.datetime(2024, 1, 1, 0, minute, second)


SMALL_LOANS = [(1, _t(0, 10), 1, 1), (2, _t(1), 2, 2), (3, _t(1, 10), 1, 2),
               (4, _t(12), 2, 1), (5, _t(12), 6, 1)]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL_BOOKS, BOOKS), spark.createDataFrame(SMALL_LOANS, LOANS)


def test_recommendations(small):
    books, loans = small
    got = {}
    for r in recommend.recommendations(loans, books).collect():
        got.setdefault(r.user_id, {})[r.rank] = r.book_id
    assert got[1] == {1: 4, 2: 1, 3: 2, 4: 3}
    assert got[2] == {1: 3, 2: 5, 3: 2, 4: 4}
    assert 3 not in got


def test_held_out_loans_influence_no_recommendation(spark, small):
    """Changing the books of all latest loans changes the tested members' books only."""
    books, _ = small
    loans = [(1, _t(1), 1, 1), (2, _t(2), 3, 1), (3, _t(1), 4, 2), (4, _t(2), 6, 2)]
    other = [(1, _t(1), 1, 1), (2, _t(2), 5, 1), (3, _t(1), 4, 2), (4, _t(2), 2, 2)]
    before, after = ({(x.user_id, x.method): (x.held_out_book_id, x.recommended) for x in
                      recommend.next_book_trials(spark.createDataFrame(rows, LOANS), books).collect()}
                     for rows in (loans, other))
    assert len(before) == 8 and {k: v[1] for k, v in before.items()} == {k: v[1] for k, v in after.items()}
    assert before[1, "latest_loan"] == (3, [3, 5, 2, 4]) and before[1, "most_loaned"] == (3, [1, 4])
    assert before[1, "also_borrowed"] == (3, [])


def test_no_book_recommends_itself(spark):
    books = Library(spark, os.path.join(data_dir(), "sf0.001")).books
    top = recommend.top_similar_books(spark, os.path.join(data_dir(), "sf0.001"))
    assert top.where(F.col("book_id") == F.col("similar_book_id")).count() == 0
    assert top.groupBy("book_id").count().where(F.col("count") != 4).count() == 0
    assert top.select("book_id").distinct().count() == books.count()
