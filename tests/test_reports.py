"""Report edge cases on a small hand-made library (names and titles are made up)."""

import datetime

import pytest
from shelfmark.operators import reports as r
from shelfmark.schemas import BOOKS, LOANS, MEMBERS

BOOKS_ROWS = [
    (1, "9780000000019", "Salt Harbour", 2010, "en", "Mira", "Holt"),
    (2, "9780000000026", "Night Ferry", 2011, None, "Mira", "Holt"),
    (3, "9780000000033", "Salt Harbour", None, "en ", "Jon", "Reyes"),
    (4, None, "Über Brücken", None, "DE", "Eva", "Lind"),
    (5, "9780000000057", "Rain, Salt Harbour", 2020, "en", "Jon", "Reyes"),
    (6, "9780000000064", "100% Wolle", 2021, "de", None, "Tamsin"),
    (7, "9780000000071", "Back\\slash_title", 2022, "", "Ana", "Berg"),
]
MEMBER_ROWS = [(1, "ana", "Ana", "Berg"), (2, "dana", "Dana", "Cole"), (3, "olu", None, None)]


def _t(minute):
    return datetime.datetime(2024, 1, 1, 0, minute)


LOAN_ROWS = [(1, _t(0), 1, 1), (2, _t(1), 2, 2), (3, _t(1), 1, 2), (4, _t(12), 2, 1),
             (5, _t(12), 6, 1), (6, _t(13), 99, 3)]


@pytest.fixture(scope="module")
def lib(spark):
    return (spark.createDataFrame(BOOKS_ROWS, BOOKS), spark.createDataFrame(MEMBER_ROWS, MEMBERS),
            spark.createDataFrame(LOAN_ROWS, LOANS))


def _ids(df, col="book_id"):
    return sorted(row[col] for row in df.collect())


def test_title_search_wildcards_and_literals(lib):
    books, _, _ = lib
    assert _ids(r.search_books(books, "Salt")) == [1, 3, 5]
    assert _ids(r.search_books(books, "salt")) == []
    assert _ids(r.search_books(books, "%")) == [1, 2, 3, 4, 5, 6, 7]
    assert _ids(r.search_books(books, "100%", literal=True)) == [6]
    assert _ids(r.search_books(books, "k\\s")) == [7]
    assert _ids(r.search_books(books, "a_h")) == [7]
    assert _ids(r.search_books(books, "a_h", literal=True)) == []
    # A composed umlaut does not match the decomposed title.
    assert _ids(r.search_books(books, "Über")) == []


def test_member_lookup_and_history(lib):
    books, members, loans = lib
    assert _ids(r.find_users(members, "ana"), "user_id") == [1, 2]
    assert _ids(r.user_loan_history(loans, books, members, "ana"), "loan_id") == [1, 4, 5]
    assert _ids(r.user_loan_history(loans, books, members, "ana", substring=True),
                "loan_id") == [1, 2, 3, 4, 5]


def test_totals_top_and_orphans(lib):
    books, members, loans = lib
    totals = r.library_totals(books, loans, members).first()
    assert (totals.total_books, totals.total_loans, totals.total_users) == (7, 6, 3)
    top = [(row["rank"], row.book_id, row.loan_count)
           for row in r.top_loaned_books(loans, books).collect()]
    assert top[:3] == [(1, 1, 2), (2, 2, 2), (3, 6, 1)]
    missing = [row for row in r.top_loaned_books(loans, books).collect() if row.book_id == 99][0]
    assert missing.title is None
    ledger = {row.loan_id: row for row in r.loan_ledger(loans, books, members).collect()}
    assert ledger[6].title is None and ledger[6].user_name == "olu"


def test_language_mix_normalises(lib):
    books, _, loans = lib
    got = {row.language: (row.loan_count, row.book_count)
           for row in r.loans_per_language(loans, books).collect()}
    assert got == {"en": (2, 1), None: (3, 2), "de": (1, 1)}


def test_last_loan_tie_goes_to_higher_loan_id(lib):
    _, _, loans = lib
    got = {row.user_id: row.book_id for row in r.last_loan_per_user(loans).collect()}
    assert got == {1: 6, 2: 1, 3: 99}
