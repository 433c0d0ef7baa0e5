"""Catalogue, member and ledger reports over a library folder.

Each function takes a Spark session and a library folder and returns a
lazy DataFrame; the SQL constants state the same results in plain SQL
(DuckDB dialect, one view per table) and the test suite compares the two.
Search texts are the front end's example searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import reports as r
from shelfmark.sources.tables import Library

BOOK_SEARCH_TEXT = "river"
LITERAL_SEARCH_TEXT = "100% "
MEMBER_SEARCH_TEXT = "ka1"
LOAN_SEARCH_TEXT = "Nacht"
HISTORY_MEMBER_ID = 1
HISTORY_SUBSTRING_TEXT = "mi1"

LIST_BOOKS_SQL = """
SELECT book_id, isbn, title, publishing_year, language, author_first_name, author_last_name
FROM books
"""

SEARCH_BOOKS_SQL = LIST_BOOKS_SQL + "WHERE title LIKE '%river%'"

SEARCH_BOOKS_LITERAL_SQL = LIST_BOOKS_SQL + "WHERE strpos(title, '100% ') > 0"

FIND_USERS_SQL = "SELECT user_id, first_name, last_name FROM members WHERE user_name LIKE '%ka1%'"

LOAN_LEDGER_SQL = """
SELECT l.loan_id, l.loan_ts, b.isbn, b.title, b.author_first_name, b.author_last_name, m.user_name
FROM loans l LEFT JOIN books b USING (book_id) LEFT JOIN members m USING (user_id)
"""

SEARCH_LOANS_SQL = """
SELECT l.loan_id, l.loan_ts, b.isbn, b.title, b.author_first_name, b.author_last_name
FROM loans l JOIN books b USING (book_id) WHERE b.title LIKE '%Nacht%'
"""

USER_LOAN_HISTORY_SQL = """
SELECT l.loan_id, l.loan_ts, b.isbn, b.title, b.author_first_name, b.author_last_name
FROM loans l JOIN members m USING (user_id) LEFT JOIN books b USING (book_id)
WHERE m.user_name = (SELECT user_name FROM members WHERE user_id = 1)
"""

USER_LOAN_HISTORY_SUBSTRING_SQL = """
SELECT l.loan_id, l.loan_ts, m.user_name, b.isbn, b.title, b.author_first_name, b.author_last_name
FROM loans l JOIN members m USING (user_id) LEFT JOIN books b USING (book_id)
WHERE m.user_name LIKE '%mi1%'
"""

LIBRARY_TOTALS_SQL = """
SELECT (SELECT count(DISTINCT book_id) FROM books) AS total_books,
       (SELECT count(DISTINCT loan_id) FROM loans) AS total_loans,
       (SELECT count(DISTINCT user_id) FROM members) AS total_users
"""

COUNT_DISTINCT_LEDGER_ROWS_SQL = "SELECT count(*) AS row_count FROM (SELECT DISTINCT * FROM (" \
    + LOAN_LEDGER_SQL + "))"

LOANS_PER_BOOK_SQL = "SELECT book_id, count(*) AS loan_count FROM loans GROUP BY book_id"

TOP_LOANED_BOOKS_SQL = """
WITH c AS (SELECT book_id, count(*) AS loan_count FROM loans GROUP BY book_id),
top AS (SELECT *, row_number() OVER (ORDER BY loan_count DESC, book_id) AS rank FROM c)
SELECT CAST(t.rank AS INTEGER) AS rank, t.book_id, b.isbn, b.title, b.author_first_name,
       b.author_last_name, t.loan_count
FROM top t LEFT JOIN books b USING (book_id) WHERE t.rank <= 10
"""

TOP_KPI_SQL = """
WITH top AS (SELECT *, row_number() OVER (ORDER BY loan_count DESC NULLS FIRST, book_id) AS rank
             FROM kpi)
SELECT CAST(rank AS INTEGER) AS rank, book_id, loan_count, last_loan_ts FROM top WHERE rank <= 10
"""

LATEST_RECOMMENDATIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY created_ts DESC, rank ASC NULLS LAST, book_id) AS position
  FROM recommendation_log)
SELECT user_id, CAST(position AS INTEGER) AS position, book_id, created_ts FROM ranked
WHERE position <= 4
"""

TOP_READERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS loan_count FROM loans GROUP BY user_id),
top AS (SELECT *, row_number() OVER (ORDER BY loan_count DESC, user_id) AS rank FROM c)
SELECT CAST(t.rank AS INTEGER) AS rank, t.user_id, m.user_name, t.loan_count
FROM top t LEFT JOIN members m USING (user_id) WHERE t.rank <= 10
"""

LOANS_PER_LANGUAGE_SQL = """
WITH l AS (
  SELECT l.book_id, nullif(lower(regexp_replace(b.language, '^\\s+|\\s+$', '', 'g')), '') AS language
  FROM loans l LEFT JOIN books b USING (book_id))
SELECT language, count(*) AS loan_count, count(DISTINCT book_id) AS book_count
FROM l GROUP BY language
"""

AUTHOR_LOAN_COUNTS_SQL = """
SELECT b.author_first_name, b.author_last_name, count(*) AS loan_count,
       count(DISTINCT l.book_id) AS book_count
FROM loans l JOIN books b USING (book_id)
GROUP BY b.author_first_name, b.author_last_name
"""

NEVER_LOANED_BOOKS_SQL = """
SELECT book_id, isbn, title FROM books b
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.book_id = b.book_id)
"""

DAILY_LOANS_SQL = """
SELECT CAST(loan_ts AS DATE) AS day, count(*) AS loan_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT book_id) AS book_count
FROM loans GROUP BY 1
"""

LOANS_PER_USER_SQL = """
SELECT user_id, count(*) AS loan_count, count(DISTINCT book_id) AS book_count,
       min(loan_ts) AS first_loan_ts, max(loan_ts) AS last_loan_ts
FROM loans GROUP BY user_id
"""

LAST_LOAN_PER_USER_SQL = """
SELECT user_id, arg_max(loan_id, (loan_ts, loan_id)) AS loan_id, max(loan_ts) AS loan_ts,
       arg_max(book_id, (loan_ts, loan_id)) AS book_id
FROM loans GROUP BY user_id
"""

STALE_RECOMMENDATIONS_SQL = """
WITH ll AS (SELECT user_id, max(loan_ts) AS last_loan_ts FROM loans GROUP BY user_id),
lr AS (SELECT user_id, max(created_ts) AS last_recommended_ts FROM recommendation_log GROUP BY user_id)
SELECT ll.user_id, ll.last_loan_ts, lr.last_recommended_ts
FROM ll LEFT JOIN lr USING (user_id)
WHERE lr.last_recommended_ts IS NULL OR lr.last_recommended_ts < ll.last_loan_ts
"""

RECOMMENDATION_HIT_RATE_SQL = """
WITH latest AS (SELECT user_id, book_id, max(loan_ts) AS latest_loan_ts FROM loans GROUP BY 1, 2)
SELECT r.created_ts, count(*) AS recommended,
       count(*) FILTER (WHERE l.latest_loan_ts > r.created_ts) AS borrowed_after,
       count(*) FILTER (WHERE l.latest_loan_ts > r.created_ts) / count(*) AS hit_rate
FROM recommendation_log r LEFT JOIN latest l USING (user_id, book_id)
GROUP BY r.created_ts
"""


def list_books(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue listing with book ids."""
    return r.list_books(Library(spark, root).books)


def search_books(spark: SparkSession, root: str) -> DataFrame:
    """Books whose title contains the example search text (wildcards active)."""
    return r.search_books(Library(spark, root).books, BOOK_SEARCH_TEXT)


def search_books_literal(spark: SparkSession, root: str) -> DataFrame:
    """Books whose title contains the example text taken literally."""
    return r.search_books(Library(spark, root).books, LITERAL_SEARCH_TEXT, literal=True)


def find_users(spark: SparkSession, root: str) -> DataFrame:
    """Members whose user name contains the example text."""
    return r.find_users(Library(spark, root).members, MEMBER_SEARCH_TEXT)


def loan_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every loan with book and borrower columns."""
    lib = Library(spark, root)
    return r.loan_ledger(lib.loans, lib.books, lib.members)


def search_loans(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose book title contains the example text."""
    lib = Library(spark, root)
    return r.search_loans(lib.loans, lib.books, LOAN_SEARCH_TEXT)


def _user_name(spark: SparkSession, root: str, user_id: int) -> str | None:
    row = Library(spark, root).members.where(F.col("user_id") == user_id).select("user_name").first()
    return row.user_name if row else None


def user_loan_history(spark: SparkSession, root: str) -> DataFrame:
    """Profile history of the member whose id is the example member id."""
    lib = Library(spark, root)
    name = _user_name(spark, root, HISTORY_MEMBER_ID)
    if name is None:
        return r.user_loan_history(lib.loans, lib.books, lib.members, "").where(F.lit(False))
    return r.user_loan_history(lib.loans, lib.books, lib.members, name)


def user_loan_history_substring(spark: SparkSession, root: str) -> DataFrame:
    """Loans of every member whose user name contains the example text."""
    lib = Library(spark, root)
    return r.user_loan_history(lib.loans, lib.books, lib.members, HISTORY_SUBSTRING_TEXT,
                               substring=True)


def library_totals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct books, loans and members."""
    lib = Library(spark, root)
    return r.library_totals(lib.books, lib.loans, lib.members)


def count_distinct_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct rows of the loan ledger."""
    return r.count_distinct_rows(loan_ledger(spark, root))


def loans_per_book(spark: SparkSession, root: str) -> DataFrame:
    """All-time loans per book."""
    return r.loans_per_book(Library(spark, root).loans)


def top_loaned_books(spark: SparkSession, root: str) -> DataFrame:
    """The ten most loaned books of all time."""
    lib = Library(spark, root)
    return r.top_loaned_books(lib.loans, lib.books)


def top_kpi(spark: SparkSession, root: str) -> DataFrame:
    """The ten KPI rows with the highest loan count."""
    return r.top_kpi(Library(spark, root).kpi)


def latest_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each member's four most recent recommendations."""
    return r.latest_recommendations(Library(spark, root).recommendation_log)


def top_readers(spark: SparkSession, root: str) -> DataFrame:
    """The ten members with the most loans."""
    lib = Library(spark, root)
    return r.top_readers(lib.loans, lib.members)


def loans_per_language(spark: SparkSession, root: str) -> DataFrame:
    """Loans and loaned books per normalised book language."""
    lib = Library(spark, root)
    return r.loans_per_language(lib.loans, lib.books)


def author_loan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loans and loaned books per first author."""
    lib = Library(spark, root)
    return r.author_loan_counts(lib.loans, lib.books)


def never_loaned_books(spark: SparkSession, root: str) -> DataFrame:
    """Books no loan names."""
    lib = Library(spark, root)
    return r.never_loaned_books(lib.books, lib.loans)


def daily_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loans, borrowers and books per UTC day."""
    return r.daily_loans(Library(spark, root).loans)


def loans_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Loans, distinct books and first/last loan per member."""
    return r.loans_per_user(Library(spark, root).loans)


def last_loan_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each member's latest loan."""
    return r.last_loan_per_user(Library(spark, root).loans)


def stale_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Members whose recommendations predate their latest loan."""
    lib = Library(spark, root)
    return r.stale_recommendations(lib.loans, lib.recommendation_log)


def recommendation_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each run's recommendations that members borrowed afterwards."""
    lib = Library(spark, root)
    return r.recommendation_hit_rate(lib.recommendation_log, lib.loans)
