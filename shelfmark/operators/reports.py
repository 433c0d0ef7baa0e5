"""Catalogue, ledger and popularity reports.

These are the queries a library front end shows: listings, searches, the
loan ledger, totals and all-time rankings.  Aggregates are computed per key
before any join (``loans`` is the large table and one book may hold a large
share of it), so joins to ``books`` and ``members`` see one row per key.
Top-k lists use ``orderBy(...).limit(k)``, which plans as a take-ordered
(map-side top-k, no global sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import matches_anywhere
from shelfmark.functions.time import utc_day

LISTING_COLUMNS = ["book_id", "isbn", "title", "publishing_year", "language",
                   "author_first_name", "author_last_name"]
LEDGER_COLUMNS = ["loan_id", "loan_ts", "isbn", "title", "author_first_name",
                  "author_last_name", "user_name"]
HISTORY_COLUMNS = ["loan_id", "loan_ts", "isbn", "title", "author_first_name", "author_last_name"]


def list_books(books: DataFrame, with_id: bool = True) -> DataFrame:
    """Every book with ISBN, title, year, language and first author, as stored."""
    cols = LISTING_COLUMNS if with_id else LISTING_COLUMNS[1:]
    return books.select(*cols)


def search_books(books: DataFrame, text: str, literal: bool = False) -> DataFrame:
    """Books whose title contains ``text`` (LIKE wildcards unless ``literal``)."""
    return list_books(books).where(matches_anywhere(F.col("title"), text, literal))


def find_users(members: DataFrame, text: str, literal: bool = False) -> DataFrame:
    """Members whose user name contains ``text``: id, first and last name."""
    return (members.where(matches_anywhere(F.col("user_name"), text, literal))
            .select("user_id", "first_name", "last_name"))


def _book_columns(books: DataFrame) -> DataFrame:
    return books.select("book_id", "isbn", "title", "author_first_name", "author_last_name")


def loan_ledger(loans: DataFrame, books: DataFrame, members: DataFrame) -> DataFrame:
    """Every loan with its time, book and borrower; missing book or member give nulls."""
    return (loans.select("loan_id", "loan_ts", "book_id", "user_id")
            .join(_book_columns(books), "book_id", "left")
            .join(members.select("user_id", "user_name"), "user_id", "left")
            .select(*LEDGER_COLUMNS))


def search_loans(loans: DataFrame, books: DataFrame, text: str, literal: bool = False) -> DataFrame:
    """Ledger rows without the borrower whose book title contains ``text``.

    The title filter runs on ``books`` first (pushed into its scan), so the
    join only meets matching books; loans of missing books never match.
    """
    hits = _book_columns(books).where(matches_anywhere(F.col("title"), text, literal))
    return (loans.select("loan_id", "loan_ts", "book_id").join(hits, "book_id")
            .select(*HISTORY_COLUMNS))


def user_loan_history(loans: DataFrame, books: DataFrame, members: DataFrame,
                      name: str, substring: bool = False) -> DataFrame:
    """Loans of the member named ``name`` (exact), or of every member whose
    name contains it when ``substring`` (the matched ``user_name`` is added)."""
    if substring:
        who = members.where(matches_anywhere(F.col("user_name"), name))
    else:
        who = members.where(F.col("user_name") == F.lit(name))
    who = who.select("user_id", "user_name")
    rows = (loans.select("loan_id", "loan_ts", "book_id", "user_id")
            .join(who, "user_id")
            .join(_book_columns(books), "book_id", "left"))
    if substring:
        return rows.select("loan_id", "loan_ts", "user_name", *HISTORY_COLUMNS[2:])
    return rows.select(*HISTORY_COLUMNS)


def library_totals(books: DataFrame, loans: DataFrame, members: DataFrame) -> DataFrame:
    """One row: distinct book, loan and member ids (nulls not counted)."""
    tagged = (books.select(F.lit(0).alias("t"), F.col("book_id").alias("id"))
              .unionByName(loans.select(F.lit(1).alias("t"), F.col("loan_id").alias("id")))
              .unionByName(members.select(F.lit(2).alias("t"), F.col("user_id").alias("id")))
              .where(F.col("id").isNotNull())
              .distinct())
    return tagged.agg(
        F.count(F.when(F.col("t") == 0, 1)).alias("total_books"),
        F.count(F.when(F.col("t") == 1, 1)).alias("total_loans"),
        F.count(F.when(F.col("t") == 2, 1)).alias("total_users"),
    )


def count_distinct_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row: the number of distinct rows of ``df``, nulls equal to nulls."""
    return df.distinct().agg(F.count(F.lit(1)).alias(name))


def loans_per_book(loans: DataFrame) -> DataFrame:
    """All-time loans per book id; every loans row counts."""
    return loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("loan_count"))


def top_loaned_books(loans: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most loaned books (ties to the lower id) with catalogue columns."""
    top = loans_per_book(loans).orderBy(F.desc("loan_count"), F.asc("book_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("loan_count"), F.asc("book_id"))).cast("int"))
    return (ranked.join(_book_columns(books), "book_id", "left")
            .select("rank", "book_id", "isbn", "title", "author_first_name", "author_last_name",
                    "loan_count"))


def top_kpi(kpi: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` KPI rows with the highest count, null counts first, ties by id."""
    order = [F.col("loan_count").desc_nulls_first(), F.asc("book_id")]
    top = kpi.select("book_id", "loan_count", "last_loan_ts").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "book_id", "loan_count", "last_loan_ts")


def loans_per_user(loans: DataFrame) -> DataFrame:
    """Per member with loans: loans, distinct books, first and last loan time."""
    return loans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_distinct("book_id").alias("book_count"),
        F.min("loan_ts").alias("first_loan_ts"),
        F.max("loan_ts").alias("last_loan_ts"),
    )


def top_readers(loans: DataFrame, members: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members with the most loans, ties to the lower id."""
    order = [F.desc("loan_count"), F.asc("user_id")]
    top = (loans.groupBy("user_id").agg(F.count(F.lit(1)).alias("loan_count"))
           .orderBy(*order).limit(k))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.join(members.select("user_id", "user_name"), "user_id", "left")
            .select("rank", "user_id", "user_name", "loan_count"))


def normalized_language(col):
    """Language code trimmed of surrounding white space and lower-cased; empty as null."""
    trimmed = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def loans_per_language(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Loans and distinct loaned books per normalised book language (null included)."""
    per_book = loans_per_book(loans)
    langs = books.select("book_id", normalized_language(F.col("language")).alias("language"))
    return (per_book.join(langs, "book_id", "left")
            .groupBy("language")
            .agg(F.sum("loan_count").alias("loan_count"), F.count(F.lit(1)).alias("book_count")))


def author_loan_counts(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Loans and distinct loaned books per first author, names compared exactly."""
    per_book = loans_per_book(loans)
    authors = books.select("book_id", "author_first_name", "author_last_name")
    return (per_book.join(authors, "book_id")
            .groupBy("author_first_name", "author_last_name")
            .agg(F.sum("loan_count").alias("loan_count"), F.count(F.lit(1)).alias("book_count")))


def never_loaned_books(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Books no loan names; loans are reduced to distinct book ids first."""
    loaned = loans.select("book_id").distinct()
    return books.join(loaned, "book_id", "left_anti").select("book_id", "isbn", "title")


def daily_loans(loans: DataFrame) -> DataFrame:
    """Per UTC day with loans: loans, distinct borrowers and distinct books."""
    return (loans.groupBy(utc_day(F.col("loan_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("loan_count"),
                 F.count_distinct("user_id").alias("user_count"),
                 F.count_distinct("book_id").alias("book_count")))


def last_loan_per_user(loans: DataFrame) -> DataFrame:
    """Each member's latest loan by (loan_ts, loan_id); a partial max per member."""
    best = F.max(F.struct("loan_ts", "loan_id", "book_id"))
    return (loans.groupBy("user_id").agg(best.alias("last"))
            .select("user_id", F.col("last.loan_id").alias("loan_id"),
                    F.col("last.loan_ts").alias("loan_ts"), F.col("last.book_id").alias("book_id")))


def latest_recommendations(recommendation_log: DataFrame, k: int = 4,
                           user_id: int | None = None) -> DataFrame:
    """Per member, the ``k`` most recent recommendations as a profile shows them.

    Newest run first, then rank (nulls last), then book id.  The rank filter
    plans as a window group limit, so a member with many runs is cut to
    ``k`` rows per map task before the shuffle.
    """
    recs = recommendation_log
    if user_id is not None:
        recs = recs.where(F.col("user_id") == F.lit(user_id))
    order = Window.partitionBy("user_id").orderBy(
        F.desc("created_ts"), F.col("rank").asc_nulls_last(), F.asc("book_id"))
    return (recs.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k)
            .select("user_id", F.col("position").cast("int").alias("position"), "book_id",
                    "created_ts"))


def stale_recommendations(loans: DataFrame, recommendation_log: DataFrame) -> DataFrame:
    """Members whose newest recommendation is missing or older than their last loan."""
    last_loan = loans.groupBy("user_id").agg(F.max("loan_ts").alias("last_loan_ts"))
    last_rec = recommendation_log.groupBy("user_id").agg(
        F.max("created_ts").alias("last_recommended_ts"))
    joined = last_loan.join(last_rec, "user_id", "left")
    return joined.where(F.col("last_recommended_ts").isNull()
                        | (F.col("last_recommended_ts") < F.col("last_loan_ts")))


def recommendation_hit_rate(recommendation_log: DataFrame, loans: DataFrame) -> DataFrame:
    """Per recommendation run: rows recommended, rows whose member borrowed
    the recommended book after the run, and their share.

    Loans are first reduced to the latest loan per (member, book), so a
    member who borrows one book many times meets each recommendation once.
    """
    latest = loans.groupBy("user_id", "book_id").agg(F.max("loan_ts").alias("latest_loan_ts"))
    joined = (recommendation_log.select("user_id", "book_id", "created_ts")
              .join(latest, ["user_id", "book_id"], "left"))
    hit = F.coalesce(F.col("latest_loan_ts") > F.col("created_ts"), F.lit(False))
    return (joined.groupBy("created_ts")
            .agg(F.count(F.lit(1)).alias("recommended"),
                 F.count(F.when(hit, 1)).alias("borrowed_after"))
            .withColumn("hit_rate", F.col("borrowed_after") / F.col("recommended")))
