"""Recommender queries and the batch refresh job.

Feature tables (tokens, tf, df, weights, unit vectors), pair scores, top-k
similar books, and per-member recommendations from each member's latest
loan.  The SQL constants state the results by brute force in plain SQL
(DuckDB dialect): every pair of books is scored there, which is what the
Spark plans avoid.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import borrowing, history
from shelfmark.operators import reports as r
from shelfmark.operators import similarity as s
from shelfmark.session import materialize, run_dir
from shelfmark.sources.tables import Library
from shelfmark.schemas import RECOMMENDATIONS
from shelfmark.sources.versioned import read_output, write_batch_partition

TOP_K = 4

# Token weights and unit vectors in plain SQL, shared by the queries below.
FEATURES_SQL = """
WITH toks AS (
  SELECT book_id, list_filter(string_split(replace(concat_ws(',', isbn, title, language), ' ', ''),
                                           ','), lambda t: t <> '') AS tokens
  FROM books
), tf AS (
  SELECT book_id, term, count(*) AS tf FROM (SELECT book_id, unnest(tokens) AS term FROM toks)
  GROUP BY book_id, term
), n AS (SELECT count(*) AS n FROM books
), df AS (
  SELECT term, count(*) AS df, ln(((SELECT n FROM n) + 1.0) / (count(*) + 1.0)) AS idf
  FROM tf GROUP BY term
), w AS (
  SELECT tf.book_id, tf.term, tf.tf * df.idf AS weight FROM tf JOIN df USING (term)
  WHERE tf.tf * df.idf <> 0
), unit AS (
  SELECT book_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY book_id)) AS weight
  FROM w
), pairs AS (
  SELECT a.book_id AS book_a, b.book_id AS book_b, sum(a.weight * b.weight) AS score
  FROM unit a JOIN unit b ON a.term = b.term AND a.book_id < b.book_id
  GROUP BY 1, 2
)
"""

BOOK_TOKENS_SQL = FEATURES_SQL + "SELECT book_id, tokens FROM toks"
TERM_FREQUENCIES_SQL = FEATURES_SQL + "SELECT book_id, term, tf FROM tf"
DOCUMENT_FREQUENCY_SQL = FEATURES_SQL + "SELECT term, df, idf FROM df"
TFIDF_WEIGHTS_SQL = FEATURES_SQL + "SELECT book_id, term, weight FROM w"
NORMALIZED_WEIGHTS_SQL = FEATURES_SQL + "SELECT book_id, term, weight FROM unit"
PAIRWISE_COSINE_SQL = FEATURES_SQL + "SELECT book_a, book_b, score FROM pairs WHERE score > 0"

# Every other book ranked for every book: the brute-force statement of top-k.
TOP_SIMILAR_BOOKS_SQL = FEATURES_SQL + """
, scored AS (
  SELECT x.book_id AS seed, y.book_id AS other,
         coalesce(p1.score, p2.score, 0.0) AS score
  FROM books x JOIN books y ON x.book_id <> y.book_id
  LEFT JOIN pairs p1 ON p1.book_a = x.book_id AND p1.book_b = y.book_id
  LEFT JOIN pairs p2 ON p2.book_a = y.book_id AND p2.book_b = x.book_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seed ORDER BY round(score, 6) DESC, other) AS rank
  FROM scored
)
SELECT seed AS book_id, CAST(rank AS INTEGER) AS rank, other AS similar_book_id, score
FROM ranked WHERE rank <= 4
"""

RECOMMENDATION_REFRESH_SQL = FEATURES_SQL + """
, seeds AS (
  SELECT user_id, arg_max(book_id, (loan_ts, loan_id)) AS seed FROM loans GROUP BY user_id
), scored AS (
  SELECT s.user_id, s.seed, y.book_id AS other, coalesce(p1.score, p2.score, 0.0) AS score
  FROM seeds s JOIN books y ON y.book_id <> s.seed
  LEFT JOIN pairs p1 ON p1.book_a = s.seed AND p1.book_b = y.book_id
  LEFT JOIN pairs p2 ON p2.book_a = y.book_id AND p2.book_b = s.seed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, other) AS rank
  FROM scored
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, seed AS seed_book_id, other AS book_id, score
FROM ranked WHERE rank <= 4
"""

RECOMMEND_HIGHER_IDS_ONLY_SQL = RECOMMENDATION_REFRESH_SQL.replace(
    "JOIN books y ON y.book_id <> s.seed", "JOIN books y ON y.book_id > s.seed")


def _vectors(books: DataFrame) -> DataFrame:
    return s.unit_vectors(books)


def book_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each book's feature tokens."""
    return s.book_tokens(Library(spark, root).books)


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Token counts per book."""
    return s.term_frequencies(s.book_tokens(Library(spark, root).books))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Books per token and the token's inverse document frequency."""
    books = Library(spark, root).books
    return s.document_frequency(s.term_frequencies(s.book_tokens(books)), books.count())


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of every token in every book (zero weights dropped)."""
    books = Library(spark, root).books
    tf = s.term_frequencies(s.book_tokens(books))
    return s.tfidf_weights(tf, s.document_frequency(tf, books.count())).drop("df")


def normalized_weights(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length TF-IDF vectors."""
    return _vectors(Library(spark, root).books).drop("df")


def pairwise_cosine(spark: SparkSession, root: str) -> DataFrame:
    """Cosine score of every pair of books that share a weighted token."""
    return s.pairwise_scores(_vectors(Library(spark, root).books))


def top_similar_books(spark: SparkSession, root: str) -> DataFrame:
    """For every book, the four most similar other books."""
    books = Library(spark, root).books
    seeds = books.select(F.col("book_id").alias("seed")).distinct()
    top = s.top_similar(_vectors(books), books.select("book_id"), seeds, TOP_K)
    return top.select(F.col("seed").alias("book_id"), "rank",
                      F.col("book_id").alias("similar_book_id"), "score")


def recommendations(loans: DataFrame, books: DataFrame, k: int = TOP_K,
                    higher_ids_only: bool = False, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, rank, seed_book_id, book_id, score)`` for members with loans.

    The seed is each member's latest loan.  Scores are computed once per
    distinct seed book and joined back to the members, so a book that is
    many members' latest loan is scored once.  ``users`` limits the members.
    """
    last = r.last_loan_per_user(loans).select("user_id", F.col("book_id").alias("seed"))
    if users is not None:
        last = last.join(users.select("user_id").distinct(), "user_id", "left_semi")
    seeds = last.select("seed").distinct()
    vectors = _vectors(books)
    if higher_ids_only:
        top = s.top_similar_higher_ids(vectors, books.select("book_id"), seeds, k)
    else:
        top = s.top_similar(vectors, books.select("book_id"), seeds, k)
    return (last.join(top, "seed")
            .select("user_id", "rank", F.col("seed").alias("seed_book_id"), "book_id", "score"))


def refresh_recommendations(spark: SparkSession, loans: DataFrame, books: DataFrame,
                            out_root: str, run_ts: datetime.datetime,
                            users: DataFrame | None = None) -> DataFrame:
    """The refresh job: recommend, then append to the log and the archive.

    The log (``book_id, user_id, created_ts, rank``) and the archive
    (``batch_id, user_id, loaned_book_id, recommended_book_id``) are
    partitioned by run; writing a run again replaces that run's partition,
    so a re-run with the same run time does not duplicate rows.  Returns
    the recommendations as written.
    """
    recs = recommendations(loans, books, users=users)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=datetime.timezone.utc)
    batch_id = int(run_ts.timestamp())
    staged = os.path.join(out_root, "staged", f"batch_id={batch_id}")
    recs.write.mode("overwrite").parquet(staged)
    written = read_output(spark, staged, RECOMMENDATIONS).drop("created_ts", "batch_id")
    created = F.lit(run_ts).cast("timestamp")
    write_batch_partition(
        written.select("book_id", "user_id", created.alias("created_ts"), "rank",
                       F.lit(batch_id).cast("bigint").alias("batch_id")),
        os.path.join(out_root, "recommendation_log"))
    write_batch_partition(
        written.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "user_id",
                       F.col("seed_book_id").alias("loaned_book_id"),
                       F.col("book_id").alias("recommended_book_id")),
        os.path.join(out_root, "recommendation_archive"))
    return written


def recommendation_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every member's recommendations into a fresh run folder."""
    lib = Library(spark, root)
    run_ts = datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0)
    return refresh_recommendations(spark, lib.loans, lib.books,
                                   run_dir(spark, "recommendation-refresh"), run_ts)


def recommendation_refresh_at_scale(spark: SparkSession, root: str,
                                    run_ts: datetime.datetime = datetime.datetime(2025, 4, 1)) -> DataFrame:
    """Refresh recommendations from a catalogue in which most titles share one piece.

    Members whose latest loan is not in that catalogue get none.  Scores are rounded
    to six digits, as ties are judged.
    """
    lib = Library(spark, root)
    latest = r.last_loan_per_user(lib.loans).select("user_id", "book_id")
    users = latest.join(lib.series_books.select("book_id"), "book_id", "left_semi").select("user_id")
    return (refresh_recommendations(spark, lib.loans, lib.series_books, run_dir(spark, "series-refresh"), run_ts, users)
            .withColumn("score", F.round("score", 6)))


RECOMMENDATION_REFRESH_AT_SCALE_SQL = RECOMMENDATION_REFRESH_SQL.replace("FROM books", "FROM series_books").replace(
    "JOIN books y", "JOIN series_books y").replace(
    "\nSELECT user_id, CAST(rank AS INTEGER) AS rank, seed AS seed_book_id, other AS book_id, score\nFROM ranked",
    "\nSELECT user_id, CAST(rank AS INTEGER) AS rank, seed AS seed_book_id, other AS book_id, round(score, 6) AS score\n"
    "FROM ranked").replace("WHERE rank <= 4", "WHERE rank <= 4 AND seed IN (SELECT book_id FROM series_books)")


def also_borrowed_books(spark: SparkSession, root: str) -> DataFrame:
    """For every book, the four others that most of its borrowers also borrowed."""
    return borrowing.also_borrowed(Library(spark, root).loans, TOP_K)


ALSO_BORROWED_BOOKS_SQL = """
WITH owned AS (SELECT DISTINCT user_id, book_id FROM loans
), pairs AS (
  SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared_members
  FROM owned a JOIN owned b ON a.user_id = b.user_id AND a.book_id <> b.book_id GROUP BY ALL
)
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY shared_members DESC, other_book_id) AS INTEGER) AS rank,
       other_book_id, shared_members
FROM pairs QUALIFY rank <= 4
"""


def history_recommendations(spark: SparkSession, root: str,
                            run_ts: datetime.datetime = datetime.datetime(2025, 4, 1)) -> DataFrame:
    """Recommend by each member's whole history and append the result to a recommendation log.

    The log has one partition for each run time, so a run that is repeated replaces its rows.
    """
    lib = Library(spark, root)
    return log_history_recommendations(lib.loans, lib.books, run_dir(spark, "history-recommendations"), run_ts)


def log_history_recommendations(loans: DataFrame, books: DataFrame, log: str, run_ts: datetime.datetime) -> DataFrame:
    """Write the recommendations of one run into the folder ``log``; returns them as written."""
    run_ts = run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=datetime.timezone.utc)
    batch_id = int(run_ts.timestamp())
    rows = history.recommend_from_history(loans, books, TOP_K)
    write_batch_partition(rows.withColumn("created_ts", F.lit(run_ts).cast("timestamp"))
                          .withColumn("batch_id", F.lit(batch_id).cast("bigint")), log)
    return (read_output(rows.sparkSession, log, RECOMMENDATIONS).where(F.col("batch_id") == batch_id)
            .select("user_id", "rank", "book_id", "score"))


HISTORY_RECOMMENDATIONS_SQL = FEATURES_SQL + """
, owned AS (SELECT DISTINCT user_id, book_id FROM loans WHERE book_id IN (SELECT book_id FROM books)
), summed AS (
  SELECT user_id, term, sum(weight) AS weight FROM owned JOIN unit USING (book_id) GROUP BY ALL
), profile AS (
  SELECT user_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS weight FROM summed
), scores AS (
  SELECT p.user_id, u.book_id, sum(p.weight * u.weight) AS score FROM profile p JOIN unit u USING (term) GROUP BY ALL
), open AS (
  SELECT m.user_id, b.book_id, round(coalesce(s.score, 0.0), 6) AS score
  FROM (SELECT DISTINCT user_id FROM owned) m CROSS JOIN books b LEFT JOIN scores s USING (user_id, book_id)
  WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.user_id = m.user_id AND o.book_id = b.book_id)
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS INTEGER) AS rank,
       book_id, score
FROM open QUALIFY rank <= 4
"""


def next_book_trials(loans: DataFrame, books: DataFrame, k: int = TOP_K) -> DataFrame:
    """What each way of recommending would have given members before their latest loan.

    Each member's latest loan is held out, and all recommendations come from the other
    loans.  Members whose held-out book is new to them are tested.  Returns one row for each
    tested member and method: ``user_id``, ``held_out_book_id``, ``method`` and
    ``recommended`` (up to ``k`` book ids, best first).
    """
    latest = r.last_loan_per_user(loans)
    past = materialize(loans.join(latest.select("loan_id"), "loan_id", "left_anti")
                       .select("loan_id", "loan_ts", "user_id", "book_id"))
    tested = materialize(latest.select("user_id", F.col("book_id").alias("held_out_book_id"))
                         .join(past.select("user_id"), "user_id", "left_semi")
                         .join(past.select("user_id", F.col("book_id").alias("held_out_book_id")),
                               ["user_id", "held_out_book_id"], "left_anti"))
    seeds = (r.last_loan_per_user(past).select("user_id", F.col("book_id").alias("seed"))
             .join(tested, "user_id", "left_semi"))
    known = seeds.join(books.select(F.col("book_id").alias("seed")), "seed", "left_semi").select("user_id")
    also = borrowing.also_borrowed(past, k).select(F.col("book_id").alias("seed"), "rank", F.col("other_book_id").alias("book_id"))
    given = {
        "latest_loan": recommendations(past, books, k, users=known),
        "history": history.recommend_from_history(past, books, k).join(tested, "user_id", "left_semi"),
        "also_borrowed": seeds.join(also, "seed"),
    }
    rows = None
    for method, recs in given.items():
        listed = recs.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "book_id")))["book_id"].alias("recommended"))
        part = tested.join(listed, "user_id", "left").withColumn("method", F.lit(method))
        rows = part if rows is None else rows.unionByName(part)
    most = [row["book_id"] for row in past.groupBy("book_id").count().orderBy(F.desc("count"), "book_id").limit(k).collect()]
    rows = rows.unionByName(tested.withColumn("recommended", F.array(*map(F.lit, most)).cast("array<bigint>"))
                            .withColumn("method", F.lit("most_loaned")))
    return rows.select("user_id", "held_out_book_id", "method",
                       F.coalesce("recommended", F.array().cast("array<bigint>")).alias("recommended"))


def compare_recommenders(spark: SparkSession, root: str) -> DataFrame:
    """How often each way of recommending foresees a member's next new book.

    The trials are written first, so single members can be looked up afterwards.
    """
    lib, trials = Library(spark, root), run_dir(spark, "recommender-trials")
    next_book_trials(lib.loans, lib.books).write.parquet(trials)
    methods = spark.createDataFrame([(m,) for m in ("latest_loan", "history", "also_borrowed", "most_loaned")], "method string")
    counts = (spark.read.parquet(trials).groupBy("method")
              .agg(F.count(F.lit(1)).alias("tested_users"),
                   F.count_if(F.array_contains("recommended", F.col("held_out_book_id"))).alias("hits")))
    return (methods.join(counts, "method", "left").na.fill(0, ["tested_users", "hits"])
            .withColumn("hit_rate", F.try_divide("hits", "tested_users")))


# The three recommendation statements, over the loans before each member's latest.
COMPARE_RECOMMENDERS_SQL = f"""
WITH latest AS (SELECT user_id, max_by(book_id, (loan_ts, loan_id)) AS book_id, max_by(loan_id, (loan_ts, loan_id)) AS loan_id
  FROM loans GROUP BY user_id
), past AS (SELECT * FROM loans WHERE loan_id NOT IN (SELECT loan_id FROM latest)
), tested AS (
  SELECT user_id, book_id FROM latest
  WHERE user_id IN (SELECT user_id FROM past) AND (user_id, book_id) NOT IN (SELECT (user_id, book_id) FROM past)
), seeds AS (SELECT user_id, arg_max(book_id, (loan_ts, loan_id)) AS seed FROM past GROUP BY user_id
), most AS (SELECT book_id FROM past GROUP BY book_id ORDER BY count(*) DESC, book_id LIMIT 4
), given AS (
  SELECT 'latest_loan' AS method, user_id, book_id FROM ({RECOMMENDATION_REFRESH_SQL.replace("FROM loans", "FROM past")})
  WHERE seed_book_id IN (SELECT book_id FROM books)
  UNION ALL SELECT 'history', user_id, book_id FROM ({HISTORY_RECOMMENDATIONS_SQL.replace("FROM loans", "FROM past")})
  UNION ALL SELECT 'also_borrowed', user_id, other_book_id
  FROM seeds JOIN ({ALSO_BORROWED_BOOKS_SQL.replace("FROM loans", "FROM past")}) a ON a.book_id = seed
  UNION ALL SELECT 'most_loaned', user_id, most.book_id FROM tested CROSS JOIN most
)
SELECT method, (SELECT count(*) FROM tested) AS tested_users, count(g.book_id) AS hits,
       count(g.book_id) / nullif((SELECT count(*) FROM tested), 0) AS hit_rate
FROM (SELECT unnest(['latest_loan', 'history', 'also_borrowed', 'most_loaned']) AS method) m
LEFT JOIN (SELECT method, user_id, book_id FROM given SEMI JOIN tested USING (user_id, book_id)) g USING (method)
GROUP BY method
"""


def recommend_higher_ids_only(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations restricted to books with a higher id than the seed."""
    lib = Library(spark, root)
    return recommendations(lib.loans, lib.books, higher_ids_only=True)


def score_logged_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of every logged recommendation to the member's latest loan.

    Distinct (latest loan, recommended book) pairs are scored once and joined
    back to the log, so the work grows with the log and not with the pairs of
    books.  Null for members without loans.
    """
    lib = Library(spark, root)
    seeds = r.last_loan_per_user(lib.loans).select("user_id", F.col("book_id").alias("seed"))
    log = lib.recommendation_log.select("book_id", "user_id", "created_ts").join(seeds, "user_id", "left")
    pairs = log.where("seed is not null").select("seed", "book_id").distinct()
    scores = s.exact_scores(pairs, _vectors(lib.books))
    return (log.join(scores, ["seed", "book_id"], "left")
            .select("book_id", "user_id", "created_ts", F.col("seed").alias("seed_book_id"), "score"))


SCORE_LOGGED_RECOMMENDATIONS_SQL = FEATURES_SQL + """
, seeds AS (
  SELECT user_id, arg_max(book_id, (loan_ts, loan_id)) AS seed FROM loans GROUP BY user_id
)
SELECT g.book_id, g.user_id, g.created_ts, seed AS seed_book_id,
       CASE WHEN seed IS NULL THEN NULL ELSE coalesce(
         (SELECT sum(x.weight * y.weight) FROM unit x JOIN unit y ON x.term = y.term
          WHERE x.book_id = seed AND y.book_id = g.book_id), 0.0) END AS score
FROM recommendation_log g LEFT JOIN seeds ON seeds.user_id = g.user_id
"""
