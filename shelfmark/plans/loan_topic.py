"""Queries over the loan topic: parsing, data quality and window counts.

Each function takes a Spark session and a library folder and returns a
lazy DataFrame.  The SQL constants state the same results in plain SQL
(DuckDB dialect, one view per table); the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import loan_events as le
from shelfmark.operators import windows as w
from shelfmark.sources.tables import Library

# Accepted loan events in plain SQL, shared by the statements below.
ACCEPTED_LOAN_EVENTS_SQL = """
WITH raw AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, arrival_ts,
         decode(msg_value) AS s
  FROM loan_messages
), valid AS (
  SELECT *, CASE WHEN json_valid(s) THEN s END AS j FROM raw
), obj AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM valid
), objs AS (
  SELECT *, CASE WHEN is_obj THEN j END AS o FROM obj
), fields AS (
  SELECT msg_partition, msg_offset, arrival_ts, is_obj,
    CASE WHEN json_type(o, '$.user_id') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(o, '$.user_id') AS BIGINT)
         WHEN json_type(o, '$.user_id') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(o, '$.user_id'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(o, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(o, '$.book_id') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(o, '$.book_id') AS BIGINT)
         WHEN json_type(o, '$.book_id') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(o, '$.book_id'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(o, '$.book_id') AS BIGINT) END AS book_id,
    CASE WHEN json_type(o, '$.timestamp') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(o, '$.timestamp') AS BIGINT)
         WHEN json_type(o, '$.timestamp') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(o, '$.timestamp'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(o, '$.timestamp') AS BIGINT) END AS ts
  FROM objs
), parsed AS (
  SELECT msg_partition, msg_offset, arrival_ts, user_id, book_id,
         make_timestamp(ts * 1000000) AS loan_ts,
         CASE WHEN NOT is_obj THEN 'malformed' WHEN user_id IS NULL THEN 'no_user'
              WHEN book_id IS NULL THEN 'no_book' WHEN ts IS NULL THEN 'no_time' END AS reject_reason
  FROM fields
), accepted AS (
  SELECT msg_partition, msg_offset, arrival_ts, user_id, book_id, loan_ts
  FROM parsed WHERE reject_reason IS NULL
)
"""

PARSE_LOAN_EVENTS_SQL = ACCEPTED_LOAN_EVENTS_SQL + """
SELECT msg_partition, msg_offset, arrival_ts,
       CASE WHEN reject_reason = 'malformed' THEN NULL ELSE user_id END AS user_id,
       CASE WHEN reject_reason = 'malformed' THEN NULL ELSE book_id END AS book_id,
       CASE WHEN reject_reason = 'malformed' THEN NULL ELSE loan_ts END AS loan_ts,
       reject_reason
FROM parsed
"""

LOAN_MESSAGE_QUALITY_SQL = ACCEPTED_LOAN_EVENTS_SQL + """
SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*) AS message_count
FROM parsed GROUP BY 1
UNION ALL
SELECT 'redelivered', (SELECT count(*) FROM loan_messages) - (SELECT count(*) FROM parsed)
WHERE (SELECT count(*) FROM loan_messages) > (SELECT count(*) FROM parsed)
"""

# Sliding windows: an event at t lies in the windows starting at the five
# whole minutes floor(t) - 4 min ... floor(t).
WINDOWED_LOAN_COUNTS_SQL = ACCEPTED_LOAN_EVENTS_SQL + """
, expanded AS (
  SELECT date_trunc('minute', loan_ts) - INTERVAL (o) MINUTE AS window_start, book_id, loan_ts
  FROM accepted, range(0, 5) r(o)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, book_id,
       count(*) AS loan_count, max(loan_ts) AS last_loan_ts
FROM expanded GROUP BY window_start, book_id
"""

TUMBLING_LOAN_COUNTS_SQL = ACCEPTED_LOAN_EVENTS_SQL + """
, bucketed AS (
  SELECT make_timestamp((epoch_us(loan_ts) // 300000000 - CASE WHEN epoch_us(loan_ts) % 300000000 < 0 THEN 1 ELSE 0 END)
                        * 300000000) AS window_start, book_id, loan_ts
  FROM accepted
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, book_id,
       count(*) AS loan_count, max(loan_ts) AS last_loan_ts
FROM bucketed GROUP BY window_start, book_id
"""

TOP_BOOKS_PER_WINDOW_SQL = WINDOWED_LOAN_COUNTS_SQL.replace(
    "\nSELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, book_id,\n"
    "       count(*) AS loan_count, max(loan_ts) AS last_loan_ts\n"
    "FROM expanded GROUP BY window_start, book_id\n",
    """
, counts AS (
  SELECT window_start, book_id, count(*) AS loan_count FROM expanded GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY loan_count DESC, book_id) AS rank
  FROM counts
)
SELECT r.window_start, CAST(r.rank AS INTEGER) AS rank, r.book_id, b.title, r.loan_count
FROM ranked r LEFT JOIN books b USING (book_id) WHERE r.rank <= 10
""")

PEAK_WINDOW_PER_BOOK_SQL = WINDOWED_LOAN_COUNTS_SQL.replace(
    "\nSELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, book_id,\n"
    "       count(*) AS loan_count, max(loan_ts) AS last_loan_ts\n"
    "FROM expanded GROUP BY window_start, book_id\n",
    """
, counts AS (
  SELECT window_start, book_id, count(*) AS loan_count FROM expanded GROUP BY 1, 2
)
SELECT book_id, arg_max(window_start, (loan_count, -epoch_us(window_start))) AS window_start,
       max(loan_count) AS loan_count
FROM counts GROUP BY book_id
""")

ORPHAN_LOAN_MESSAGES_SQL = ACCEPTED_LOAN_EVENTS_SQL + """
SELECT a.msg_partition, a.msg_offset, a.book_id, a.user_id, a.loan_ts,
       CASE WHEN b.book_id IS NULL THEN 'unknown_book' ELSE 'unknown_user' END AS reason
FROM accepted a
LEFT JOIN (SELECT DISTINCT book_id FROM books) b ON a.book_id = b.book_id
LEFT JOIN (SELECT DISTINCT user_id FROM members) m ON a.user_id = m.user_id
WHERE b.book_id IS NULL OR m.user_id IS NULL
"""

EVENT_LATENESS_PROFILE_SQL = ACCEPTED_LOAN_EVENTS_SQL + """
, lags AS (
  SELECT CAST(arrival_ts AS DATE) AS day,
         CAST(floor((epoch_us(arrival_ts) - epoch_us(loan_ts)) / 1000000.0) AS BIGINT) AS lag
  FROM accepted
)
SELECT day, count(*) AS event_count, count(*) FILTER (WHERE lag > 300) AS late_count,
       max(lag) AS max_lag_seconds, min(lag) AS min_lag_seconds
FROM lags GROUP BY day
"""

# The watermark replay: the greatest loan time of earlier arrivals, minus 5 minutes.
LATE_LOAN_DROPS_SQL = ACCEPTED_LOAN_EVENTS_SQL + """
, seen AS (
  SELECT *, max(loan_ts) OVER (ORDER BY arrival_ts, msg_partition, msg_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 5 MINUTE AS watermark
  FROM accepted
), expanded AS (
  SELECT date_trunc('minute', loan_ts) - INTERVAL (o) MINUTE AS window_start, book_id, watermark
  FROM seen, range(0, 5) r(o)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, book_id,
       count(*) FILTER (WHERE watermark IS NULL OR window_start + INTERVAL 5 MINUTE > watermark)
         AS counted_count,
       count(*) FILTER (WHERE watermark IS NOT NULL AND window_start + INTERVAL 5 MINUTE <= watermark)
         AS dropped_count
FROM expanded GROUP BY window_start, book_id
"""

def parse_loan_events(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct loan message, typed, with a reason when unusable."""
    return le.parse_loan_events(Library(spark, root).loan_messages)


def loan_message_quality(spark: SparkSession, root: str) -> DataFrame:
    """Messages per parse outcome, and the number of redelivered copies."""
    return le.loan_message_quality(Library(spark, root).loan_messages)


def windowed_loan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loans per book in 5-minute windows sliding by 1 minute, in batch."""
    events = le.accepted_loan_events(Library(spark, root).loan_messages)
    return w.window_loan_counts(events)


def tumbling_loan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loans per book in non-overlapping 5-minute windows."""
    events = le.accepted_loan_events(Library(spark, root).loan_messages)
    return w.window_loan_counts(events, slide=None)


def late_loan_drops(spark: SparkSession, root: str) -> DataFrame:
    """Counted and dropped events per window under a 5-minute watermark."""
    from shelfmark.session import shared_dir

    shared_dir(spark)
    events = le.accepted_loan_events(Library(spark, root).loan_messages)
    return w.late_loan_drops(spark, events)


def top_books_per_window(spark: SparkSession, root: str) -> DataFrame:
    """The ten most loaned books of every sliding window, with titles."""
    lib = Library(spark, root)
    counts = w.window_loan_counts(le.accepted_loan_events(lib.loan_messages))
    return w.top_books_per_window(counts, lib.books)


def peak_window_per_book(spark: SparkSession, root: str) -> DataFrame:
    """Each book's busiest sliding window."""
    counts = w.window_loan_counts(le.accepted_loan_events(Library(spark, root).loan_messages))
    return w.peak_window_per_book(counts)


def orphan_loan_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted loan events naming an unknown book or member."""
    lib = Library(spark, root)
    return le.orphan_loan_messages(lib.loan_messages, lib.books, lib.members)


def event_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Daily lateness of loan events against broker arrival."""
    return le.event_lateness_profile(Library(spark, root).loan_messages)
