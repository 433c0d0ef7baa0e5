"""Spark schemas of the library's tables and topic rows.

Ids are 64-bit, counts are 64-bit, times are UTC ``TimestampType``.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


BOOKS = _schema(
    ("book_id", LongType(), False),
    ("isbn", StringType(), True),
    ("title", StringType(), False),
    ("publishing_year", IntegerType(), True),
    ("language", StringType(), True),
    ("author_first_name", StringType(), True),
    ("author_last_name", StringType(), True),
)

MEMBERS = _schema(
    ("user_id", LongType(), False),
    ("user_name", StringType(), False),
    ("first_name", StringType(), True),
    ("last_name", StringType(), True),
)

LOANS = _schema(
    ("loan_id", LongType(), False),
    ("loan_ts", TimestampType(), False),
    ("book_id", LongType(), False),
    ("user_id", LongType(), False),
)

# A topic message as landed: Kafka's five columns under our names.
TOPIC_MESSAGE = _schema(
    ("msg_offset", LongType(), False),
    ("msg_partition", IntegerType(), False),
    ("arrival_ts", TimestampType(), False),
    ("msg_key", BinaryType(), True),
    ("msg_value", BinaryType(), True),
)

ISBN_LINES = _schema(
    ("line_no", LongType(), False),
    ("line", StringType(), False),
)

PROVIDER_RECORDS = _schema(
    ("provider", StringType(), False),
    ("priority", IntegerType(), False),
    ("isbn", StringType(), False),
    ("title", StringType(), True),
    ("authors", ArrayType(StringType()), True),
    ("year", StringType(), True),
    ("language", StringType(), True),
    ("fetched_ts", TimestampType(), False),
)

KPI = _schema(
    ("book_id", LongType(), False),
    ("loan_count", LongType(), True),
    ("last_loan_ts", TimestampType(), True),
)

RECOMMENDATION_LOG = _schema(
    ("book_id", LongType(), False),
    ("user_id", LongType(), False),
    ("created_ts", TimestampType(), False),
    ("rank", IntegerType(), True),
)

REMOVALS = _schema(
    ("request_id", LongType(), False),
    ("kind", StringType(), False),
    ("key_id", LongType(), False),
    ("requested_ts", TimestampType(), False),
)

# Outputs the jobs write and read back (partitioned by ``batch_id``).
LOANS_ADDED = _schema(
    ("msg_partition", IntegerType(), True),
    ("msg_offset", LongType(), True),
    ("arrival_ts", TimestampType(), True),
    ("loan_id", LongType(), True),
    ("loan_ts", TimestampType(), True),
    ("book_id", LongType(), True),
    ("user_id", LongType(), True),
    ("batch_id", LongType(), True),
)

BOOKS_ADDED = StructType(list(BOOKS.fields) + [StructField("batch_id", LongType(), True)])

PROCESSED_KEYS = _schema(
    ("msg_partition", IntegerType(), True),
    ("msg_offset", LongType(), True),
    ("arrival_ts", TimestampType(), True),
    ("batch_id", LongType(), True),
)

ENRICHED_LOANS = _schema(
    ("msg_partition", IntegerType(), True),
    ("msg_offset", LongType(), True),
    ("loan_ts", TimestampType(), True),
    ("book_id", LongType(), True),
    ("user_id", LongType(), True),
    ("isbn", StringType(), True),
    ("title", StringType(), True),
    ("author_first_name", StringType(), True),
    ("author_last_name", StringType(), True),
    ("user_name", StringType(), True),
    ("arrival_ts", TimestampType(), True),
    ("batch_id", LongType(), True),
)

WINDOW_COUNTS = _schema(
    ("window_start", TimestampType(), True),
    ("window_end", TimestampType(), True),
    ("book_id", LongType(), True),
    ("loan_count", LongType(), True),
    ("last_loan_ts", TimestampType(), True),
    ("batch_id", LongType(), True),
)

RECOMMENDATIONS = _schema(
    ("user_id", LongType(), True),
    ("rank", IntegerType(), True),
    ("seed_book_id", LongType(), True),
    ("book_id", LongType(), True),
    ("score", DoubleType(), True),
    ("created_ts", TimestampType(), True),
    ("batch_id", LongType(), True),
)

LOAN_REQUESTS = _schema(
    ("request_id", LongType(), False),
    ("book_id", LongType(), True),
    ("user_id", LongType(), True),
)

LANDED_MESSAGE = StructType([*TOPIC_MESSAGE.fields, StructField("file_no", IntegerType(), False)])

TABLES = {
    "books": BOOKS,
    "members": MEMBERS,
    "loans": LOANS,
    "loan_messages": TOPIC_MESSAGE,
    "isbn_messages": TOPIC_MESSAGE,
    "isbn_lines": ISBN_LINES,
    "provider_records": PROVIDER_RECORDS,
    "kpi": KPI,
    "recommendation_log": RECOMMENDATION_LOG,
    "removals": REMOVALS,
    "loan_requests": LOAN_REQUESTS,
    "landed_loan_messages": LANDED_MESSAGE,
    "series_books": BOOKS,
    "provider_fetches": PROVIDER_RECORDS,
}
