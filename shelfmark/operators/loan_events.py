"""Loan-topic messages to typed loan events.

A loan message is ``{"user_id": n, "book_id": n, "timestamp": n}`` with the
loan time in epoch seconds.  Messages carry no event id: rows equal in
(``msg_partition``, ``msg_offset``) are redeliveries of one message and
collapse, while equal payloads at different offsets are separate loans.

Parsing is a narrow map over the raw rows; the wide payload is dropped
before anything shuffles, and copies collapse with a partial (map-side)
aggregation, so a message redelivered very many times costs one row per
map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.json_fields import is_json_object, json_id, parse_fields, payload_text
from shelfmark.functions.time import utc_day

MESSAGE_KEY = ["msg_partition", "msg_offset"]
ARRIVAL_ORDER = ["arrival_ts", "msg_partition", "msg_offset"]

# Largest epoch-second value a Spark timestamp (microseconds in a long) holds,
# less ten minutes: the windows around a loan must have valid bounds too.
_MAX_EPOCH_SECONDS = 9223372036854 - 600

_REASONS = ["malformed", "no_user", "no_book", "no_time"]


def _loan_time(seconds: Column) -> Column:
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def decode_loan_messages(messages: DataFrame) -> DataFrame:
    """Per raw row: the typed fields and a reject reason; copies not collapsed.

    ``reject_reason`` is the first of 'malformed' (not a JSON object),
    'no_user', 'no_book', 'no_time' that applies, null when accepted.
    """
    return _named_reason(_decode(messages))


def _named_reason(decoded: DataFrame) -> DataFrame:
    names = F.array(*(F.lit(r) for r in _REASONS))
    return decoded.withColumn("reject_reason", F.get(names, F.col("reject_code").cast("int"))).drop("reject_code")


def _decode(messages: DataFrame) -> DataFrame:
    """The typed fields and the reject reason as a number.

    Without a string among the columns, copies collapse in a hash aggregate
    instead of sorting the topic.
    """
    text = payload_text(F.col("msg_value"))
    parsed = parse_fields(text, ["user_id", "book_id", "timestamp"])
    decoded = messages.select(
        "msg_partition", "msg_offset", "arrival_ts",
        is_json_object(parsed).alias("_object"),
        json_id(parsed, "user_id").alias("user_id"),
        json_id(parsed, "book_id").alias("book_id"),
        _loan_time(json_id(parsed, "timestamp")).alias("loan_ts"),
    )
    reason = (
        F.when(~F.col("_object"), 0)
        .when(F.col("user_id").isNull(), 1)
        .when(F.col("book_id").isNull(), 2)
        .when(F.col("loan_ts").isNull(), 3)
    ).cast("tinyint")
    obj = F.col("_object")
    return decoded.select(
        "msg_partition", "msg_offset", "arrival_ts",
        F.when(obj, F.col("user_id")).alias("user_id"),
        F.when(obj, F.col("book_id")).alias("book_id"),
        F.when(obj, F.col("loan_ts")).alias("loan_ts"),
        reason.alias("reject_code"),
    )


def collapse_redeliveries(df: DataFrame) -> DataFrame:
    """One row per (msg_partition, msg_offset); copies are equal in every column."""
    return df.dropDuplicates(MESSAGE_KEY)


def parse_loan_events(messages: DataFrame) -> DataFrame:
    """Every distinct message with typed fields, or a reason it cannot be used."""
    return _named_reason(collapse_redeliveries(_decode(messages)))


def accepted_loan_events(messages: DataFrame) -> DataFrame:
    """Usable loan events: one per distinct message, rejected ones filtered out.

    The reject filter sits above the collapse on purpose: a filter below it
    would be pushed into the decoding projection and re-evaluate the JSON
    parse there; above the aggregate each payload is parsed once.
    Columns: msg_partition, msg_offset, arrival_ts, user_id, book_id, loan_ts.
    """
    collapsed = collapse_redeliveries(_decode(messages))
    return collapsed.where(F.col("reject_code").isNull()).drop("reject_code")


def loan_message_quality(messages: DataFrame) -> DataFrame:
    """Messages per outcome, plus 'redelivered' for copies beyond the first.

    One pass: copies are counted per message key with a partial
    aggregation, then outcomes are summed; no outcome row has a zero count.
    """
    per_message = (
        decode_loan_messages(messages)
        .groupBy(*MESSAGE_KEY)
        .agg(F.first("reject_reason", ignorenulls=False).alias("reject_reason"),
             F.count(F.lit(1)).alias("copies"))
        .select(F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"),
                (F.col("copies") - 1).alias("extra"))
    )
    totals = per_message.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("message_count"), F.sum("extra").alias("extra"))
    redelivered = totals.agg(F.sum("extra").alias("message_count")) \
        .select(F.lit("redelivered").alias("outcome"), "message_count")
    return (totals.select("outcome", "message_count")
            .unionByName(redelivered)
            .where(F.col("message_count") > 0))


def event_lateness_profile(messages: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """Per UTC arrival day: accepted events, late ones, and the lag range.

    lag = arrival_ts - loan_ts in whole seconds, rounded down (negative when
    the event claims a time after its arrival).
    """
    events = accepted_loan_events(messages)
    # Loan times are whole seconds, so rounding the arrival down rounds the lag down.
    lag = F.unix_seconds("arrival_ts") - F.unix_seconds("loan_ts")
    return (
        events.select(utc_day(F.col("arrival_ts")).alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("event_count"),
             F.count(F.when(F.col("lag") > late_after_seconds, 1)).alias("late_count"),
             F.max("lag").alias("max_lag_seconds"),
             F.min("lag").alias("min_lag_seconds"))
    )


def flag_unknown_references(events: DataFrame, books: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``reason``: 'unknown_book', else 'unknown_user', else null.

    Existence is looked up with left joins to the key columns only; the
    planner broadcasts a side when its runtime size is small and uses a
    shuffle join (with skew splitting) otherwise.
    """
    book_keys = books.select("book_id", F.lit(True).alias("_book_known")).distinct()
    user_keys = members.select("user_id", F.lit(True).alias("_user_known")).distinct()
    joined = events.join(book_keys, "book_id", "left").join(user_keys, "user_id", "left")
    reason = (F.when(F.col("_book_known").isNull(), "unknown_book")
              .when(F.col("_user_known").isNull(), "unknown_user"))
    return joined.withColumn("reason", reason).drop("_book_known", "_user_known")


def orphan_loan_messages(messages: DataFrame, books: DataFrame, members: DataFrame) -> DataFrame:
    """Accepted events naming a book or member the catalogue does not hold."""
    flagged = flag_unknown_references(accepted_loan_events(messages), books, members)
    return flagged.where(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "book_id", "user_id", "loan_ts", "reason")


def enrich_loan_events(events: DataFrame, books: DataFrame, members: DataFrame) -> DataFrame:
    """Loan events with book and borrower columns; missing ones stay null.

    Works on a batch or a streaming DataFrame of events (stream-static join).
    """
    book_cols = books.select("book_id", "isbn", "title", "author_first_name", "author_last_name")
    user_cols = members.select("user_id", "user_name")
    return (events.join(book_cols, "book_id", "left")
            .join(user_cols, "user_id", "left")
            .select("msg_partition", "msg_offset", "loan_ts", "book_id", "user_id",
                    "isbn", "title", "author_first_name", "author_last_name", "user_name"))
