"""Catalogue queries and jobs: ISBN topic and list file to book rows.

Each query takes a Spark session and a library folder.  Jobs that change
tables write into a fresh folder under the session's shared folder and
return what they wrote: ``bulk_isbn_load`` appends only the new catalogue
rows (one partition per load), ``cascade_delete`` writes new complete
versions of the tables it filters.  The SQL constants state the results in
plain SQL (DuckDB dialect).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import catalog as c
from shelfmark.operators.ordering import assign_ids
from shelfmark.plans.popularity import publish_events
from shelfmark.schemas import BOOKS_ADDED
from shelfmark.session import materialize, run_dir
from shelfmark.sources.tables import Library
from shelfmark.sources.versioned import (VersionedTable, next_batch, path_exists,
                                         read_output, write_batch_partition)

# ISBN messages decoded in plain SQL, shared by the statements below.
PARSED_ISBN_EVENTS_SQL = """
WITH raw AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, arrival_ts,
         decode(msg_value) AS s
  FROM isbn_messages
), valid AS (
  SELECT *, CASE WHEN json_valid(s) THEN s END AS j FROM raw
), obj AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM valid
), objs AS (
  SELECT *, CASE WHEN is_obj THEN j END AS o FROM obj
), cleaned AS (
  SELECT *, CASE WHEN json_type(o, '$.isbn') = 'VARCHAR'
                 THEN regexp_replace(json_extract_string(o, '$.isbn'), '[\\s\\-]', '', 'g') END AS c
  FROM objs
), parsed AS (
  SELECT msg_partition, msg_offset, arrival_ts,
         CASE WHEN is_obj AND c <> '' THEN c END AS isbn,
         CASE WHEN NOT is_obj THEN 'malformed' WHEN c IS NULL OR c = '' THEN 'no_isbn' END
           AS reject_reason
  FROM cleaned
)
"""

PARSE_ISBN_EVENTS_SQL = PARSED_ISBN_EVENTS_SQL + "SELECT * FROM parsed"

CLEAN_ISBN_LINES_SQL = """
SELECT line_no, regexp_replace(line, '[\\s\\-]', '', 'g') AS isbn FROM isbn_lines
WHERE regexp_replace(line, '[\\s\\-]', '', 'g') <> ''
"""

# The winning provider record of each ISBN, and its catalogue shape.
BEST_RECORDS_SQL = """
, best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY isbn
                                 ORDER BY priority, fetched_ts DESC, title NULLS LAST, provider NULLS LAST,
                                          year NULLS LAST, language NULLS LAST,
                                          authors IS NULL, list_transform(authors, lambda a: coalesce('1' || a, '')))
           AS pick
    FROM provider_records) WHERE pick = 1
), shaped AS (
  SELECT isbn, provider, title, authors,
         CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END
           AS publishing_year,
         nullif(language, '') AS language,
         CASE WHEN len(list_filter(string_split(authors[1], ' '), lambda x: x <> '')) >= 2
              THEN array_to_string(list_filter(string_split(authors[1], ' '), lambda x: x <> '')[
                     1:len(list_filter(string_split(authors[1], ' '), lambda x: x <> '')) - 1], ' ')
         END AS author_first_name,
         list_filter(string_split(authors[1], ' '), lambda x: x <> '')[-1] AS author_last_name
  FROM best
), vetted AS (
  SELECT *,
    CASE WHEN title IS NULL OR title = '' THEN 'no_title'
         WHEN authors IS NULL OR len(authors) = 0 THEN 'no_author'
         WHEN coalesce(length(isbn) > 13 OR length(title) > 4096 OR length(language) > 3
                       OR length(author_first_name) > 128 OR length(author_last_name) > 128, false)
           THEN 'too_long' END AS reject_reason
  FROM shaped
)
"""

RESOLVE_METADATA_SQL = PARSED_ISBN_EVENTS_SQL + BEST_RECORDS_SQL + """
SELECT i.isbn, b.provider, b.priority, b.title, b.authors, b.year, b.language
FROM (SELECT DISTINCT isbn FROM parsed WHERE isbn IS NOT NULL) i LEFT JOIN best b USING (isbn)
"""

SHAPE_BOOK_RECORDS_SQL = "WITH nothing AS (SELECT 1)" + BEST_RECORDS_SQL + """
SELECT isbn, title, publishing_year, language, author_first_name, author_last_name FROM shaped
"""

VALIDATE_BOOKS_SQL = "WITH nothing AS (SELECT 1)" + BEST_RECORDS_SQL + """
SELECT isbn, title, publishing_year, language, author_first_name, author_last_name, reject_reason
FROM vetted
"""

NEW_BOOKS_ONLY_SQL = PARSED_ISBN_EVENTS_SQL + """
, fresh AS (
  SELECT * FROM parsed p WHERE p.isbn IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM books b WHERE b.isbn = p.isbn)
)
SELECT isbn, arg_min(msg_partition, (arrival_ts, msg_partition, msg_offset)) AS msg_partition,
       arg_min(msg_offset, (arrival_ts, msg_partition, msg_offset)) AS msg_offset,
       min(arrival_ts) AS arrival_ts
FROM fresh GROUP BY isbn
"""

INGEST_REJECT_SUMMARY_SQL = PARSED_ISBN_EVENTS_SQL + BEST_RECORDS_SQL + """
, outcomes AS (
  SELECT p.*, j.provider AS provider, j.reject_reason AS book_reason,
         EXISTS (SELECT 1 FROM books k WHERE k.isbn = p.isbn) AS in_catalogue,
         row_number() OVER (PARTITION BY p.isbn ORDER BY p.arrival_ts, p.msg_partition, p.msg_offset)
           AS nth
  FROM parsed p LEFT JOIN vetted j USING (isbn)
)
SELECT CASE WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN provider IS NULL THEN 'no_provider'
            WHEN book_reason IS NOT NULL THEN book_reason
            WHEN in_catalogue THEN 'in_catalogue'
            WHEN nth > 1 THEN 'repeated' ELSE 'accepted' END AS outcome,
       count(*) AS message_count
FROM outcomes GROUP BY 1
"""

PROVIDER_HIT_COUNTS_SQL = PARSED_ISBN_EVENTS_SQL + BEST_RECORDS_SQL + """
SELECT b.provider, count(*) AS isbn_count
FROM (SELECT DISTINCT isbn FROM parsed WHERE isbn IS NOT NULL) i LEFT JOIN best b USING (isbn)
GROUP BY b.provider
"""

ORPHAN_REFERENCES_SQL = """
WITH bk AS (SELECT DISTINCT book_id FROM books), us AS (SELECT DISTINCT user_id FROM members),
src AS (
  SELECT 'loans' AS source, book_id, user_id FROM loans
  UNION ALL SELECT 'kpi', book_id, NULL FROM kpi
  UNION ALL SELECT 'recommendation_log', book_id, user_id FROM recommendation_log
), flagged AS (
  SELECT s.*, CASE WHEN bk.book_id IS NULL THEN 'unknown_book'
                   WHEN s.source <> 'kpi' AND us.user_id IS NULL THEN 'unknown_user' END AS reason
  FROM src s LEFT JOIN bk ON s.book_id = bk.book_id LEFT JOIN us ON s.user_id = us.user_id
)
SELECT source, book_id, user_id, reason, count(*) AS row_count FROM flagged
WHERE reason IS NOT NULL GROUP BY ALL
"""

CASCADE_DELETE_SQL = """
WITH db AS (SELECT DISTINCT key_id AS id FROM removals WHERE kind = 'book'
            AND key_id IN (SELECT book_id FROM books)),
du AS (SELECT DISTINCT key_id AS id FROM removals WHERE kind = 'user'
       AND key_id IN (SELECT user_id FROM members)),
flags AS (
  SELECT 'books' AS table_name, book_id IN (SELECT id FROM db) AS gone FROM books
  UNION ALL SELECT 'members', user_id IN (SELECT id FROM du) FROM members
  UNION ALL SELECT 'loans', book_id IN (SELECT id FROM db) OR user_id IN (SELECT id FROM du) FROM loans
  UNION ALL SELECT 'kpi', book_id IN (SELECT id FROM db) FROM kpi
  UNION ALL SELECT 'recommendation_log', book_id IN (SELECT id FROM db)
                   OR user_id IN (SELECT id FROM du) FROM recommendation_log
)
SELECT table_name, count(*) FILTER (WHERE gone) AS deleted_rows,
       count(*) FILTER (WHERE NOT gone) AS remaining_rows
FROM flags GROUP BY table_name
"""

# Bulk load: lines in order; ids continue after the largest book id.
BULK_ISBN_LOAD_SQL = "WITH nothing AS (SELECT 1)" + BEST_RECORDS_SQL + """
, lines AS (
  SELECT line_no, regexp_replace(line, '[\\s\\-]', '', 'g') AS isbn FROM isbn_lines
  WHERE regexp_replace(line, '[\\s\\-]', '', 'g') <> ''
), ok AS (
  SELECT l.isbn, min(l.line_no) AS line_no FROM lines l JOIN vetted j USING (isbn)
  WHERE j.reject_reason IS NULL AND NOT EXISTS (SELECT 1 FROM books k WHERE k.isbn = l.isbn)
  GROUP BY l.isbn
)
SELECT (SELECT max(book_id) FROM books) + row_number() OVER (ORDER BY ok.line_no) AS book_id,
       j.isbn, j.title, j.publishing_year, j.language, j.author_first_name, j.author_last_name
FROM ok JOIN vetted j USING (isbn)
"""

PROVIDER_TITLE_CONFLICTS_SQL = "WITH nothing AS (SELECT 1)" + BEST_RECORDS_SQL + """
, spread AS (
  SELECT isbn, count(DISTINCT provider) AS provider_count, count(DISTINCT title) AS title_count
  FROM provider_records WHERE title IS NOT NULL AND title <> '' GROUP BY isbn
  HAVING count(DISTINCT title) >= 2
)
SELECT s.isbn, s.provider_count, s.title_count, b.provider AS chosen_provider,
       b.title AS chosen_title
FROM spread s JOIN best b USING (isbn)
"""


def parse_isbn_events(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct ISBN message with its cleaned ISBN or a reject reason."""
    return c.parse_isbn_events(Library(spark, root).isbn_messages)


def clean_isbn_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ISBN list file cleaned, one row per non-blank line."""
    return c.clean_isbn_lines(Library(spark, root).isbn_lines)


def resolve_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Each incoming ISBN with its preferred provider's record."""
    lib = Library(spark, root)
    return c.resolve_metadata(c.accepted_isbn_events(lib.isbn_messages), lib.provider_records)


def shape_book_records(spark: SparkSession, root: str) -> DataFrame:
    """The preferred record of every ISBN in catalogue shape."""
    best = c.best_provider_records(Library(spark, root).provider_records)
    return c.shape_book_records(best).select(*c.SHAPED_COLUMNS)


def validate_books(spark: SparkSession, root: str) -> DataFrame:
    """Shaped records of every ISBN with a reject reason or none."""
    return c.validate_books(c.best_provider_records(Library(spark, root).provider_records))


def new_books_only(spark: SparkSession, root: str) -> DataFrame:
    """Incoming ISBNs new to the catalogue, first arrival of each."""
    lib = Library(spark, root)
    return c.new_books_only(c.accepted_isbn_events(lib.isbn_messages), lib.books).select(
        "isbn", "msg_partition", "msg_offset", "arrival_ts")


def ingest_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages per ingestion outcome over the whole ISBN topic."""
    lib = Library(spark, root)
    parsed = c.parse_isbn_events(lib.isbn_messages)
    unusable = (parsed.where(F.col("reject_reason").isNotNull())
                .groupBy(F.col("reject_reason").alias("outcome"))
                .agg(F.count(F.lit(1)).alias("message_count")))
    per_isbn = (parsed.where(F.col("reject_reason").isNull())
                .groupBy("isbn").agg(F.count(F.lit(1)).alias("n")))
    outcomes = c.ingest_outcomes(per_isbn, lib.provider_records, lib.books)
    return unusable.unionByName(c.outcome_summary(outcomes.select("isbn", "n", "outcome")))


def provider_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct incoming ISBNs per winning provider (null: no provider)."""
    lib = Library(spark, root)
    return c.provider_hit_counts(c.accepted_isbn_events(lib.isbn_messages), lib.provider_records)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows of loans, kpi and the recommendation log naming unknown keys.

    Each table is first reduced to counts per (book, member) pair, so a
    popular book meets the key lookups once per member, not once per loan.
    """
    lib = Library(spark, root)
    books = lib.books.select("book_id").distinct().withColumn("_bk", F.lit(True))
    users = lib.members.select("user_id").distinct().withColumn("_us", F.lit(True))

    def flagged(name: str, df: DataFrame, has_user: bool) -> DataFrame:
        cols = ["book_id", "user_id"] if has_user else ["book_id"]
        pairs = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
        pairs = pairs.join(books, "book_id", "left")
        if has_user:
            pairs = pairs.join(users, "user_id", "left")
            reason = (F.when(F.col("_bk").isNull(), "unknown_book")
                      .when(F.col("_us").isNull(), "unknown_user"))
        else:
            pairs = pairs.withColumn("user_id", F.lit(None).cast("bigint"))
            reason = F.when(F.col("_bk").isNull(), "unknown_book")
        return (pairs.withColumn("reason", reason).where(F.col("reason").isNotNull())
                .select(F.lit(name).alias("source"), "book_id", "user_id", "reason", "row_count"))

    return (flagged("loans", lib.loans, True)
            .unionByName(flagged("kpi", lib.kpi, False))
            .unionByName(flagged("recommendation_log", lib.recommendation_log, True)))


def cascade_delete_tables(spark: SparkSession, lib: Library, out_root: str) -> DataFrame:
    """Apply ``removals`` and write new versions of the five tables under ``out_root``.

    Returns per table the rows deleted and remaining.  Keys naming no
    existing book or member delete nothing.  Every table is filtered with
    joins against the (distinct) deleted keys; counts come from the written
    files' footers and the source tables.
    """
    removals = lib.removals
    gone_books = (removals.where(F.col("kind") == "book").select(F.col("key_id").alias("book_id"))
                  .join(lib.books.select("book_id"), "book_id", "left_semi").distinct())
    gone_users = (removals.where(F.col("kind") == "user").select(F.col("key_id").alias("user_id"))
                  .join(lib.members.select("user_id"), "user_id", "left_semi").distinct())
    kept = {
        "books": lib.books.join(gone_books, "book_id", "left_anti"),
        "members": lib.members.join(gone_users, "user_id", "left_anti"),
        "loans": lib.loans.join(gone_books, "book_id", "left_anti")
                          .join(gone_users, "user_id", "left_anti"),
        "kpi": lib.kpi.join(gone_books, "book_id", "left_anti"),
        "recommendation_log": lib.recommendation_log.join(gone_books, "book_id", "left_anti")
                                                   .join(gone_users, "user_id", "left_anti"),
    }
    rows = []
    for name, df in kept.items():
        source = getattr(lib, name)
        path = VersionedTable(spark, os.path.join(out_root, name)).write(df.select(*source.columns))
        remaining = read_output(spark, path, source.schema).count()
        rows.append((name, source.count() - remaining, remaining))
    return spark.createDataFrame(rows, "table_name string, deleted_rows bigint, remaining_rows bigint")


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Apply the deletion requests; new table versions go to a fresh run folder."""
    return cascade_delete_tables(spark, Library(spark, root), run_dir(spark, "cascade-delete"))


def admit_books(arrivals: DataFrame, providers: DataFrame, books: DataFrame,
                order_cols: list[str], start_after: int) -> tuple[DataFrame, DataFrame]:
    """Catalogue admission of ISBN arrivals.

    ``arrivals``: an ``isbn`` and the columns of ``order_cols`` (unique per
    arrival).  Returns ``(accepted, refused)``: accepted holds one new book
    row per admitted ISBN, ids following ``start_after`` in arrival order;
    refused holds every other arrival with its ``reject_reason``
    ('no_provider', 'no_title', 'no_author', 'too_long', 'in_catalogue' or
    'repeated').
    """
    # Read for the accepted and for the refused rows, so worked out once.
    outcomes = materialize(c.ingest_outcomes(arrivals, providers, books))
    eligible = outcomes.where(F.col("outcome").isNull())
    first = c.first_arrivals(eligible.select("isbn", *order_cols), order_cols)
    firsts = first.select("isbn", *[F.col(o).alias(f"_first_{o}") for o in order_cols])
    is_first = F.lit(True)
    for o in order_cols:
        is_first = is_first & (F.col(o) == F.col(f"_first_{o}"))
    marked = eligible.join(firsts, "isbn").withColumn("_is_first", is_first)
    winners = marked.where(F.col("_is_first")).drop(*[f"_first_{o}" for o in order_cols])
    accepted = assign_ids(winners, start_after, order_cols, "book_id")
    repeated = (marked.where(~F.col("_is_first"))
                .select(*order_cols, "isbn", F.lit("repeated").alias("reject_reason")))
    refused = (outcomes.where(F.col("outcome").isNotNull())
               .select(*order_cols, "isbn", F.col("outcome").alias("reject_reason"))
               .unionByName(repeated))
    return accepted, refused


def max_book_id(books: DataFrame) -> int:
    row = books.agg(F.max("book_id").alias("m")).first()
    return int(row.m) if row and row.m is not None else 0


def current_catalogue(spark: SparkSession, base_books: DataFrame, out_root: str,
                      before_batch: int | None = None) -> DataFrame:
    """Base books plus the books appended under ``out_root`` (before ``before_batch``)."""
    added_path = os.path.join(out_root, "books_added")
    books = base_books.select(*c.BOOK_COLUMNS)
    if path_exists(spark, added_path):
        added = read_output(spark, added_path, BOOKS_ADDED)
        if before_batch is not None:
            added = added.where(F.col("batch_id") < before_batch)
        books = books.unionByName(added.select(*c.BOOK_COLUMNS))
    return books


def load_isbn_file(spark: SparkSession, lines: DataFrame, providers: DataFrame,
                   books: DataFrame, out_root: str) -> DataFrame:
    """Bulk catalogue load from ISBN list lines.

    Only new rows are written: ``books_added`` under ``out_root`` gets one
    partition per load (the catalogue is the base table plus these
    partitions), and ``refused_lines`` the refused lines with ``line_no``,
    ``isbn`` and ``reject_reason``.  Books appended by earlier loads count
    as catalogue entries.  Returns the admitted book rows as written.
    """
    added_path = os.path.join(out_root, "books_added")
    refused_path = os.path.join(out_root, "refused_lines")
    run = next_batch(spark, added_path, refused_path)
    catalogue = current_catalogue(spark, books, out_root)
    cleaned = c.clean_isbn_lines(lines)
    accepted, refused = admit_books(cleaned, providers, catalogue, ["line_no"],
                                    max_book_id(catalogue))
    tag = F.lit(run).cast("bigint").alias("batch_id")
    write_batch_partition(accepted.select(*c.BOOK_COLUMNS, "line_no", tag), added_path)
    write_batch_partition(refused.select("*", tag), refused_path)
    return (read_output(spark, added_path, BOOKS_ADDED).where(F.col("batch_id") == run)
            .select(*c.BOOK_COLUMNS))


def bulk_isbn_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the library's ISBN list file into the catalogue (fresh run folder)."""
    lib = Library(spark, root)
    return load_isbn_file(spark, lib.isbn_lines, lib.provider_records, lib.books,
                          run_dir(spark, "bulk-isbn-load"))


def provider_title_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """ISBNs on which the metadata providers disagree about the title."""
    return c.provider_title_conflicts(Library(spark, root).provider_records)


def fill_gaps(spark: SparkSession, books: DataFrame, fetches: DataFrame, out_root: str) -> DataFrame:
    """Fill missing years, languages and authors of catalogue books; returns the books that gained any.

    A book takes them from the one record that the catalogue would choose for its
    ISBN.  The two author names belong together: they are filled only if both are
    missing.  Values the catalogue could not hold fill nothing, and values present
    never change.  The whole catalogue is written as a new version under ``out_root``.
    """
    asked = fetches.join(books.select("isbn"), "isbn", "left_semi")
    record = c.shape_book_records(c.best_provider_records(asked)).select(
        "isbn", *[F.col(name).alias(f"new_{name}") for name in c.SHAPED_COLUMNS[2:]])
    names = ["author_first_name", "author_last_name"]
    no_author = F.col(names[0]).isNull() & F.col(names[1]).isNull()
    fits = F.lit(True)
    for name in names:
        fits = fits & (F.length(F.coalesce(f"new_{name}", F.lit(""))) <= c.MAX_NAME)
    new = {"publishing_year": F.coalesce("publishing_year", "new_publishing_year"),
           "language": F.coalesce("language", F.when(F.length("new_language") <= c.MAX_LANGUAGE, F.col("new_language"))),
           **{name: F.when(no_author & fits, F.col(f"new_{name}")).otherwise(F.col(name)) for name in names}}
    changed = F.lit(False)
    for name, value in new.items():
        changed = changed | (F.col(name).isNull() & value.isNotNull())
    kept = [value.alias(name) if (value := new.get(name)) is not None else F.col(name) for name in c.BOOK_COLUMNS]
    filled = materialize(books.join(record, "isbn", "left").select(*kept, changed.alias("changed")))
    VersionedTable(spark, os.path.join(out_root, "books")).write(filled.drop("changed"))
    return filled.where("changed").drop("changed")


def fill_catalog_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Fill the library's catalogue from its providers' fetch log (fresh run folder)."""
    lib = Library(spark, root)
    return fill_gaps(spark, lib.books, lib.provider_fetches, run_dir(spark, "fill-gaps"))


FILL_CATALOG_GAPS_SQL = "WITH nothing AS (SELECT 1)" + BEST_RECORDS_SQL.replace("provider_records", "provider_fetches") + """
, filled AS (
  SELECT b.book_id, b.isbn, b.title, coalesce(b.publishing_year, s.publishing_year) AS publishing_year,
         coalesce(b.language, CASE WHEN length(s.language) <= 3 THEN s.language END) AS language,
         CASE WHEN takes THEN s.author_first_name ELSE b.author_first_name END AS author_first_name,
         CASE WHEN takes THEN s.author_last_name ELSE b.author_last_name END AS author_last_name,
         b AS old
  FROM books b JOIN shaped s USING (isbn),
       LATERAL (SELECT b.author_first_name IS NULL AND b.author_last_name IS NULL
                       AND length(coalesce(s.author_first_name, '')) <= 128
                       AND length(coalesce(s.author_last_name, '')) <= 128 AS takes)
)
SELECT * EXCLUDE (old) FROM filled
WHERE (publishing_year, language, author_first_name, author_last_name)
      IS DISTINCT FROM (old.publishing_year, old.language, old.author_first_name, old.author_last_name)
"""


def isbn_message_values(lines: DataFrame) -> DataFrame:
    """``(line_no, isbn, value)``: each non-blank line as an ISBN-topic message.

    JSON escapes are written out, so that every message gives back its text.
    """
    cleaned = c.clean_isbn_lines(lines)
    text = F.replace(F.replace("isbn", F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    escaped = text
    for code in range(0x20):
        name = "\\b" if code == 8 else f"\\u{code:04X}"
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit(name))
    safe = F.when(F.col("isbn").rlike(r"[\x00-\x1F]"), escaped).otherwise(text)
    return cleaned.select("line_no", "isbn", F.concat(F.lit('{"isbn": "'), safe, F.lit('"}')).alias("value"))


def publish_isbn_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish the library's ISBN list as ISBN-topic messages into a fresh folder."""
    out = os.path.join(run_dir(spark, "publish-isbns"), "isbn_topic")
    publish_events(isbn_message_values(Library(spark, root).isbn_lines), out)
    return read_output(spark, out, "line_no bigint, isbn string, value string")
