"""Every query agrees with its plain-SQL statement run on DuckDB.

Run on the smallest sample and on the odd tables (nulls, repeated rows,
repeated keys, dirty messages).  Each plan module keeps the statement of
query ``name`` in the constant ``NAME_SQL`` beside the query's code.
"""

import pytest

from shelfmark.plans import catalog, ledger, loan_topic, popularity, recommend, reconcile
from tests.oracle import assert_same

QUERIES = [
    (catalog, ["parse_isbn_events", "clean_isbn_lines", "resolve_metadata", "shape_book_records",
               "validate_books", "new_books_only", "ingest_reject_summary", "provider_hit_counts",
               "orphan_references", "cascade_delete", "bulk_isbn_load",
               "provider_title_conflicts", "fill_catalog_gaps"]),
    (loan_topic, ["parse_loan_events", "loan_message_quality", "windowed_loan_counts",
                  "tumbling_loan_counts", "late_loan_drops", "top_books_per_window",
                  "peak_window_per_book", "orphan_loan_messages", "event_lateness_profile"]),
    (popularity, ["ledger_window_counts", "kpi_rebuild", "upsert_kpi", "loan_ingest",
                  "publish_loan_events", "lend_books", "lend_and_update_popularity"]),
    (reconcile, ["reconcile_ledger_with_topic"]),
    (ledger, ["list_books", "search_books", "search_books_literal", "find_users", "loan_ledger",
              "search_loans", "user_loan_history", "user_loan_history_substring",
              "library_totals", "count_distinct_ledger_rows", "loans_per_book",
              "top_loaned_books", "top_kpi", "latest_recommendations", "top_readers",
              "loans_per_language", "author_loan_counts", "never_loaned_books", "daily_loans",
              "loans_per_user", "last_loan_per_user", "stale_recommendations",
              "recommendation_hit_rate"]),
    (recommend, ["book_tokens", "term_frequencies", "document_frequency", "tfidf_weights",
                 "normalized_weights", "pairwise_cosine", "top_similar_books",
                 "recommendation_refresh", "recommend_higher_ids_only",
                 "score_logged_recommendations", "also_borrowed_books",
                 "recommendation_refresh_at_scale", "history_recommendations",
                 "compare_recommenders"]),
]

CASES = [(module, name) for module, names in QUERIES for name in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, root, module, name):
    df = getattr(module, name)(spark, root)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(df, root, sql)


@pytest.fixture(scope="module")
def empty_root(spark):
    import tempfile

    from shelfmark.sources.files import init_tables

    folder = tempfile.mkdtemp(prefix="shelfmark-empty-")
    init_tables(spark, folder)
    return folder


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_runs_on_empty_library(spark, empty_root, module, name):
    """Every query and job accepts a library whose tables are all empty."""
    getattr(module, name)(spark, empty_root).write.format("noop").mode("overwrite").save()
