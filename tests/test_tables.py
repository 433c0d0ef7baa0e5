"""Sources, versioned tables, id assignment and plan shape."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from shelfmark.plans import ledger, loan_topic, recommend
from shelfmark.session import materialize
from shelfmark.sources.files import init_tables, read_isbn_list
from shelfmark.sources.tables import Library
from shelfmark.sources.versioned import VersionedTable
from tests.conftest import data_dir


def test_isbn_list_file(spark):
    folder = tempfile.mkdtemp(prefix="shelfmark-isbn-")
    path = os.path.join(folder, "isbn.txt")
    # A made-up list file: hyphens, a header, a blank line, CRLF endings.
    with open(path, "w", newline="") as fh:
        fh.write("ISBN list\r\n978-0-00-000007-1\r\n\r\n9780000000088\n-9780000000095-\n")
    rows = [(r.line_no, r.line) for r in read_isbn_list(spark, path).orderBy("line_no").collect()]
    assert [n for n, _ in rows] == [1, 2, 3, 4, 5]
    assert rows[1][1].startswith("978-0-00-000007-1")
    assert rows[4][1] == "-9780000000095-"


def test_init_tables_creates_only_missing(spark):
    root = tempfile.mkdtemp(prefix="shelfmark-init-")
    books = Library(spark, os.path.join(data_dir(), "sf0.001")).books.limit(3)
    created = init_tables(spark, root, {"books": books})
    assert "books" in created and "loans" in created
    assert spark.read.parquet(os.path.join(root, "books.parquet")).count() == 3
    assert init_tables(spark, root) == []


def test_versioned_table_reads_newest_complete(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="shelfmark-ver-"), "kpi")
    table = VersionedTable(spark, base)
    table.write(spark.range(3))
    table.write(spark.range(5))
    os.makedirs(os.path.join(base, "v=000009"))  # an unfinished write: no _SUCCESS
    assert table.versions() == [1, 2]
    assert table.read().count() == 5
    assert table.write(spark.range(1)).endswith("v=000010")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [loan_topic.windowed_loan_counts, ledger.top_loaned_books,
                                   ledger.loan_ledger, recommend.top_similar_books])
def test_plans_have_no_python_or_cartesian(spark, query):
    plan = _plan(query(spark, os.path.join(data_dir(), "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark):
    df = ledger.search_books(spark, os.path.join(data_dir(), "sf0.001"))
    plan = _plan(df)
    assert "StringContains(title,river)" in plan or "Contains(title,river)" in plan \
        or "river" in plan
    top = ledger.top_loaned_books(spark, os.path.join(data_dir(), "sf0.001"))
    assert "ReadSchema: struct<book_id:bigint>" in _plan(top)


def test_materialize_runs_once_and_leaves_no_shuffle_files(spark):
    runs = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(key):
        runs.add(1)
        return key

    store = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        blocks = store.getAllBlocks()
        return {str(blocks.apply(i)) for i in range(blocks.size()) if str(blocks.apply(i)).startswith("shuffle_")}

    before = shuffles()
    rows = materialize(spark.range(100).groupBy((F.col("id") % 10).alias("key")).count().select(counted("key").alias("key")))
    deadline = time.time() + 10
    while shuffles() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffles() - before
    assert runs.value == 10
    assert sorted(row.key for row in rows.collect()) == list(range(10))
