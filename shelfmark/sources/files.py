"""File inputs and first-start table setup.

* ``read_isbn_list`` -- a plain text file, one ISBN per line, as the
  ``isbn_lines`` table (``line_no``, ``line``).  Line numbers follow the
  files' order without a single-task sort: lines are ordered by file, block
  and place, and a distributed running count turns that into dense numbers.
* ``init_tables`` -- create any missing library table with its schema,
  optionally seeded, leaving existing tables untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.ordering import running_sum
from shelfmark.schemas import TABLES
from shelfmark.sources.versioned import path_exists


def read_isbn_list(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` for every line of the text file(s) at ``path``.

    Numbers start at 1 and follow the files' paths, then the place in the file,
    whatever order Spark reads the files in.  A trailing carriage return stays in
    ``line``; cleaning removes it later.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    numbered = running_sum(lines.withColumn("_one", F.lit(1)), ["_file", "_block", "_pos"], "_one", "line_no")
    return numbered.select(F.col("line_no").cast("bigint"), "line")


def init_tables(spark: SparkSession, root: str,
                seeds: dict[str, DataFrame] | None = None) -> list[str]:
    """Create the library tables missing under ``root``; return the names created.

    A seed DataFrame is cast to the table's schema; other tables start empty.
    """
    created = []
    for name, schema in TABLES.items():
        path = os.path.join(root, f"{name}.parquet")
        if path_exists(spark, path):
            continue
        seed = (seeds or {}).get(name)
        if seed is None:
            df = spark.createDataFrame([], schema)
        else:
            df = seed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        df.write.mode("ignore").parquet(path)
        created.append(name)
    return created
