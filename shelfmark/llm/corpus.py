"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.session import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and return that table.

    Like a checkpoint this cuts the lineage and survives lost executors.  Spark
    also learns the table's size, so it reads small ones in few tasks and joins
    them without a shuffle.
    """
    path = run_dir(df.sparkSession, "corpus-step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def range_bits(rows: int, rows_per_range: int = 200_000) -> int:
    """Bits of a hash that cut ``rows`` rows into ranges of about the given size."""
    return max(8, math.ceil(math.log2(max(1, rows / rows_per_range))))


def hash_range(hashed: Column, bits: int) -> Column:
    """The range of a 64-bit hash: its leading ``bits`` bits, in unsigned order."""
    return F.shiftrightunsigned(hashed, 64 - bits).cast("int")


def running(df: DataFrame, group: list[str], hashed: str, tie: str, out: str, bits: int,
            weight: Column | None = None) -> DataFrame:
    """Sum of ``weight`` over the rows before each one in its group, in hash order.

    Without a weight this numbers each group's rows from 0 without gaps.  A
    group may hold most of the table, so no task sorts a whole group: sums run
    within ranges of the hash, and each range starts where the totals of the
    ranges before it end.  The table of totals has one row for each group and
    range.  ``df`` must give the same rows each time it is read.
    """
    ranged = df.withColumn("_range", hash_range(F.col(hashed), bits)).withColumn(
        "_weight", F.lit(1).cast("long") if weight is None else weight)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*group, "_range").agg(F.sum("_weight").alias("_total"))
              .select(*group, "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*group, "_range").orderBy(hashed, tie).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_before", F.coalesce(F.sum("_weight").over(within), F.lit(0)))
            .join(starts, [*group, "_range"])
            .withColumn(out, F.col("_start") + F.col("_before"))
            .drop("_range", "_before", "_start", "_weight"))
