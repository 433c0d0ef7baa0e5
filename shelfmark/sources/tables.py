"""Readers for the library's tables.

A library folder holds one Parquet dataset per table (``books.parquet``,
``loans.parquet`` ...).  Readers are lazy: Catalyst prunes the columns a
query uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfmark.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the library folder ``root``.

    Columns come back in the order of the table's declared schema, so a
    reordered file reads the same.  Nullability is not forced: data is
    read as stored.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = TABLES.get(name)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_any(spark: SparkSession, path: str, fmt: str = "parquet",
             options: dict[str, str] | None = None) -> DataFrame:
    """Generic batch read for any Spark source (parquet, orc, jdbc, delta ...)."""
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(path) if path else reader.load()


class Library:
    """The tables of one library folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
