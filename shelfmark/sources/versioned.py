"""Tables that change by whole new versions, and append-only archives.

Parquet files cannot be updated in place, and a reader must never see a
half-written table.  A mutable table (books, kpi ...) is therefore a folder
of versions ``v=000001``, ``v=000002`` ...; a write creates the next
version, and Spark's job commit marks it complete with ``_SUCCESS``.
Readers take the newest complete version.  One writer per table is
assumed.  Archives are partitioned by batch: re-writing a batch replaces
that batch's partition only, so a replayed micro-batch leaves them as they
were.  Paths go through Hadoop's FileSystem API, so any store Spark can
write to works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="
_DONE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """A job's output folder read with its known schema.

    Empty when the folder is missing or no data file was written (an empty
    input gives an output with no files, whose schema cannot be inferred).
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class VersionedTable:
    """A table whose every write is a new complete version."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        fs, jpath = _fs(self.spark, self.base)
        if not fs.exists(jpath):
            return []
        done = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), _DONE)
                if fs.exists(marker):
                    done.append(int(name[len(_PREFIX):]))
        return sorted(done)

    def version_path(self, version: int) -> str:
        return f"{self.base}/{_PREFIX}{version:06d}"

    def latest_path(self) -> str | None:
        found = self.versions()
        return self.version_path(found[-1]) if found else None

    def read(self, schema=None) -> DataFrame:
        """The newest complete version (read with ``schema`` when given)."""
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"no complete version under {self.base}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its path.

        A version left incomplete by a failed run has no ``_SUCCESS``; it is
        skipped by readers and its number is never reused.
        """
        fs, jpath = _fs(self.spark, self.base)
        taken = []
        if fs.exists(jpath):
            for status in fs.listStatus(jpath):
                name = status.getPath().getName()
                if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                    taken.append(int(name[len(_PREFIX):]))
        path = self.version_path(max(taken, default=0) + 1)
        df.write.mode("errorifexists").parquet(path)
        return path


def next_batch(spark: SparkSession, *folders: str) -> int:
    """One more than the largest batch id in any of the archives.

    A run that only adds to one of a job's archives still takes a number of its
    own, so the next run does not replace its rows.
    """
    latest = [read_output(spark, folder, "batch_id bigint").agg(F.max("batch_id")).first()[0]
              for folder in folders]
    return max((int(b) for b in latest if b is not None), default=0) + 1


def write_batch_partition(df: DataFrame, base: str, batch_col: str = "batch_id") -> None:
    """Write ``df`` into ``base`` partitioned by ``batch_col``, replacing only
    the batches it contains (dynamic partition overwrite)."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col)
     .parquet(base))
