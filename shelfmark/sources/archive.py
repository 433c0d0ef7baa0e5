"""An archive of batches in any format that Spark can append to.

Not every store can replace one batch in place.  So nothing is ever replaced:
each time a batch is archived its rows carry the next attempt number and how many
rows the attempt has, and readers take, for each batch, the last attempt that is
complete.  An attempt that a failed run left unfinished is never seen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.session import materialize
from shelfmark.sources.versioned import path_exists

_MARKS = "batch_id bigint, attempt bigint, attempt_rows bigint"


@dataclass
class BatchArchive:
    """Rows of ``schema`` (DDL) kept by batch, in ``fmt`` with the caller's ``options``.

    File formats need a ``path``; table stores such as JDBC take their place from
    the options and must hold the columns of ``schema`` and of the marks.
    """

    schema: str
    fmt: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def _columns(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, {_MARKS}")

    def _attempts(self, spark: SparkSession) -> DataFrame:
        full = self._columns()
        if self.path is not None and not path_exists(spark, self.path):
            return spark.createDataFrame([], full)
        reader = spark.read.format(self.fmt).options(**self.options)
        return reader.schema(full).load(self.path) if self.path is not None else reader.load()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every batch as last archived, with its ``batch_id``."""
        rows = self._attempts(spark)
        last = (rows.groupBy("batch_id", "attempt", "attempt_rows").count()
                .where(F.col("count") == F.col("attempt_rows"))
                .groupBy("batch_id").agg(F.max("attempt").alias("attempt")))
        return rows.join(last, ["batch_id", "attempt"], "left_semi").drop("attempt", "attempt_rows")

    def write(self, rows: DataFrame) -> None:
        """Archive the batches in ``rows``, each instead of its earlier rows.

        A batch without rows can't replace anything, as no row would name it.
        """
        rows = materialize(rows)
        before = self._attempts(rows.sparkSession).groupBy("batch_id").agg(F.max("attempt").alias("before"))
        marks = (rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("attempt_rows"))
                 .join(before, "batch_id", "left")
                 .select("batch_id", (F.coalesce("before", F.lit(0)) + 1).alias("attempt"), "attempt_rows"))
        # In the order in which it is read: text formats have no names to go by.
        marked = rows.join(materialize(marks), "batch_id").select(*self._columns().fieldNames())
        writer = marked.write.format(self.fmt).options(**self.options).mode("append")
        writer.save(self.path) if self.path is not None else writer.save()
