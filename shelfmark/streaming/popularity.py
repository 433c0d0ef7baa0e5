"""The live popularity job: loan topic in, window counts, KPI and archive out.

One streaming query counts accepted loan events per book in 5-minute
windows sliding by 1 minute, under a 5-minute event-time watermark, in
update mode.  Every micro-batch's updated windows are

* merged into the KPI table by the KPI rule (a maximum, so a replayed
  batch changes nothing) and written as a new complete version, and
* written to the count archive under their batch id, replacing that
  batch's partition if the batch is replayed.

Redelivered copies of a message are collapsed per window: the dedup key
holds the window, so its state is evicted with the window and a late copy
is dropped exactly when its window is.  A second query on the same source
keeps every rejected message with its reason.  Both queries checkpoint,
so a restart neither loses nor double-counts messages.

One batch may bring a whole topic, and its open windows then far outgrow an
executor's memory; the state is therefore kept on disk, in RocksDB.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import loan_events as le
from shelfmark.operators import windows as w
from shelfmark.schemas import KPI, WINDOW_COUNTS
from shelfmark.sources.versioned import (VersionedTable, path_exists, read_output,
                                         write_batch_partition)

_STATE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All stores of an executor share this much memory.
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.maxMemoryUsageMB": "500",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk; the session's settings stay as they were."""
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    try:
        for name, value in _STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass
class PopularityPaths:
    """Where the job keeps its outputs and checkpoints (one folder tree)."""

    root: str

    @property
    def kpi(self) -> str:
        return os.path.join(self.root, "kpi")

    @property
    def archive(self) -> str:
        return os.path.join(self.root, "loan_count_archive")

    @property
    def rejects(self) -> str:
        return os.path.join(self.root, "rejected_loan_messages")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "_checkpoints", name)


def windowed_counts_stream(messages: DataFrame, size: str = w.WINDOW_SIZE,
                           slide: str = w.WINDOW_SLIDE, lateness: str = w.LATENESS) -> DataFrame:
    """Streaming window counts of accepted events with late-data dropping."""
    events = (le.decode_loan_messages(messages)
              .where(F.col("reject_reason").isNull())
              .withWatermark("loan_ts", lateness))
    # The window is the event-time column from here on; the loan time is
    # carried as a plain value (a recomputed timestamp has no watermark tag).
    per_window = (events.select(F.window("loan_ts", size, slide).alias("window"), "book_id",
                                F.timestamp_micros(F.unix_micros("loan_ts")).alias("loan_at"),
                                *le.MESSAGE_KEY)
                  .dropDuplicates(["window", "book_id", *le.MESSAGE_KEY]))
    return (per_window.groupBy("window", "book_id")
            .agg(F.count(F.lit(1)).alias("loan_count"), F.max("loan_at").alias("last_loan_ts"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "book_id", "loan_count", "last_loan_ts"))


def _sink(spark: SparkSession, paths: PopularityPaths, initial_kpi: DataFrame | None):
    kpi_table = VersionedTable(spark, paths.kpi)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_partition(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                                  paths.archive)
            if kpi_table.versions():
                current = kpi_table.read(KPI)
            elif initial_kpi is not None:
                current = initial_kpi
            else:
                current = spark.createDataFrame([], KPI)
            kpi_table.write(w.merge_kpi(current, batch))
        finally:
            batch.unpersist()

    return write


def run_popularity(spark: SparkSession, messages: DataFrame, out_root: str,
                   kpi: DataFrame | None = None, trigger: dict | None = None,
                   await_end: bool = True):
    """Start the popularity job on a streaming DataFrame of topic messages.

    ``kpi`` seeds the KPI table on first start.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: process what is available, then
    stop).  Returns the two streaming queries.
    """
    paths = PopularityPaths(out_root)
    trigger = trigger or {"availableNow": True}
    counts = windowed_counts_stream(messages)
    with state_on_disk(spark):
        main = (counts.writeStream.outputMode("update")
                .foreachBatch(_sink(spark, paths, kpi))
                .option("checkpointLocation", paths.checkpoint("counts"))
                .trigger(**trigger)
                .start())
    rejects = (le.decode_loan_messages(messages).where(F.col("reject_reason").isNotNull())
               .writeStream.format("parquet").outputMode("append")
               .option("path", paths.rejects)
               .option("checkpointLocation", paths.checkpoint("rejects"))
               .trigger(**trigger)
               .start())
    if await_end:
        await_all([main, rejects])
    return main, rejects


def await_all(queries: list) -> None:
    """Wait until all queries have ended; if one fails, stop the others and raise."""
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(1)
        for q in queries:
            q.awaitTermination()
    except StreamingQueryException:
        for q in queries:
            q.stop()
        raise


def console_sink(counts: DataFrame, trigger: dict | None = None):
    """Print changed window counts every trigger, untruncated (for operators)."""
    return (counts.writeStream.outputMode("update").format("console")
            .option("truncate", "false")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


def rows_dropped_by_watermark(query) -> int:
    """Window rows the last micro-batches dropped as too late, from query progress."""
    dropped = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else \
                progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) \
                else op.numRowsDroppedByWatermark
            dropped += int(value or 0)
    return dropped


def final_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest count of every (window, book) the job emitted.

    Update mode emits running totals, so the latest is the largest.
    """
    archive = PopularityPaths(out_root).archive
    if not path_exists(spark, archive):
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, book_id bigint, "
                "loan_count bigint, last_loan_ts timestamp")
    return (read_output(spark, archive, WINDOW_COUNTS)
            .groupBy("window_start", "window_end", "book_id")
            .agg(F.max("loan_count").alias("loan_count"), F.max("last_loan_ts").alias("last_loan_ts"))
            .select(*w.WINDOW_COUNT_COLUMNS))
