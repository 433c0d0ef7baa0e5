"""Spark session defaults and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or write new table
versions need a folder every executor can reach.  On a cluster that folder
is the one named by ``spark.checkpoint.dir``; it is read from the session
and never invented.  Only a local-mode session without the setting (tests,
a laptop) gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_CHOSEN_CONF = "spark.shelfmark.sharedDir"


def build_session(app_name: str = "shelfmark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time (all loan and message times are UTC), adaptive query
    execution with partition coalescing and skew-join splitting, ANSI mode
    as shipped, and the web UI off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "4")
        .config("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a folder set earlier with
    ``setCheckpointDir``).  If neither exists and the session runs in local
    mode, a new private folder is created under the system temp folder and
    registered as the checkpoint folder, so later calls agree.  A non-local
    session without the setting is an error: a machine-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHOSEN_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs need a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="shelfmark-")
    configured = configured.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    spark.conf.set(_CHOSEN_CONF, configured)
    return configured


@contextmanager
def _shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Results defined inside drop their shuffle files as soon as they are computed.

    Otherwise Spark keeps them until the driver happens to collect its garbage, and a job of
    many steps holds all its shuffles on disk at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return it with its
    lineage cut.

    The plan runs once, and its shuffle files are dropped afterwards; the
    checkpoint files remain and survive the loss of any executor.
    """
    shared_dir(df.sparkSession)
    with _shuffle_files_freed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


@contextmanager
def shuffle_tasks(spark: SparkSession, wanted: int) -> Iterator[int]:
    """Results computed inside are shuffled to at least ``wanted`` tasks; yields their number.

    For steps whose rows far outnumber their input's, so that no task outgrows its memory.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    tasks = max(int(before), wanted)
    spark.conf.set(name, str(tasks))
    try:
        yield tasks
    finally:
        spark.conf.set(name, before)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), f"{job}-{uuid.uuid4().hex[:12]}")
