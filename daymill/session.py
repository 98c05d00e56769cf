"""Spark session setup, the shared scratch directory and concurrent execution of independent steps."""

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this encoding has the min/max statistics needed for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs consist of many short steps, so planning and codegen overhead matters.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    # On a local disk, listing files on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

# Library-specific limits. Override one per session by setting ``spark.daymill.NAME``.
LIMITS = {
    # A key with more rows than this is treated as skewed and split across several tasks.
    "hotKeyRows": 20_000,
    # Target estimated size per task, in bytes.
    "taskBytes": 64 * 1024 * 1024,
    # Target row count per task.
    "taskRows": 1_000_000,
    # Files averaging this many rows are not worth a shuffle to compact them.
    "fileRows": 10_000,
}


def build_session(
    app_name: str = "daymill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    persistent_catalog: bool = False,
) -> SparkSession:
    """Get or create a SparkSession. The library also works with an externally created session.

    With ``persistent_catalog``, tables are registered in the Hive metastore and are available to later
    applications. A local session without it is meant for scratch work and writes no checksum files.
    """
    local_settings = LOCAL_SETTINGS if _is_local_mode(master or "") else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if persistent_catalog:
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()
    if local_settings and not persistent_catalog:
        _disable_checksum_files(spark)
    return spark


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a limit, falling back to its default in ``LIMITS``."""
    return int(spark.conf.get(f"spark.daymill.{name}", str(LIMITS[name])))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="daymill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, usable as a directory, table or namespace name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/daymill/{make_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but for large DataFrames: write compressed Parquet, which allows column pruning.

    The shuffle files are never needed after the write, so Spark cleans them up immediately.
    """
    spark = df.sparkSession
    path = make_scratch_path(df.sparkSession, prefix)
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.select("*").write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    All steps finish before the first error is raised, so a failed job leaves no writes in flight.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _disable_checksum_files(spark: SparkSession) -> None:
    """Disable Hadoop's local checksum files, which double the file count of a date-partitioned write.

    The only way to do this through configuration is a file system class that Hive and the S3 connector reject.
    """
    spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark._jsc.hadoopConfiguration()
    ).setWriteChecksum(False)


def _is_local_mode(master: str) -> bool:
    return master.partition("[")[0] == "local"
