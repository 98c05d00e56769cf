"""Partitioning strategies for cases where adaptive query execution (AQE) alone would use too few tasks."""

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    pmod,
    spark_partition_id,
    xxhash64,
)

from daymill.functions.literals import create_literal_df
from daymill.operators.columns import get_orderable_columns, quoted
from daymill.session import limit

MAX_TASKS_PER_CORE = 16
# Any input may use FEW_TASKS cores. Using more requires MIN_TASK_BYTES per task, to limit file counts on large clusters.
FEW_TASKS = 16
MIN_TASK_BYTES = 1024 * 1024
# Reading a few files up to this size costs less than launching a task for them.
SMALL_FILE_BYTES = 64 * 1024


class DailyWriteLayout(NamedTuple):
    """A DataFrame prepared for a date-partitioned write, with its row count per day."""

    rows: DataFrame
    rows_per_day: dict[date | None, int]


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count for ``row_count`` rows: one per core once each has enough work, then scale with size."""
    usable_cores = min(cores(spark), math.ceil(row_count / limit(spark, "hotKeyRows")))
    max_tasks = max(
        cores(spark) * MAX_TASKS_PER_CORE,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(
        1, usable_cores, min(max_tasks, math.ceil(row_count / limit(spark, "taskRows")))
    )


def estimate_parallelism(df: DataFrame) -> int:
    """Return the number of cores worth using for the estimated size of ``df``."""
    return min(
        cores(df.sparkSession),
        max(FEW_TASKS, _estimate_size_bytes(df) // MIN_TASK_BYTES),
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan of few files to use more cores. Other scans are not shuffled."""
    num_tasks = estimate_parallelism(df)
    is_small = _estimate_size_bytes(df) < num_tasks * limit(
        df.sparkSession, "taskBytes"
    )
    return (
        df.repartition(num_tasks)
        if is_small and len(df.inputFiles()) < num_tasks
        else df
    )


def estimate_small_file_tasks(scan_df: DataFrame) -> int:
    """Estimate a scan's task count assuming all files are small: one per core, then scale with the file count."""
    spark = scan_df.sparkSession
    num_files = len(scan_df._jdf.inputFiles())
    return max(
        cores(spark),
        math.ceil(num_files * SMALL_FILE_BYTES / limit(spark, "taskBytes")),
    )


def coalesce_small_files(scan_df: DataFrame, file_size_col: str) -> DataFrame:
    """Coalesce a scan's small files into fewer tasks without a shuffle. ``file_size_col`` comes from ``_metadata``.

    Spark counts every file as at least 4 MB, so each task reads only a few. Larger files keep their original
    partitions, as coalescing would put them all in the first task. Only one side of the union opens each file.
    """
    is_small = col(file_size_col) <= SMALL_FILE_BYTES
    return scan_df.filter(~is_small).union(
        scan_df.filter(is_small).coalesce(estimate_small_file_tasks(scan_df))
    )


def plan_daily_write(df: DataFrame, date_col: str) -> DailyWriteLayout:
    """Plan a write partitioned by ``date_col``, using a counting pass that reads only that column.

    Each task writes one file per day it holds. The shuffle is skipped if tasks are balanced and the files are
    either large enough or few relative to the number of tasks and days, as with time-ordered input.
    """
    partition_counts_df = df.groupBy(
        date_col, spark_partition_id().alias("task")
    ).count()
    daily_stats = (
        partition_counts_df.groupBy(date_col)
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("files"),
            F.max("count").alias("largest_file"),
            F.max("task").alias("last_task"),
        )
        .collect()
    )
    rows_per_day = {row[date_col]: row.rows for row in daily_stats}
    if not daily_stats:
        return DailyWriteLayout(df, rows_per_day)
    num_tasks = max(row.last_task for row in daily_stats) + 1
    target_tasks = _estimate_write_tasks(df.sparkSession, rows_per_day)
    total_rows = sum(rows_per_day.values())
    num_files = sum(row.files for row in daily_stats)
    has_few_files = num_files <= max(
        2 * (num_tasks + len(daily_stats)),
        total_rows // limit(df.sparkSession, "fileRows"),
    )
    is_balanced = (
        2 * num_tasks > target_tasks
        and max(row.largest_file for row in daily_stats) * target_tasks
        <= 2 * total_rows
    )
    return DailyWriteLayout(
        (
            df
            if has_few_files and is_balanced
            else repartition_by_day(df, date_col, rows_per_day)
        ),
        rows_per_day,
    )


def repartition_by_day(
    df: DataFrame, date_col: str, rows_per_day: Mapping[date | None, int]
) -> DataFrame:
    """Repartition so that each task holds few days and high-volume days are split across tasks.

    AQE handles this for large inputs, but leaves a skewed day in one task for smaller ones. For those, each day
    gets a contiguous offset range, rows are hashed into their day's range, and offsets are split evenly across tasks.
    """
    spark = df.sparkSession
    total_rows = sum(rows_per_day.values())
    if not 0 < total_rows <= cores(spark) * limit(spark, "taskRows"):
        return df.hint("rebalance", date_col)
    day_ranges = zip(
        rows_per_day,
        accumulate(rows_per_day.values(), initial=0),
        rows_per_day.values(),
    )
    day_ranges_df = create_literal_df(
        spark, day_ranges, "_day date, _from long, _rows long"
    )
    # Including the input partition ID in the hash separates identical rows. A retried task assigns the same offsets.
    hashed_df = df.withColumn(
        "_hash", xxhash64(*get_orderable_columns(df), spark_partition_id())
    )
    num_tasks = _estimate_write_tasks(spark, rows_per_day)
    partition_id = (
        (col("_from") + pmod("_hash", "_rows")) * num_tasks / total_rows
    ).cast("int")
    # Safe to broadcast: one row per day, regardless of table size.
    joined_df = hashed_df.join(
        broadcast(day_ranges_df), col(date_col).eqNullSafe(col("_day")), "left"
    )
    return (
        joined_df.select(*map(quoted, df.columns), partition_id.alias("_task"))
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def repartition_daily_aggregates(agg_df: DataFrame, date_col: str) -> DataFrame:
    """Repartition aggregates for a date-partitioned write, without a counting pass that would compute them twice."""
    if _estimate_size_bytes(agg_df) > limit(agg_df.sparkSession, "taskBytes"):
        return agg_df.hint("rebalance", date_col)
    return agg_df.repartitionByRange(
        estimate_parallelism(agg_df),
        date_col,
        *get_orderable_columns(agg_df.drop(date_col))
    )


def _estimate_write_tasks(
    spark: SparkSession, rows_per_day: Mapping[date | None, int]
) -> int:
    """Estimate the write task count. Opening a file has overhead, so even small days are spread across cores."""
    return min(
        cores(spark),
        max(estimate_task_count(spark, sum(rows_per_day.values())), len(rows_per_day)),
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Use it for partitioning, not broadcast decisions."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
