"""Operators for SCD Type 2 history tables.

Each row is valid over ``[valid_from, valid_to)``, and ``valid_to`` is null for current rows.
"""

from collections.abc import Collection
from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    unix_date,
)

from daymill.functions.days import date_in_days
from daymill.functions.literals import create_literal_df
from daymill.operators.ordering import number_islands

VALIDITY_COLUMNS = ("valid_from", "valid_to")


def snapshots_to_intervals(
    snapshots: DataFrame, date_col: str, snapshot_dates: Collection[date]
) -> DataFrame:
    """Convert the full snapshots taken on ``snapshot_dates`` to history rows, each valid until the next snapshot."""
    sorted_dates = sorted(snapshot_dates)
    intervals = create_literal_df(
        snapshots.sparkSession,
        zip_longest(sorted_dates, sorted_dates[1:]),
        "valid_from date, valid_to date",
    )
    snapshot_rows = snapshots.filter(
        date_in_days(date_col, snapshot_dates)
    ).withColumnRenamed(date_col, "valid_from")
    # Safe to broadcast: one row per snapshot date, regardless of snapshot size.
    return snapshot_rows.join(broadcast(intervals), "valid_from")


def merge_intervals(history: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping intervals that have the same values, using null-safe equality.

    Rows are deduplicated first, so the date range bounds how many rows with the same values reach one task.
    """
    value_columns = history.drop(*VALIDITY_COLUMNS).columns
    end_date = coalesce("valid_to", lit(date.max))
    islands = number_islands(
        history.distinct(),
        value_columns,
        unix_date("valid_from"),
        unix_date(end_date),
        1,
        "_run",
    )
    bounds = F.min("valid_from").alias("valid_from"), nullif(
        F.max(end_date), lit(date.max)
    ).alias("valid_to")
    return islands.groupBy(*value_columns, "_run").agg(*bounds).drop("_run")


def before(history: DataFrame, cutoff: date) -> DataFrame:
    """Clip the history to dates before ``cutoff``."""
    return history.filter(col("valid_from") < cutoff).withColumn(
        "valid_to", least("valid_to", lit(cutoff))
    )


def clip_history_from(history: DataFrame, cutoff: date) -> DataFrame:
    """Clip the history to dates on or after ``cutoff``."""
    return history.filter(is_valid_after(lit(cutoff))).withColumn(
        "valid_from", greatest("valid_from", lit(cutoff))
    )


def is_valid_after(cutoff: Column) -> Column:
    """Return whether a row's validity interval is open-ended or ends after ``cutoff``."""
    return col("valid_to").isNull() | (col("valid_to") > cutoff)
