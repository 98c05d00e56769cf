"""Order-dependent operators that avoid sorting a whole table, or all rows of a key, in one task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.types import LongType

from daymill.functions.literals import array_literal
from daymill.session import materialize

# ``monotonically_increasing_id`` stores the position within the partition in this many low bits.
_POSITION_BITS = 33


class IndexedRows(NamedTuple):
    """Rows numbered consecutively from 0 to ``total - 1`` in the column named by ``index``."""

    rows: DataFrame
    index: str
    total: int


def head(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows in ascending order, nulls last, with a 1-based ``row_no``.

    Each task keeps its local top rows, so the table is read once and never shuffled.
    """
    sort_cols = [col(name).asc_nulls_last() for name in order_by]
    top_df = df.orderBy(*sort_cols).limit(count)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each key, with a 1-based rank in ``rank_col``.

    Every task limits each key to ``k`` rows before the shuffle. Spark does this automatically up to a
    threshold; for a larger ``k`` the limit is applied explicitly with a window per input partition.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged_df = df.withColumn("_part", spark_partition_id())
        df = _top_k_by_window(tagged_df, [*keys, "_part"], order_by, k, rank_col).drop(
            "_part"
        )
    return _top_k_by_window(df, keys, order_by, k, rank_col)


def _top_k_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str = "row_index"
) -> IndexedRows:
    """Add a consecutive 0-based index across the whole table, in ascending order.

    The table is range-partitioned and materialized. A row's index is its position in its partition plus
    the sizes of all preceding partitions. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _POSITION_BITS).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = get(array_literal(offsets, LongType()), partition_id)
    position = col(index_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    return IndexedRows(
        materialized_df.withColumn(index_col, offset + position),
        index_col,
        sum(partition_sizes.values()),
    )


def split_index(index: Column, chunk_size: int) -> tuple[Column, Column]:
    """Convert a 0-based index to a chunk number and a position within that chunk, both 1-based."""
    return (
        call_function("div", index, lit(chunk_size)) + 1,
        pmod(index, lit(chunk_size)) + 1,
    )


def with_lag(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    bucket: Column,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add ``lag(value_col)`` per key as column ``name`` without shuffling all of a key's rows to one task.

    ``bucket`` splits a key's rows into contiguous ranges, such as time slots, and must be non-decreasing
    along ``order_by``. The lag is computed within each bucket first. Only the first and last row of each
    bucket then share a window, so that a first row can read the last row of the previous bucket.
    """
    bucket_window = Window.partitionBy(key, "_piece").orderBy(*order_by)
    local_lag_df = df.withColumn("_piece", bucket).withColumns(
        {
            name: lag(value_col).over(bucket_window),
            "_first": lag(lit(False), 1, True).over(bucket_window),
            "_last": lead(lit(False), 1, True).over(bucket_window),
        }
    )
    interior_row_bucket = when(~col("_first") & ~col("_last"), col("_piece"))
    boundary_window = Window.partitionBy(key, interior_row_bucket).orderBy(
        "_piece", desc("_first")
    )
    previous_value = when(
        col("_first"), lag(value_col).over(boundary_window)
    ).otherwise(col(name))
    return local_lag_df.withColumn(name, previous_value).drop(
        "_piece", "_first", "_last"
    )


def number_islands(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column, gap: int, name: str
) -> DataFrame:
    """Assign gaps-and-islands IDs per key: intervals less than ``gap`` apart share an ID.

    All of a key's intervals are processed in one task, so aggregate to one row per day or time slot first.
    """
    key_window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = df.withColumn(
        name, coalesce(start - max_previous_end >= gap, lit(True))
    )
    return flagged_df.withColumn(name, count_if(name).over(key_window))
