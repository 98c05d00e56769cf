"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median, shiftright

from daymill.operators.hot_keys import transform_with_skew_handling

BUCKET_BITS = 16


def compute_counts_and_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the row count (``rows``) and exact ``median`` of an integer column for each non-null key.

    The median is null if a key has no non-null values.
    """

    def aggregate_default(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys).agg(
            count("*").alias("rows"), median(value_col).alias("median")
        )

    def aggregate_hot_keys(subset_df: DataFrame) -> DataFrame:
        histogram_df = subset_df.groupBy(*keys, value_col).agg(count("*").alias("rows"))
        totals_df = histogram_df.groupBy(*keys).agg(F.sum("rows").alias("rows"))
        return totals_df.join(
            _compute_bucketed_medians(histogram_df, keys, value_col), list(keys), "left"
        )

    return transform_with_skew_handling(df, keys, aggregate_default, aggregate_hot_keys)


def _compute_bucketed_medians(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute medians without shuffling all of a key's values to one task.

    Values are grouped into buckets of width 65,536. The bucket counts identify the bucket containing
    each of the two middle ranks, and only those buckets are searched.
    """

    def contains_median_rank(count_col: str, cumulative_count: Column) -> Column:
        return (cumulative_count - col(count_col) < col("_high")) & (
            cumulative_count >= col("_low")
        )

    bucketed_df = histogram_df.filter(col(value_col).isNotNull()).withColumn(
        "_band", shiftright(value_col, BUCKET_BITS)
    )
    key_window = Window.partitionBy(*keys)
    total_count = F.sum("_size").over(key_window)
    rank_cols = {
        "_before": F.sum("_size").over(key_window.orderBy("_band")) - col("_size"),
        "_low": shiftright(total_count + 1, 1),
        "_high": shiftright(total_count, 1) + 1,
    }
    bucket_stats_df = (
        bucketed_df.groupBy(*keys, "_band")
        .agg(F.sum("rows").alias("_size"))
        .withColumns(rank_cols)
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        bucketed_df.join(
            bucket_stats_df.filter(
                contains_median_rank("_size", col("_before") + col("_size"))
            ),
            [*keys, "_band"],
        )
        .withColumn("_through", col("_before") + F.sum("rows").over(bucket_window))
        .filter(contains_median_rank("rows", col("_through")))
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
