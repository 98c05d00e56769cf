"""Single-value lookup joins that work regardless of the input's column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from daymill.operators.joins import lookup_join


def with_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join the two-column ``lookup_df`` on ``join_key`` and add its value as ``output_col`` (null if unmatched).

    The lookup table is broadcast if its measured size allows; otherwise hot keys are salted.
    """
    wrapped_df = df.select(struct("*").alias("row"), join_key.alias("key"))
    return lookup_join(
        wrapped_df, lookup_df.toDF("key", output_col), ["key"], "left"
    ).select("row.*", output_col)
