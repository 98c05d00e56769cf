"""Compare tables by key using union and aggregation, which is null-safe and avoids join fan-out."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column per key, using 0 where there are no values."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in union_df.columns
        if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*sum_exprs)
