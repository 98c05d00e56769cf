"""Column-level data profiling for checking a table's contents before relying on its schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, posexplode, stack, when
from pyspark.sql.types import StringType

from daymill.operators.columns import quoted


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus empty count and maximum length for strings.

    All columns are profiled in a single scan by unpivoting each cell into a row, with one value column
    per data type. Partial aggregation keeps the shuffle small for low-cardinality columns.
    """
    data_types = dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    value_cols = {data_type: f"slot_{i}" for i, data_type in enumerate(data_types)}
    stack_args = []
    for position, field in enumerate(df.schema):
        stack_args.append(lit(position))
        stack_args += [
            (
                col(quoted(field.name))
                if data_type == field.dataType
                else lit(None).cast(data_type)
            )
            for data_type in value_cols
        ]

    length = F.length(value_cols[StringType()])
    has_value = greatest(
        lit(False), *[col(col_name).isNotNull() for col_name in value_cols.values()]
    )
    column_stats = (
        df.select(
            stack(lit(len(df.columns)), *stack_args).alias(
                "position", *value_cols.values()
            )
        )
        .groupBy("position", *value_cols.values())
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~has_value, col("count"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.sum(when(length == 0, col("count"))).alias("empty_count"),
            F.max(length).cast("long").alias("max_length"),
        )
    )
    column_names = posexplode(lit(df.columns)).alias("position", "column_name")
    is_string = col("column_name").isin(
        [field.name for field in df.schema if field.dataType == StringType()]
    )
    return (
        df.sparkSession.range(0, 1, 1, 1)
        .select(column_names)
        .join(column_stats, "position", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "empty_count"])
        .withColumn("empty_count", when(is_string, col("empty_count")))
        .drop("position")
    )
