"""Embed Python lists and arrays in a query plan. ``createDataFrame`` would start Python workers for a list."""

import json
from collections.abc import Collection, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.types import ArrayType, DataType, StructType


def array_literal(values: Iterable, element_type: DataType) -> Column:
    """Build a single array constant, avoiding the per-element expressions that ``lit`` would create."""
    return from_json(
        lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def sql_string_literal(value: object) -> str:
    """Escape a value as a SQL string literal, for use where bound parameters are not supported."""
    escapes = {ord("\\"): "\\\\", ord("'"): "\\'", ord("$"): "\\u0024"}
    return "NULL" if value is None else f"'{str(value).translate(escapes)}'"


def is_in_values(column: str, values: Collection[int | str]) -> Column:
    """Build an ``IN`` predicate for a long list, which ``isin`` would send to Spark one value at a time."""
    in_list = ", ".join(
        sql_string_literal(value) if isinstance(value, str) else f"{value}L"
        for value in sorted(values)
    )
    return expr(f"{column} IN ({in_list})") if values else lit(False)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with the given DDL schema from tuples of numbers, strings and dates."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.tvf.inline(
        array_literal((dict(zip(schema.names, row)) for row in rows), schema)
    )


def array_subquery(spark: SparkSession, values: np.ndarray) -> Column:
    """Wrap a numeric array in a scalar subquery.

    A literal would be printed in every plan and deserialized by tasks one element at a time.
    """
    return spark.createDataFrame(
        pa.table({"values": pa.ListArray.from_arrays([0, len(values)], values)})
    ).scalar()
