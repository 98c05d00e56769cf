"""Type inference and JSON conversion for raw CSV files.

Input rows have ``file_id``, ``body`` and an optional ``file_path``. Each file is validated within a
single row, so neither job needs a shuffle.
"""

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    forall,
    format_string,
    get,
    inline_outer,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from daymill.functions.csv_text import (
    is_well_quoted,
    parse_field,
    split_fields,
    split_records,
)
from daymill.functions.json_values import to_json_text
from daymill.operators.columns import compute_once
from daymill.sources.json_files import write_json_lines
from daymill.sources.text_files import write_files

log = logging.getLogger(__name__)

# The types match what schema inference produces for a people file, so the zip code is numeric.
PEOPLE_SCHEMA = (
    StructType()
    .add("name", "string")
    .add("age", "long")
    .add("street", "string")
    .add("city", "string")
    .add("state", "string")
    .add("zip", "long")
    .add("lng", "double")
    .add("lat", "double")
)


def parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into a ``header`` and data ``records``, setting ``fault`` if it is empty or malformed."""
    body, table = col("body"), col("table")
    tokenized_df = compute_once(
        files_df,
        table=when(is_well_quoted(body), transform(split_records(body), split_fields)),
    )
    rejection_reason = (
        when(table.isNull(), "bad_quotes")
        .when(size(table) == 0, "empty")
        .when(
            size(array_distinct(transform(table, lambda record: size(record)))) > 1,
            "ragged",
        )
    )
    return compute_once(tokenized_df, fault=rejection_reason).select(
        "file_id",
        (
            col("file_path")
            if "file_path" in files_df.columns
            else lit(None).cast("string").alias("file_path")
        ),
        "fault",
        get(table, 0).alias("header"),
        F.filter(table, lambda _, index: index > 0).alias("records"),
    )


def infer_narrowest_type(values: Column) -> Column:
    """Infer ``bigint``, ``double`` or ``string`` from an array of non-empty fields, or ``empty`` if it has none."""

    def all_parse_as(data_type: DataType) -> Column:
        return forall(values, lambda value: parse_field(value, data_type).isNotNull())

    inferred_type = when(size(values) == 0, "empty").when(
        all_parse_as(LongType()), "bigint"
    )
    return inferred_type.when(all_parse_as(DoubleType()), "double").otherwise("string")


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Return the value count, null count and narrowest type for each column of each well-formed file."""
    values = col("values")

    def build_column_struct(name: Column, index: Column) -> Column:
        non_empty_values = array_remove(
            transform("records", lambda record: record[index]), ""
        )
        return struct(
            (index + 1).alias("column_no"),
            name.alias("column_name"),
            non_empty_values.alias("values"),
        )

    return (
        parse_csv_files(files_df)
        .filter(col("fault").isNull())
        .select(
            "file_id",
            size("records").alias("record_count"),
            transform("header", build_column_struct).alias("columns"),
        )
        .select("file_id", "record_count", inline_outer("columns"))
        .select(
            "file_id",
            "column_no",
            "column_name",
            size(values).cast("long").alias("value_count"),
            (col("record_count") - size(values)).cast("long").alias("null_count"),
            infer_narrowest_type(values).alias("inferred_type"),
        )
    )


def parse_files_with_schema(
    files_df: DataFrame, schema: StructType = PEOPLE_SCHEMA
) -> DataFrame:
    """Parse each file into ordered, typed ``records``. Any error rejects the whole file and sets ``fault``."""

    def parse_record(record: Column) -> Column:
        return struct(
            *[
                parse_field(record[index], field.dataType).alias(field.name)
                for index, field in enumerate(schema)
            ]
        )

    def matches_schema(raw_record: Column, parsed_record: Column) -> Column:
        return reduce(
            and_,
            [
                (raw_record[index] == "") | _is_json_value(parsed_record, field)
                for index, field in enumerate(schema)
            ],
        )

    header_error = when(col("header") != lit(schema.names), "wrong_header")
    tokenized_df = parse_csv_files(files_df).withColumn(
        "fault", coalesce("fault", header_error)
    )
    parsed_df = compute_once(
        tokenized_df,
        rows=when(col("fault").isNull(), transform("records", parse_record)),
    )
    value_error = when(
        array_contains(zip_with("records", "rows", matches_schema), False), "bad_value"
    )
    validated_df = compute_once(parsed_df, fault=coalesce("fault", value_error))
    records = when(col("fault").isNull(), col("rows"))
    return validated_df.select(
        "file_id", "file_path", "fault", records.alias("records")
    )


def _is_json_value(parsed_record: Column, field: StructField) -> Column:
    value = parsed_record[field.name]
    if isinstance(field.dataType, DoubleType):
        return value.isNotNull() & (F.abs(value) != float("inf"))
    return value.isNotNull()


def convert_to_json(
    files_df: DataFrame,
    target: str,
    schema: StructType = PEOPLE_SCHEMA,
    separate_files: bool = False,
) -> DataFrame:
    """Convert each file that matches ``schema`` to a JSON array of row objects and return the written rows.

    Each source file becomes one JSON line, ``{"file_id", "file_path", "fault", "records"}``, to avoid the
    small files problem. Rejected files have a ``fault`` and no array. With ``separate_files``, each array
    is also written on its own to ``arrays/FILE_ID.json``. All output goes under ``target/converted``.
    A rerun overwrites that directory and leaves the rest of ``target`` unchanged.
    """
    write_json_lines(
        parse_files_with_schema(files_df, schema),
        f"{target}/converted",
        mode="overwrite",
    )
    converted_df = read_converted(files_df.sparkSession, target, schema)
    if separate_files:
        output_path = format_string("%d.json", "file_id")
        content = to_json_text(col("records"))
        arrays_df = converted_df.filter(col("fault").isNull()).select(
            output_path.alias("path"), content.alias("content")
        )
        write_files(arrays_df, f"{target}/converted/arrays")
    return converted_df


def read_converted(
    spark: SparkSession, target: str, schema: StructType = PEOPLE_SCHEMA
) -> DataFrame:
    """Read the ``file_id``, ``file_path``, ``fault`` and ``records`` that ``convert_to_json`` wrote to ``target``."""
    line_schema = StructType.fromDDL(
        "file_id long, file_path string, fault string"
    ).add("records", ArrayType(schema))
    return spark.read.schema(line_schema).json(f"{target}/converted", mode="FAILFAST")


def report_rejections(converted_df: DataFrame) -> dict[str, int]:
    """Log and return rejected file counts by ``fault``. The individual files are listed in ``converted_df``."""
    rejection_counts = dict(
        converted_df.filter(col("fault").isNotNull()).groupBy("fault").count().collect()
    )
    if rejection_counts:
        log.warning("CSV files were rejected: %s", rejection_counts)
    return rejection_counts
