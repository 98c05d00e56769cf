"""Convert CSV files with arbitrary headers to plain JSON arrays, inferring the schema per file."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    btrim,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    parse_json,
    posexplode,
    regexp_replace,
    replace,
    schema_of_variant,
    sequence,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from daymill.feeds.csv_bodies import infer_narrowest_type, parse_csv_files
from daymill.functions.json_values import get_json_type
from daymill.operators.columns import compute_once
from daymill.session import materialize, settings
from daymill.sources.folders import create_dir
from daymill.sources.json_files import write_json_lines
from daymill.sources.landed import (
    relative_file_path,
    read_all_landed_files,
    read_landed_files,
)
from daymill.sources.text_files import suffix_pattern, write_files

log = logging.getLogger(__name__)

# Keep Arrow batches small: each task writes many arrays but only needs a few in memory at a time.
_BATCH_BYTES = 1024 * 1024


def convert_csv_with_inferred_schema(
    spark: SparkSession, source: str, target: str
) -> DataFrame:
    """Convert each ``source/PATH`` that ends in ``.csv``, in any case, to ``target/converted/arrays/PATH.json``.

    Returns the ``file_path`` and ``fault`` of the rejected files, which are also written beside the
    arrays. A rerun replaces ``target/converted``; nothing else in ``target`` is touched.
    """
    converted_df = materialize(
        build_json_arrays(read_all_landed_files(spark, source, suffix_pattern("csv")))
    )
    rejected_df = converted_df.filter(col("fault").isNotNull()).select(
        "file_path", "fault"
    )
    write_json_lines(rejected_df, f"{target}/converted", mode="overwrite")
    create_dir(spark, _get_arrays_path(target))
    output_path = concat(relative_file_path(spark, source), lit(".json")).alias("path")
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}):
        write_files(
            converted_df.filter(col("fault").isNull()).select(output_path, "content"),
            _get_arrays_path(target),
        )
    if rejected_count := rejected_df.count():
        log.warning(
            "%d CSV files were rejected; %s/converted lists them",
            rejected_count,
            target,
        )
    return rejected_df


def build_json_arrays(files_df: DataFrame) -> DataFrame:
    """Return each file's ``file_path`` and either its ``fault`` or its ``content`` as a JSON array of row objects.

    Each column gets the narrowest of bigint, double and string that fits all its values. Empty fields
    become explicit nulls. Duplicate column names get the first unused suffix: ``.1``, ``.2``, ...
    """

    def infer_column_type(_: Column, index: Column) -> Column:
        return infer_narrowest_type(
            array_remove(transform("records", lambda record: record[index]), "")
        )

    def serialize_record(record: Column) -> Column:
        def serialize_field(field: Column, index: Column) -> Column:
            return concat(
                col("keys")[index], lit(":"), _to_json_value(field, col("types")[index])
            )

        return _join_in_brackets("{", transform(record, serialize_field), "}")

    is_valid = col("fault").isNull()
    bom_stripped_df = files_df.withColumn(
        "body", regexp_replace("body", "\\A\ufeff", "")
    )
    inferred_df = compute_once(
        parse_csv_files(bom_stripped_df),
        keys=when(
            is_valid,
            transform(_deduplicate_column_names(col("header")), _to_json_string),
        ),
        types=when(is_valid, transform("header", infer_column_type)),
    )
    content = when(
        is_valid, _join_in_brackets("[", transform("records", serialize_record), "]")
    )
    return inferred_df.select("file_path", "fault", content.alias("content"))


def read_array_values(spark: SparkSession, target: str) -> DataFrame:
    """Read the converted arrays in long format: ``path``, ``record_no``, ``column_name`` and one column per type."""
    arrays_path = _get_arrays_path(target)
    value = col("value")
    records_df = read_landed_files(spark, arrays_path).select(
        relative_file_path(spark, arrays_path).alias("path"),
        posexplode(parse_json("body").cast("array<map<string,variant>>")).alias(
            "index", "record"
        ),
    )
    fields_df = records_df.select(
        "path", (col("index") + 1).cast("long").alias("record_no"), explode("record")
    )
    is_integer = schema_of_variant(value) == "BIGINT"
    return fields_df.select(
        "path",
        "record_no",
        col("key").alias("column_name"),
        when(is_integer, value.cast("long")).alias("bigint_value"),
        when(
            ~is_integer & (get_json_type(value) == "number"), value.cast("double")
        ).alias("double_value"),
        when(get_json_type(value) == "string", value.cast("string")).alias(
            "string_value"
        ),
    )


def _get_arrays_path(target: str) -> str:
    return f"{target}/converted/arrays"


def _deduplicate_column_names(header: Column) -> Column:
    def append_unique_name(used_names: Column, name: Column) -> Column:
        suffixed_names = transform(
            sequence(lit(1), size(used_names) + 1),
            lambda suffix: concat_ws(".", name, suffix),
        )
        return array_append(
            used_names, array_except(array_prepend(suffixed_names, name), used_names)[0]
        )

    unique_names = aggregate(
        header, array().cast(ArrayType(StringType())), append_unique_name
    )
    return when(size(array_distinct(header)) == size(header), header).otherwise(
        unique_names
    )


def _to_json_value(field: Column, column_type: Column) -> Column:
    # JSON has no infinity literal, but a number that overflows a double is parsed back as infinity.
    double_literal = replace(
        field.try_cast("double").cast("string"), lit("Infinity"), lit("1e999")
    )
    return (
        when(field == "", "null")
        .when(column_type == "bigint", field.try_cast("long").cast("string"))
        .when(column_type == "double", double_literal)
        .otherwise(_to_json_string(field))
    )


def _to_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def _join_in_brackets(
    open_bracket: str, elements: Column, close_bracket: str
) -> Column:
    return concat(lit(open_bracket), array_join(elements, ","), lit(close_bracket))
