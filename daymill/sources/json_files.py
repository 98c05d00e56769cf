"""JSON readers and writers: one object per row, or envelopes that nest batches of rows under ``records``."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    concat,
    from_json,
    inline,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from daymill.functions.json_values import JSON_WRITE_OPTIONS, to_json_text
from daymill.operators.columns import compute_once, quoted, assert_rows
from daymill.operators.ordering import IndexedRows, split_index
from daymill.operators.partitioning import cores, estimate_task_count
from daymill.session import make_unique_name

RECORDS_PER_ENVELOPE = 1000
MAX_ENVELOPES_PER_FOLDER = 100


def rows_as_json(rows: DataFrame, output_column: str = "doc") -> DataFrame:
    """Serialize each row as a single-line JSON object, preserving column order and null fields."""
    return rows.select(to_json_text(struct("*")).alias(output_column))


def write_json_lines(rows: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row. With the default ``mode``, ``folder`` must not already exist."""
    rows.write.options(**JSON_WRITE_OPTIONS).json(folder, mode=mode)


def read_json_documents(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    path_column: str | None = None,
) -> DataFrame:
    """Recursively read files that each contain one JSON object or array of objects, preserving nesting.

    Trailing content after a document fails the job, whereas Spark's built-in reader would ignore it.
    If ``path_column`` is set, each row also includes its source file path.
    """
    if schema is None:
        schema = spark.read.json(
            path, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
        ).schema
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    text = btrim("value", lit("\ufeff \t\r\n"))
    sentinel_field = make_unique_name("end")
    json_array = when(text.startswith("["), text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    wrapped_json = concat(
        lit('{"rows":'), json_array, lit(f',"{sentinel_field}":true}}')
    )
    wrapper_schema = (
        StructType().add("rows", ArrayType(schema)).add(sentinel_field, "boolean")
    )
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        "value", "_metadata.file_path"
    )
    parsed_df = compute_once(
        files_df, value=from_json(wrapped_json, wrapper_schema, {"mode": "FAILFAST"})
    )
    validated_df = assert_rows(
        parsed_df,
        col("value")[sentinel_field],
        concat("file_path", lit(" has text after its JSON document")),
    )
    return validated_df.select(
        *([col("file_path").alias(path_column)] if path_column else []),
        inline("value.rows"),
    )


def write_envelopes(
    indexed_rows: IndexedRows,
    folder: str,
    records_per_envelope: int = RECORDS_PER_ENVELOPE,
) -> None:
    """Write numbered rows, in their order, as documents ``{"records": [...]}`` into a new folder.

    Each document is a file of its own, in a subfolder ``first_envelope=N`` with those that follow number N.
    """
    rows, index_column, row_count = indexed_rows
    spark = rows.sparkSession
    num_envelopes = max(1, math.ceil(row_count / records_per_envelope))
    envelopes_per_folder = min(
        math.ceil(num_envelopes / cores(spark)), MAX_ENVELOPES_PER_FOLDER
    )

    envelope_no, _ = split_index(col(index_column), records_per_envelope)
    record = struct(*[quoted(name) for name in rows.columns if name != index_column])
    entries_df = rows.select(
        envelope_no.alias("envelope_no"),
        split_index(envelope_no - 1, envelopes_per_folder)[0]
        .cast("int")
        .alias("folder_no"),
        struct(index_column, record.alias("record")).alias("entry"),
    )
    envelopes_df = (
        entries_df.repartitionById(
            max(cores(spark), estimate_task_count(spark, row_count)), "folder_no"
        )
        .groupBy("folder_no", "envelope_no")
        .agg(sort_array(collect_list("entry"))["record"].alias("records"))
        .withColumn(
            "first_envelope",
            (col("folder_no").cast("long") - 1) * envelopes_per_folder + 1,
        )
        .sortWithinPartitions("first_envelope", "envelope_no")
        .select("first_envelope", "records")
    )
    envelopes_df.write.options(**JSON_WRITE_OPTIONS, maxRecordsPerFile=1).partitionBy(
        "first_envelope"
    ).json(folder)


def read_envelopes(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the records written by ``write_envelopes``, adding 1-based ``envelope_no`` and ``record_no``."""
    records_df = read_json_documents(
        spark, folder, envelope_schema(schema), "file_path"
    ).select(
        envelope_number("file_path").alias("envelope_no"),
        posexplode("records").alias("record_index", "record"),
    )
    return records_df.select(
        "envelope_no",
        (col("record_index") + 1).cast("long").alias("record_no"),
        "record.*",
    )


def envelope_schema(record_schema: StructType) -> StructType:
    return StructType().add("records", ArrayType(record_schema))


def envelope_number(file_path: Column | str) -> Column:
    """Return the envelope number: the ``first_envelope`` partition value plus Spark's counter in the file name."""
    pattern = r"=([0-9]+)/[^/]+\.c([0-9]+)\.json[^/]*\z"
    first_envelope, file_counter = (
        regexp_extract(file_path, pattern, group).cast("long") for group in (1, 2)
    )
    return first_envelope + file_counter
