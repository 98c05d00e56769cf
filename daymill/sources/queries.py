"""Export, transfer and data generation queries that run against a directory of input tables.

Functions that write output do so in the shared directory, then read it back and return it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, json_object_keys, size

from daymill.operators.ordering import head, number_rows
from daymill.session import materialize, make_scratch_path
from daymill.sources import json_files, text_dump
from daymill.sources.inputs import ADDRESS_FIELDS, INPUT_SCHEMAS, read_input
from daymill.sources.tables import Table, create_scratch_namespace

SEED = 2018


def contacts_head_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five contacts ordered by id, name, street, city and zip."""
    contacts_df = read_input(spark, sf_dir, "contacts")
    return head(contacts_df, contacts_df.columns, 5)


def contacts_json_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contact as a JSON object, along with its key count and the values parsed back from it."""
    contacts_df = read_input(spark, sf_dir, "contacts")
    parsed_df = json_files.rows_as_json(contacts_df).withColumn(
        "contact", from_json("doc", contacts_df.schema)
    )
    return parsed_df.select(
        "doc", size(json_object_keys("doc")).alias("key_count"), "contact.*"
    )


def contacts_text_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dump contacts in the backslash-escaped COPY format and return the lines."""
    output_dir = make_scratch_path(spark, "contacts_dump")
    text_dump.write_dump(read_input(spark, sf_dir, "contacts"), output_dir)
    return text_dump.read_dump_lines(spark, output_dir)


def contacts_dump_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore contacts from their text dump, showing that the dump is a usable backup."""
    return text_dump.parse_dump_lines(
        contacts_text_dump(spark, sf_dir), read_input(spark, sf_dir, "contacts").schema
    )


def table_from_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a per-bike usage table from a parameterized SQL query and return its rows."""
    table = Table(spark, f"{create_scratch_namespace(spark, 'derived')}.bike_use")
    table.replace_from_query(
        """
        SELECT bike_number, count(*) AS total_trips, count_if(duration_sec > :long_ride_sec) AS long_rides,
               max(start_date) AS last_start
        FROM {trips} GROUP BY bike_number
        """,
        {"long_ride_sec": 1800},
        trips=read_input(spark, sf_dir, "trips"),
    )
    return table.read()


def count_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a row count view over a trips table, append late trips to the table, then query the view."""
    trips_df = read_input(spark, sf_dir, "trips")
    namespace = create_scratch_namespace(spark, "counted")
    table = Table(spark, f"{namespace}.trips")
    table.replace(trips_df)
    table.publish_count(f"{namespace}.trip_count")
    table.append(read_input(spark, sf_dir, "late_trips").select(*trips_df.columns))
    return spark.table(f"{namespace}.trip_count")


def users_envelope_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write user documents, in id order, to JSON envelopes of 1,000 records and read the records back."""
    users_df = read_input(spark, sf_dir, "user_docs").select("doc_id", *ADDRESS_FIELDS)
    output_dir = make_scratch_path(spark, "user_envelopes")
    json_files.write_envelopes(number_rows(users_df, ["doc_id"]), output_dir)
    return json_files.read_envelopes(spark, output_dir, users_df.schema)


def json_document_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export user documents as one JSON envelope per file and read each file back as a single nested row."""
    users_df = read_input(spark, sf_dir, "user_docs").select("doc_id", *ADDRESS_FIELDS)
    output_dir = make_scratch_path(spark, "user_documents")
    json_files.write_envelopes(number_rows(users_df, ["doc_id"]), output_dir)
    documents_df = json_files.read_json_documents(
        spark, output_dir, json_files.envelope_schema(users_df.schema), "file_path"
    )
    return documents_df.select(
        json_files.envelope_number("file_path").alias("envelope_no"), "records"
    )
