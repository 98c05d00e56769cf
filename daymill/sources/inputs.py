"""Input tables, each stored in the input directory as a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from daymill.operators.partitioning import repartition_small_scan
from daymill.sources.schema_documents import load_bundled_schema

_LANDED_FILES_SCHEMA = "file_id bigint, landed_at timestamp, body string"
_ADDRESS_SCHEMA = "name string, street string, city string, zip string"
_DELIVERY_FIELDS = [
    StructField("arrival_id", LongType()),
    StructField("received_at", TimestampType()),
]
_SNAPSHOT_FIELDS = [StructField("snapshot_day", DateType())]

ADDRESS_FIELDS = ("name", "street", "city", "zip")

INPUT_SCHEMAS = {
    "trips": load_bundled_schema("trips"),
    "late_trips": StructType(_DELIVERY_FIELDS + load_bundled_schema("trips").fields),
    "trip_csv_lines": (
        "file_path string, line_no bigint, folder_day date, export_no bigint, landed_at timestamp, line string"
    ),
    "stations": load_bundled_schema("stations"),
    "station_regions": load_bundled_schema("regions"),
    "station_snapshots": StructType(
        _SNAPSHOT_FIELDS + load_bundled_schema("stations").fields
    ),
    "region_snapshots": StructType(
        _SNAPSHOT_FIELDS + load_bundled_schema("regions").fields
    ),
    "signal_objects": "object_path string, created_at timestamp",
    "contacts": f"id bigint, {_ADDRESS_SCHEMA}",
    "user_docs": f"doc_id bigint, sent_at timestamp, {_ADDRESS_SCHEMA}",
    "search_requests": (
        "request_id bigint, match_clauses array<struct<field string, text string>>,"
        " term_clauses array<struct<field string, value string>>, q string"
    ),
    "people_csv_files": _LANDED_FILES_SCHEMA,
    "people_json_files": _LANDED_FILES_SCHEMA,
    "feed_json_files": _LANDED_FILES_SCHEMA,
    "api_responses": "response_id bigint, fetched_at timestamp, status int, body string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}


def read_input(
    spark: SparkSession, input_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. ``spread`` repartitions so costly per-row work uses all cores."""
    df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{input_dir}/{table_name}.parquet"
    )
    return repartition_small_scan(df) if spread else df
