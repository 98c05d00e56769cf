"""Entry points that run the raw file and API response jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from daymill.feeds import crew, csv_arrays, csv_bodies, envelopes, layouts
from daymill.session import make_scratch_path
from daymill.sources.folders import create_dir
from daymill.sources.inputs import read_input


def csv_to_json_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert valid people CSV files to JSON arrays and read the records back."""
    files_df = read_input(spark, sf_dir, "people_csv_files", spread=True)
    converted_df = csv_bodies.convert_to_json(
        files_df, make_scratch_path(spark, "people_arrays")
    )
    csv_bodies.report_rejections(converted_df)
    records_df = converted_df.select(
        "file_id", posexplode("records").alias("index", "record")
    )
    return records_df.select(
        "file_id", (col("index") + 1).cast("long").alias("record_no"), "record.*"
    )


def csv_infer_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of each raw CSV file."""
    return csv_bodies.infer_column_types(
        read_input(spark, sf_dir, "people_csv_files", spread=True)
    )


def envelope_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten valid JSON envelopes into a people table."""
    files_df = read_input(spark, sf_dir, "people_json_files", spread=True)
    return envelopes.load_envelopes(
        files_df, make_scratch_path(spark, "people")
    ).records


def envelope_first_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the record count and first record of each JSON envelope."""
    return envelopes.get_first_records(
        read_input(spark, sf_dir, "people_json_files", spread=True)
    )


def envelope_field_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields and types present in the raw JSON records."""
    return layouts.build_field_inventory(
        read_input(spark, sf_dir, "people_json_files", spread=True)
    )


def envelope_flatten_any_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten all JSON records into a wide table, with dotted column names for nested fields."""
    return layouts.flatten_any_layout(
        read_input(spark, sf_dir, "people_json_files", spread=True)
    )


def feed_flatten_any_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten feeds with differing schemas into one table, with a column for each of their hundreds of paths."""
    return layouts.flatten_any_layout(
        read_input(spark, sf_dir, "feed_json_files", spread=True)
    )


def feed_leaf_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feed records in long format, one row per leaf value, which scales to any number of paths."""
    return layouts.leaf_values(
        read_input(spark, sf_dir, "feed_json_files", spread=True)
    )


def api_payload_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse API responses into a typed nested table, replacing invalid ones with flagged defaults."""
    return crew.with_fallback(read_input(spark, sf_dir, "api_responses", spread=True))


def crew_greetings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one greeting per person in each response, using the fallback crew for invalid responses."""
    return crew.build_crew_greetings(
        read_input(spark, sf_dir, "api_responses", spread=True)
    ).sentences


def crew_stays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each person's stays aboard each craft from periodic API snapshots."""
    return crew.compute_crew_stays(
        read_input(spark, sf_dir, "api_responses", spread=True)
    )
