"""Streaming jobs for landed payloads: CSV-to-JSON conversion and a space crew roster built from API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, col, count, lit, struct
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from daymill.feeds.crew import extract_crew_observations
from daymill.feeds.csv_bodies import PEOPLE_SCHEMA, convert_to_json
from daymill.session import materialize
from daymill.sources.tables import BatchTable, Table
from daymill.streaming.batches import StreamConfig


def convert_files(
    files: DataFrame,
    progress: StreamConfig,
    target: str,
    log: BatchTable,
    schema: StructType = PEOPLE_SCHEMA,
) -> StreamingQuery:
    """Convert each CSV file once to JSON under ``target/BATCH``, and log its status, record count and null count."""

    def add_null_count(acc: Column, record: Column) -> Column:
        return sum((record[name].isNull().cast("long") for name in schema.names), acc)

    def convert_batch(batch_df: DataFrame, batch_label: str) -> None:
        log_df = convert_to_json(batch_df, f"{target}/{batch_label}", schema).select(
            "file_id",
            col("fault").isNull().alias("accepted"),
            array_size("records").cast("long").alias("record_count"),
            aggregate("records", lit(0).cast("long"), add_null_count).alias(
                "null_count"
            ),
            "fault",
        )
        log.put(log_df.fillna(0, ["record_count", "null_count"]), batch_label)

    return progress.start(files, convert_batch)


def maintain_roster(
    responses: DataFrame, progress: StreamConfig, roster: Table
) -> StreamingQuery:
    """Maintain a table of all crew members seen so far, flagging those in the latest valid response.

    The totals are a streaming aggregation with one state row per name and craft. Any batch can
    change who is aboard, so each one overwrites the whole roster.
    """
    totals_df = (
        extract_crew_observations(responses)
        .groupBy("name", "craft")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max(struct("fetched_at", "response_id")).alias("latest"),
            count("*").alias("responses"),
        )
    )

    def overwrite_roster(batch_df: DataFrame, _: str) -> None:
        batch_df = materialize(batch_df)
        is_aboard = (col("latest") == batch_df.agg(F.max("latest")).scalar()).alias(
            "aboard"
        )
        last_seen = col("latest.fetched_at").alias("last_seen")
        roster.replace(
            batch_df.dropna(subset="name").select(
                "name", "craft", "first_seen", last_seen, "responses", is_aboard
            )
        )

    return progress.start(totals_df, overwrite_roster, mode="complete")
