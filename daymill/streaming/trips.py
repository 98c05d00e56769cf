"""Streaming jobs for trips: the daily fact table, late-arriving corrections and bike sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros
from pyspark.sql.streaming import StreamingQuery

from daymill.functions.days import HOUR_SECONDS, to_time_bucket
from daymill.operators.ordering import number_islands
from daymill.plans.late_trips import DELIVERY_ORDER
from daymill.plans.star_schema import (
    FACT_KEY,
    filter_dated_trips,
    mean_duration,
    aggregate_station_days,
    with_trip_date,
)
from daymill.sources.key_days import KeyPartitionIndex
from daymill.sources.tables import DatePartitionedTable
from daymill.streaming.batches import StreamConfig, merge_daily_aggregates

SESSION_GAP_SECONDS = 2 * HOUR_SECONDS


def maintain_fact(
    trips: DataFrame, progress: StreamConfig, fact: DatePartitionedTable
) -> StreamingQuery:
    """Update the daily fact table incrementally. A batch rewrites only the partitions for its trips' start dates."""

    def combine_totals(totals_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("total_trips", "sum_duration_sec", "timed_trips")
        ]
        return (
            totals_df.groupBy(*FACT_KEY)
            .agg(*sums)
            .withColumn("avg_duration_sec", mean_duration())
        )

    return progress.start(
        trips,
        lambda batch_df, batch_label: merge_daily_aggregates(
            fact, aggregate_station_days(batch_df), batch_label, combine_totals
        ),
    )


def upsert_late_trips(
    late_trips: DataFrame, progress: StreamConfig, table: DatePartitionedTable
) -> StreamingQuery:
    """Upsert the latest version of each trip. The merge compares versions, so order and replays do not matter.

    Each batch uses a key-to-partition index to prune unaffected partitions, so the job
    must be the table's only writer.
    """
    key_index = KeyPartitionIndex(table, "trip_id")

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        updates_df = with_trip_date(batch_df)
        table.merge(
            updates_df, "trip_id", DELIVERY_ORDER, within=key_index.admit(updates_df)
        )

    return progress.start(late_trips, upsert_batch)


def maintain_bike_sessions(
    trips: DataFrame,
    progress: StreamConfig,
    table: DatePartitionedTable,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain each bike's sessions, split at midnight so that a batch rewrites only its own date partitions.

    Trips that start in the same ``gap_seconds`` time bucket always share a session and are pre-aggregated.
    Even the busiest bike therefore adds only a few rows per day to the window that merges adjacent buckets.
    """

    def update_sessions(batch_df: DataFrame, batch_label: str) -> None:
        buckets_df = (
            filter_dated_trips(batch_df.dropna(subset="bike_number"))
            .groupBy(
                "bike_number",
                "trip_date",
                to_time_bucket("start_date", gap_seconds).alias("slot"),
            )
            .agg(
                F.min("start_date").alias("first_start"),
                F.max("start_date").alias("last_start"),
                count("*").alias("total_trips"),
                F.sum("duration_sec").alias("sum_duration_sec"),
            )
            .drop("slot")
        )
        merge_daily_aggregates(
            table,
            buckets_df,
            batch_label,
            lambda df: _merge_sessions(df, ["bike_number", "trip_date"], gap_seconds),
        )

    return progress.start(trips, update_sessions)


def bike_sessions(
    table: DatePartitionedTable, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return all stored sessions, including open ones, merged across day boundaries."""
    return _merge_sessions(table.read(), ["bike_number"], gap_seconds)


def _merge_sessions(
    sessions_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    first_start_micros = unix_micros("first_start")
    last_start_micros = unix_micros("last_start")
    return (
        number_islands(
            sessions_df,
            keys,
            first_start_micros,
            last_start_micros,
            gap_seconds * 1_000_000,
            "session",
        )
        .groupBy(*keys, "session")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("total_trips").alias("total_trips"),
            F.sum("sum_duration_sec").alias("sum_duration_sec"),
        )
        .drop("session")
    )
