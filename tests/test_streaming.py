"""Tests for streaming jobs with late data, restarts, and failures between writing and committing a batch."""

import os
from contextlib import suppress
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daymill.plans.star_schema import aggregate_station_days
from daymill.sources.landed import read_landed_files, stream_shard_lines
from daymill.sources.schema_documents import load_bundled_schema
from daymill.sources.tables import BatchTable, DatePartitionedTable
from daymill.streaming import queries, trips
from daymill.streaming.batches import StreamConfig, merge_daily_aggregates
from daymill.streaming.feeds import convert_files
from daymill.streaming.replay import replay
from daymill.streaming.shards import ShardIngest
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    make_input_df,
    march,
    make_trip,
)
from tests.odd_tables import HEADER, make_shard_line


@pytest.fixture
def handled_batches(monkeypatch) -> list[str]:
    """Make a job fail at the end of its second batch and restart. Return the labels of all processed batches."""
    original_start = StreamConfig.start
    batch_labels = []

    def start_with_failure_and_restart(config, stream, handle, mode="append"):
        def handle_with_failure(batch_df, label):
            handle(batch_df, label)
            batch_labels.append(label)
            if len(batch_labels) == 2:
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        with suppress(StreamingQueryException):
            query = original_start(config, stream, handle_with_failure, mode)
            query.awaitTermination()
            return query
        return original_start(config, stream, handle_with_failure, mode)

    monkeypatch.setattr(StreamConfig, "start", start_with_failure_and_restart)
    return batch_labels


def test_retry_completes_partially_written_batch(spark, namespace):
    table = DatePartitionedTable(spark, f"{namespace}.totals", "trip_date")
    trips_df = make_input_df(
        spark, "trips", [make_trip("a", "2018-03-01"), make_trip("b", "2018-03-02")]
    )
    partial_totals_df = aggregate_station_days(trips_df).select(
        "trip_date", "total_trips"
    )

    def sum_daily_trips(df):
        return df.groupBy("trip_date").agg(F.sum("total_trips").alias("total_trips"))

    merge_daily_aggregates(table, partial_totals_df, "first", sum_daily_trips)
    merge_daily_aggregates(
        table,
        partial_totals_df.filter(col("trip_date") == march(1)),
        "second",
        sum_daily_trips,
    )
    merge_daily_aggregates(table, partial_totals_df, "second", sum_daily_trips)
    assert to_multiset(table.read(), "trip_date", "total_trips") == to_multiset(
        [(march(1), 2), (march(2), 2)]
    )


def test_late_trip_merges_two_sessions_across_midnight(spark, namespace):
    start_times = [
        "2018-03-01 22:30",
        "2018-03-02 01:30",
        "2018-03-02 03:30",
        "2018-03-02 00:00",
    ]
    trips_df = make_input_df(
        spark, "trips", [make_trip("t", start, bike_number=1) for start in start_times]
    )
    table = DatePartitionedTable(spark, f"{namespace}.sessions", "trip_date")
    replay(trips_df, partial(trips.maintain_bike_sessions, table=table), deliveries=2)
    assert to_multiset(
        trips.bike_sessions(table), "total_trips", "sum_duration_sec"
    ) == to_multiset([(3, 180), (1, 60)])


def test_running_stream_converts_each_landed_file_once(spark, namespace, tmp_path):
    landing_dir = tmp_path / "inbox"
    log_table = BatchTable(spark, f"{namespace}.log")
    landing_dir.mkdir()
    files_df = read_landed_files(spark, str(landing_dir), "*.csv", stream=True)
    query = convert_files(
        files_df,
        StreamConfig(f"{tmp_path}/progress", "200 milliseconds"),
        f"{tmp_path}/json",
        log_table,
    )
    try:
        for i, content in enumerate([f"{HEADER}\nAnn,30,,,,,,\n", "another,header\n"]):
            (landing_dir / "landing.tmp").write_text(content)
            (landing_dir / "landing.tmp").rename(landing_dir / f"{i}.csv")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(
        log_table.read(), "record_count", "null_count", "fault"
    ) == to_multiset([(1, 6, None), (0, 0, "wrong_header")])


def test_month_old_file_arriving_after_restart_is_ingested_once(
    spark, namespace, tmp_path
):
    landing_dir = tmp_path / "inbox/20180301/export-1"
    log_table = BatchTable(spark, f"{namespace}.log")
    ingest = ShardIngest(spark, namespace, load_bundled_schema("trips"))
    landing_dir.mkdir(parents=True)
    for days_old in (0, 30):
        (path := landing_dir / f"{days_old}.csv").write_text(
            f"{make_shard_line()}\nbroken\n"
        )
        os.utime(path, (path.stat().st_mtime - days_old * 86_400,) * 2)
        files_df = read_landed_files(spark, str(landing_dir), stream=True)
        convert_files(
            files_df,
            StreamConfig(f"{tmp_path}/converted"),
            f"{tmp_path}/json",
            log_table,
        ).awaitTermination()
        lines_df = stream_shard_lines(spark, f"{tmp_path}/inbox")
        ingest.start(lines_df, StreamConfig(f"{tmp_path}/ingested")).awaitTermination()
    assert list(to_multiset(log_table.read(), "file_id").values()) == [1, 1]
    assert to_multiset(ingest.quarantine.read(), "line_no", "line") == to_multiset(
        [(2, "broken")] * 2
    )
