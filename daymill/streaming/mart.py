"""Build each daily mart partition when its marker arrives. Partitions are overwritten, so replays are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daymill.functions.days import collect_distinct_days
from daymill.plans.markers import WAREHOUSE_JOB, parse_marker_notifications
from daymill.plans.mart import build_mart_for_ready_days, build_mart
from daymill.plans.warehouse import Warehouse
from daymill.streaming.batches import StreamConfig


def follow_signals(
    signal_objects: DataFrame, progress: StreamConfig, warehouse: Warehouse
) -> StreamingQuery:
    """Trigger mart builds from object store notifications for the signal folder."""
    notifications_df = parse_marker_notifications(signal_objects)
    return progress.start(
        notifications_df,
        lambda batch_df, _: build_mart(
            warehouse, collect_distinct_days(batch_df, "day")
        ),
    )


def stream_from_marker_log(
    warehouse: Warehouse, progress: StreamConfig
) -> StreamingQuery:
    """Trigger mart builds from the warehouse's marker log, which also records when a day's marker is revoked."""
    marker_log_df = warehouse.markers.follow(WAREHOUSE_JOB)
    return progress.start(
        marker_log_df,
        lambda batch_df, _: build_mart_for_ready_days(
            warehouse, collect_distinct_days(batch_df, "day")
        ),
    )
