"""Shared streaming utilities: labelled micro-batches and exactly-once state in date partitions.

Spark replays a batch after a failure, so every job must be idempotent. No job sets a watermark.
State is stored in tables, so a row can update its date partition however late it arrives.
"""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from daymill.functions.days import date_in_days, collect_distinct_days
from daymill.session import materialize
from daymill.sources.tables import DatePartitionedTable

BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` such as ``"1 minute"``, the job processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and a unique label that is stable on replay.

        The label includes the query ID, which survives a restart but changes with a new checkpoint.
        """
        query_id = Future()
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        query = writer.foreachBatch(
            lambda batch_df, batch_id: handler(
                batch_df, f"s{query_id.result()}-{batch_id:010d}"
            )
        ).start()
        query_id.set_result(query.id.rpartition("-")[2])
        return query


def merge_daily_aggregates(
    table: DatePartitionedTable,
    partials_df: DataFrame,
    batch_label: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's partial aggregates into the affected date partitions.

    Each rewritten partition records the batch label in ``last_batch``. A replay skips partitions with
    its label, so every row is counted exactly once even if a failed write updated only some of them.
    """
    partials_df = materialize(partials_df)
    table.create(combine(partials_df).withColumn("last_batch", lit(batch_label)).schema)
    affected_days = collect_distinct_days(partials_df, table.day)
    committed_days = collect_distinct_days(
        table.read_days(affected_days).filter(col("last_batch") == batch_label),
        table.day,
    )
    if pending_days := affected_days - committed_days:
        union_df = (
            table.read_days(pending_days)
            .select(*partials_df.columns)
            .union(partials_df.filter(date_in_days(table.day, pending_days)))
        )
        table.overwrite_totals(
            combine(union_df).withColumn("last_batch", lit(batch_label))
        )
