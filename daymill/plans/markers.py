"""Completion markers that signal to downstream jobs that a day's data is ready."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, max_by, regexp_extract
from pyspark.sql.types import StructType

from daymill.functions.days import create_days_df, collect_distinct_days, parse_day_key
from daymill.sources.tables import Table

WAREHOUSE_JOB = "daily_warehouse"
MART_JOB = "daily_mart"


class MarkerLog:
    """An append-only log of completion markers that can also be read as a stream.

    A day is ready if its latest entry has ``ready`` set to true. Entries with ``ready`` set to false
    are only written to revoke an earlier marker.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.table = Table(spark, table)
        self.table.create(
            StructType.fromDDL(
                "job string, day date, ready boolean, run int, created_at timestamp"
            )
        )

    def announce(
        self, job: str, days: Collection[date], run: int | None = None
    ) -> None:
        """Mark ``days`` as completed by ``job``. Republishing a marker triggers a downstream rebuild."""
        self._log(job, days, True, run)

    def withdraw(self, job: str, days: Collection[date]) -> None:
        """Revoke the markers for any of ``days`` that are currently ready."""
        if days:
            self._log(job, self.ready_days(job) & set(days), False, None)

    def entries(self, job: str) -> DataFrame:
        """Return all log entries for ``job``."""
        return self.table.read().filter(col("job") == job)

    def follow(self, job: str) -> DataFrame:
        """Return the log entries for ``job`` as a streaming DataFrame."""
        return self.table.spark.readStream.table(self.table.name).filter(
            col("job") == job
        )

    def ready_days(self, job: str) -> set[date]:
        """Return the days that ``job`` has marked ready and not since revoked."""
        latest = (
            self.entries(job)
            .groupBy("day")
            .agg(max_by("ready", "created_at").alias("ready"))
        )
        return collect_distinct_days(latest.filter("ready"), "day")

    def _log(
        self, job: str, days: Collection[date], ready: bool, run: int | None
    ) -> None:
        if days:
            marker_cols = {
                "job": lit(job),
                "ready": lit(ready),
                "run": lit(run).cast("int"),
                "created_at": current_timestamp(),
            }
            self.table.append(
                create_days_df(self.table.spark, days, "day").withColumns(marker_cols)
            )


def parse_marker_notifications(
    notifications: DataFrame, job: str = WAREHOUSE_JOB
) -> DataFrame:
    """Extract ``(day, created_at)`` from object-store notifications for the completion markers of ``job``.

    Paths must match ``signal/staging/JOB/YYYYMMDD/_SUCCESS`` exactly and contain a valid date.
    """
    day_key = regexp_extract(
        "object_path", rf"\Asignal/staging/{re.escape(job)}/([0-9]{{8}})/_SUCCESS\z", 1
    )
    return notifications.select(
        parse_day_key(day_key).alias("day"), "created_at"
    ).filter(col("day").isNotNull())
