"""Helpers for building small test inputs and inspecting results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from daymill.session import make_unique_name
from daymill.sources.inputs import INPUT_SCHEMAS
from daymill.sources.tables import BaseTable

INJECTED_FAILURE_MESSAGE = "breakdown made up for the test"


def march(day: int) -> date:
    return date(2018, 3, day)


def utc(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text).replace(tzinfo=UTC) if text else None


def make_trip(
    trip_id: str,
    start: str | None,
    station_id: str | None = "1",
    seconds: int | None = 60,
    **extra_fields
) -> dict:
    return dict(
        trip_id=trip_id,
        start_date=utc(start),
        start_station_id=station_id,
        duration_sec=seconds,
        **extra_fields
    )


def delivery(arrival_id: int, received_at: str, row: dict) -> dict:
    return dict(arrival_id=arrival_id, received_at=utc(received_at), **row)


def make_input_df(spark: SparkSession, table: str, rows: list) -> DataFrame:
    """Create a DataFrame with an input table's schema. Fields missing from a dict are null."""
    schema = INPUT_SCHEMAS[table]
    return spark.createDataFrame(
        rows, schema if isinstance(schema, str) else schema.toNullable()
    )


def to_multiset(rows: DataFrame | list, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def inject_failure(df: DataFrame, column: str, value: object) -> DataFrame:
    """Wrap ``df`` so that a task fails when ``column`` evaluates to ``value``."""
    return df.withColumn(
        column,
        when(col(column) == value, raise_error(INJECTED_FAILURE_MESSAGE)).otherwise(
            col(column)
        ),
    )


def list_table_files(table: BaseTable, containing: object = "") -> set[str]:
    return {path for path in table.read().inputFiles() if str(containing) in path}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metric(df: DataFrame, metric_name: str) -> list[int]:
    """Execute ``df`` and return the metric's value from every physical plan node that reports it."""

    def iter_metric_values(node) -> Iterator[int]:
        if node.metrics().contains(metric_name):
            yield node.metrics().apply(metric_name).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_metric_values(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_metric_values(node.plan())
        for i in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(i))

    df.collect()
    return list(iter_metric_values(df._jdf.queryExecution().executedPlan()))


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield I/O metrics for the block's jobs, populated on exit: rows ``read`` and ``shuffled``, and ``shuffled_bytes``."""
    context = spark.sparkContext._jsc.sc()
    tag = make_unique_name("counted")
    metrics = Counter()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first, and those have no I/O to count.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
            )


def fail_first_attempts(df: DataFrame) -> DataFrame:
    """Simulate executor loss by failing each task's first attempt after it emits its last row."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("loss made up for the test")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return list(
        Counter(row[0] for row in df.select(spark_partition_id()).collect()).values()
    )


def read_lines(folder: Path, pattern: str) -> list[str]:
    """Read the non-empty lines of all files under ``folder`` that match the glob ``pattern``."""
    return [
        line
        for path in sorted(folder.rglob(pattern))
        for line in path.read_text("utf-8").split("\n")
        if line
    ]
