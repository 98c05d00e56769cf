"""Streaming ingestion of landed shard lines, tracking the latest valid export for each day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from daymill.plans.shards import EXPORT_KEY, validate_lines, split_by_validity
from daymill.session import materialize, run_concurrently
from daymill.sources.tables import BatchTable
from daymill.sources.text_files import number_lines
from daymill.streaming.batches import StreamConfig


class ShardIngest:
    """Ingests shard lines into three tables in one namespace: typed ``trips`` by day, ``quarantine`` and ``file_counts``."""

    def __init__(self, spark: SparkSession, namespace: str, schema: StructType):
        self.schema = schema
        self.trips = BatchTable(spark, f"{namespace}.trips", day="folder_day")
        self.quarantine = BatchTable(spark, f"{namespace}.quarantine")
        self.file_counts = BatchTable(spark, f"{namespace}.file_counts")

    def start(self, lines_df: DataFrame, progress: StreamConfig) -> StreamingQuery:
        """Start ingesting a stream of numbered shard lines, or the output of ``stream_shard_lines``."""
        return progress.start(lines_df, self.ingest)

    def ingest(self, lines_df: DataFrame, batch_label: str) -> None:
        """Validate and write one batch. Counts are written last, so the status never includes unwritten lines."""
        validated_df = materialize(
            validate_lines(
                lines_df if "line_no" in lines_df.columns else number_lines(lines_df),
                self.schema,
            )
        )
        valid_df, invalid_df = split_by_validity(validated_df)
        run_concurrently(
            lines_df.sparkSession,
            lambda: self.trips.put(valid_df, batch_label),
            lambda: self.quarantine.put(invalid_df, batch_label),
        )
        counts_df = validated_df.groupBy(*EXPORT_KEY, "file_path").agg(
            count_if(col("reason").isNull()).alias("good_lines"),
            count("reason").alias("bad_lines"),
            coalesce(F.sum("record.duration_sec"), lit(0)).alias("sum_duration_sec"),
        )
        self.file_counts.put(counts_df, batch_label)

    def export_status(self) -> DataFrame:
        """Return file and line counts so far per export, flagging each day's latest export with no invalid lines."""
        sums = [
            F.sum(name).alias(name)
            for name in ("good_lines", "bad_lines", "sum_duration_sec")
        ]
        exports_df = (
            self.file_counts.read()
            .groupBy(*EXPORT_KEY)
            .agg(count_distinct("file_path").alias("files"), *sums)
        )
        current_df = (
            exports_df.filter("bad_lines = 0")
            .groupBy("folder_day")
            .agg(F.max("export_no").alias("current"))
        )
        is_current = col("export_no").eqNullSafe(col("current")).alias("is_current")
        return exports_df.join(current_df, "folder_day", "left").select(
            *exports_df.columns, is_current
        )
