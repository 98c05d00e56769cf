"""A key-to-partition index that lets a small merge into a large table read only the relevant date partitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from daymill.functions.days import collect_distinct_days
from daymill.operators.joins import (
    fits_broadcast,
    build_pushdown_filter,
    broadcast_or_salted_join,
)
from daymill.session import materialize
from daymill.sources.tables import DatePartitionedTable, BaseTable

NUM_BUCKETS = 16
MAX_APPENDS = 32

_APPENDS_PROPERTY = "directory.appends"


class KeyPartitionIndex(BaseTable):
    """An index of the date partitions that may contain each key of ``table``, hash-bucketed and sorted by key.

    An entry is written before its row and may remain after the row is removed, so there are no false
    negatives. Once a table is indexed, all new rows must be registered with ``admit``.
    """

    partition_by = ("bucket",)

    def __init__(self, table: DatePartitionedTable, key: str):
        super().__init__(table.spark, f"{table.name}_key_days")
        self.table = table
        self.key = key

    def admit(self, df: DataFrame) -> set[date | None]:
        """Index rows that are about to be merged, and return the partitions that may already contain their keys."""
        self.table.create(df.schema)
        append_count = (
            int(self.properties().get(_APPENDS_PROPERTY, MAX_APPENDS))
            if self.exists()
            else MAX_APPENDS
        )
        if append_count >= MAX_APPENDS:
            # Rebuild periodically to drop stale entries and limit the number of files per bucket.
            self._write(self._entries(self.table.read()), overwrite=True)
            append_count = 0
        entries_df = materialize(self._entries(df))
        pruned_df = self.read().filter(
            build_pushdown_filter(entries_df, "bucket", self.key)
        )
        matched_df = broadcast_or_salted_join(
            pruned_df,
            entries_df.select(self.key),
            [self.key],
            "left_semi",
            fits=fits_broadcast(entries_df),
        )
        days = collect_distinct_days(matched_df, self.table.day)
        self._write(entries_df, overwrite=False)
        self.set_properties({_APPENDS_PROPERTY: append_count + 1})
        return days

    def _entries(self, df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(self.key), lit(NUM_BUCKETS)).cast("int")
        return df.select(self.key, self.table.day, bucket.alias("bucket")).distinct()

    def _write(self, entries_df: DataFrame, overwrite: bool) -> None:
        self._insert(
            entries_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", self.key
            ),
            overwrite,
        )
