"""Managed Parquet tables in the session catalog, where a failed write does not lose data.

New data is fully written before old data is removed. Plain Parquet has no transaction log, so a table
supports one writer at a time, and readers may see an intermediate state while directories are swapped.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from daymill.functions.days import date_in_days, collect_distinct_days
from daymill.functions.literals import sql_string_literal
from daymill.operators.columns import quoted
from daymill.operators.hot_keys import HotKeys
from daymill.operators.joins import (
    JoinCandidates,
    fits_broadcast,
    build_join_prefilter,
    build_pushdown_filter,
    broadcast_or_salted_join,
)
from daymill.operators.partitioning import (
    repartition_daily_aggregates,
    plan_daily_write,
)
from daymill.operators.versions import get_latest_versions, upsert_rows
from daymill.session import materialize, make_scratch_path, make_unique_name

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RETENTION_PROPERTY = "retention.microseconds"
_HORIZON_PROPERTY = "retention.horizon"


class PartitionMismatchError(ValueError):
    """Raised when rows fall outside the date partitions being written."""


def format_sql_properties(properties: Mapping[str, object]) -> str:
    """Format a mapping as a parenthesized ``OPTIONS`` or ``TBLPROPERTIES`` list."""
    return (
        "("
        + ", ".join(
            f"{sql_string_literal(key)} = {sql_string_literal(value)}"
            for key, value in properties.items()
        )
        + ")"
    )


def format_sql_columns(schema: StructType) -> str:
    """Format a schema as a parenthesized ``CREATE TABLE`` column list, with every column nullable."""
    return f"({schema.toNullable().toDDL()})"


def quote_table_name(name: str) -> str:
    """Quote each part of a qualified table name."""
    return ".".join(map(quoted, name.split(".")))


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> str:
    """Create a namespace if it does not exist, and return its name."""
    location_clause = f" LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_table_name(name)}{location_clause}"
    )
    return name


def create_scratch_namespace(spark: SparkSession, prefix: str) -> str:
    """Create a unique, empty namespace located in the shared directory, and return its name."""
    return create_namespace(
        spark, make_unique_name(prefix), make_scratch_path(spark, prefix)
    )


class BaseTable:
    """Base class providing the create, read and append operations common to all tables."""

    partition_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(
        self, schema: StructType, properties: Mapping[str, object] | None = None
    ) -> None:
        """Create the table if it does not exist."""
        if self.exists():
            return
        statement = f"CREATE TABLE IF NOT EXISTS {quote_table_name(self.name)} {format_sql_columns(schema)} USING parquet"
        if self.partition_by:
            # Must be a table option: as a writer option it is ignored, and an overwrite deletes every partition.
            statement += " OPTIONS (partitionOverwriteMode 'dynamic')"
            statement += (
                f" PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        if properties:
            statement += f" TBLPROPERTIES {format_sql_properties(properties)}"
        self.spark.sql(statement)

    def properties(self) -> dict[str, str]:
        return dict(
            self.spark.sql(
                f"SHOW TBLPROPERTIES {quote_table_name(self.name)}"
            ).collect()
        )

    def set_properties(self, properties: Mapping[str, object]) -> None:
        """Set table properties in a single statement."""
        self.spark.sql(
            f"ALTER TABLE {quote_table_name(self.name)} SET TBLPROPERTIES {format_sql_properties(properties)}"
        )

    def fitted(self, df: DataFrame) -> DataFrame:
        """Evolve the table schema to include new columns in ``df``, and return ``df`` with missing columns as nulls."""
        if not self.exists():
            return df
        table_schema = self.spark.table(self.name).schema
        if new_fields := [
            field for field in df.schema if field.name not in table_schema.names
        ]:
            self.spark.sql(
                f"ALTER TABLE {quote_table_name(self.name)} ADD COLUMNS {format_sql_columns(StructType(new_fields))}"
            )
        missing_fields = (
            field
            for field in table_schema
            if field.name not in (*df.columns, *self.partition_by)
        )
        return df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up rows written by other sessions or streams."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating. Columns are matched by name."""
        self._insert(df, overwrite=False)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        self.create(df.schema)
        self._in_table_order(df).write.insertInto(self.name, overwrite=overwrite)

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        columns = self.spark.table(self.name).columns
        if sorted(columns) != sorted(df.columns):
            raise ValueError(f"{self.name} has the columns {columns}, not {df.columns}")
        return df.select(*map(quoted, columns))

    def _partitions(self, clause: str = "") -> list[list[str | None]]:
        """List partition values using only catalog metadata."""
        partition_rows = (
            self.spark.sql(
                f"SHOW PARTITIONS {quote_table_name(self.name)} {clause}"
            ).collect()
            if self.exists()
            else []
        )
        partitions = (
            [unquote(segment.partition("=")[2]) for segment in row[0].split("/")]
            for row in partition_rows
        )
        return [
            [None if value == _NULL_PARTITION else value for value in values]
            for values in partitions
        ]

    def _drop_partitions(self, partitions: Sequence[Sequence[object]]) -> None:
        def format_partition_spec(values: Sequence[object]) -> str:
            return ", ".join(
                f"{quoted(name)} = {sql_string_literal(value)}"
                for name, value in zip(self.partition_by, values)
            )

        if partitions:
            partition_specs = ", ".join(
                f"PARTITION ({format_partition_spec(values)})" for values in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {quote_table_name(self.name)} DROP IF EXISTS {partition_specs}"
            )


class Table(BaseTable):
    """An unpartitioned table."""

    def exists(self) -> bool:
        """Return whether the table exists, restoring it from the backup left by an interrupted ``replace`` if needed."""
        if super().exists():
            return True
        if has_backup := self.spark.catalog.tableExists(self._aside):
            self._rename(self._aside, self.name)
        return has_backup

    def read(self) -> DataFrame:
        self.exists()
        return super().read()

    def replace(
        self, df: DataFrame, properties: Mapping[str, object] | None = None
    ) -> None:
        """Create or replace the table. ``df`` may read from the table itself.

        Rows are written to a staging table, and the old table is dropped only after the swap,
        so a failure at any step leaves either the old data or the new data intact.
        """
        staging_table = BaseTable(self.spark, make_unique_name(self.name))
        try:
            staging_table.create(df.schema, properties)
            staging_table.append(df)
            if table_existed := self.exists():
                self._drop(self._aside)
                self._rename(self.name, self._aside)
            self._rename(staging_table.name, self.name)
        except Exception:
            self._drop(staging_table.name)
            self.exists()
            raise
        if table_existed:
            self._drop(self._aside)

    def replace_from_query(
        self, query: str, parameters: dict | None = None, **dataframes: DataFrame
    ) -> None:
        """Create or replace the table from a SQL query, creating its namespace if needed.

        ``:name`` in the query is bound from ``parameters`` and ``{name}`` from ``dataframes``.
        """
        if namespace := self.name.rpartition(".")[0]:
            create_namespace(self.spark, namespace)
        self.replace(self.spark.sql(query, parameters, **dataframes))

    def publish_count(self, view_name: str) -> None:
        """Create or replace a view that returns the table's current row count as ``count``."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_table_name(view_name)} AS SELECT count(*) AS `count` FROM {quote_table_name(self.name)}"
        )

    @property
    def _aside(self) -> str:
        return f"{self.name}__replaced"

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {quote_table_name(old_name)} RENAME TO {quote_table_name(new_name)}"
        )

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {quote_table_name(name)}")


class NumberedBatchTable(BaseTable):
    """A table partitioned by batch number, then by ``subpartition_columns``."""

    def __init__(self, spark: SparkSession, name: str, *subpartition_columns: str):
        super().__init__(spark, name)
        self.partition_by = ("batch", *subpartition_columns)

    def read_batches(self, batch_ids: range) -> DataFrame:
        """Read the given batches. Other partitions are neither listed nor scanned."""
        return (
            self.read()
            .filter(col("batch").between(batch_ids.start, batch_ids.stop - 1))
            .drop("batch")
        )

    def put(self, df: DataFrame, batch_id: int, sort_by: str) -> None:
        """Write one batch as sorted files, replacing any output from a failed attempt at the same batch."""
        batch_df = df.withColumn("batch", lit(batch_id))
        self.create(batch_df.schema)
        self._drop_partitions(self._partitions(f"PARTITION (batch = {batch_id})"))
        sorted_df = (
            self._in_table_order(batch_df)
            .drop("batch")
            .sortWithinPartitions(*self.partition_by[1:], sort_by)
        )
        partition_spec = ", ".join(
            [f"batch = {batch_id}", *map(quoted, self.partition_by[1:])]
        )
        statement = f"INSERT INTO {quote_table_name(self.name)} PARTITION ({partition_spec}) SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, rows=sorted_df)

    def keep_only(self, batch_ids: range) -> None:
        """Drop all batches outside ``batch_ids``."""
        self._drop_partitions(
            [values for values in self._partitions() if int(values[0]) not in batch_ids]
        )


class BatchTable(BaseTable):
    """A table partitioned by a string batch ID. Writing the same batch again is idempotent.

    If ``day`` is given, the table is partitioned by that column first and then by batch.
    """

    def __init__(self, spark: SparkSession, name: str, day: str | None = None):
        super().__init__(spark, name)
        self.day = day
        self.partition_by = (day, "batch") if day else ("batch",)

    def put(self, df: DataFrame, batch_id: str) -> None:
        """Write one batch. Without a date column, row order is preserved within each task."""
        batch_df = df.withColumn("batch", lit(batch_id))
        if self.day:
            self._insert(plan_daily_write(batch_df, self.day).rows, overwrite=True)
            return
        self.create(batch_df.schema)
        df.sparkSession.sql(
            f"INSERT OVERWRITE {quote_table_name(self.name)} PARTITION (batch = {{batch}}) SELECT * FROM {{rows}}",
            batch=batch_id,
            rows=self._in_table_order(batch_df).drop("batch"),
        )


class DatePartitionedTable(BaseTable):
    """A table partitioned by a date column. Rows with a null date go to the ``None`` partition."""

    def __init__(self, spark: SparkSession, name: str, day: str):
        super().__init__(spark, name)
        self.day = day
        self.partition_by = (day,)

    def days(self) -> set[date | None]:
        """Return the dates of the existing partitions."""
        return {value and date.fromisoformat(value) for (value,) in self._partitions()}

    def read_days(self, days: Collection[date | None]) -> DataFrame:
        """Read the partitions for ``days``. Other partitions' files are neither listed nor scanned."""
        return self.read().filter(date_in_days(self.day, days))

    def overwrite(self, df: DataFrame, laid_out: bool = False) -> None:
        """Overwrite only the partitions present in ``df``. A failed write leaves the table unchanged.

        Pass ``laid_out`` to skip repartitioning when each task already holds only a few dates.
        """
        self._insert(
            df if laid_out else plan_daily_write(df, self.day).rows, overwrite=True
        )

    def overwrite_totals(self, aggregates_df: DataFrame) -> None:
        """Like ``overwrite``, but for an aggregation result, which is computed only once."""
        self.overwrite(
            repartition_daily_aggregates(aggregates_df, self.day), laid_out=True
        )

    def clear(self, days: Collection[date | None]) -> None:
        """Drop the partitions for ``days`` without reading or writing any others."""
        if days:
            self._drop_partitions([[day] for day in self.days().intersection(days)])

    def replace_days(self, df: DataFrame, days: Collection[date | None]) -> None:
        """Replace the partitions for ``days`` with ``df``, dropping any that receive no rows.

        Raises ``PartitionMismatchError`` before writing anything if a row has a date outside ``days``.
        """
        df, populated_days = plan_daily_write(df, self.day)
        if unexpected_days := populated_days.keys() - set(days):
            raise PartitionMismatchError(
                f"{self.name}: rows of {', '.join(sorted(map(str, unexpected_days)))} were not asked for"
            )
        self.overwrite(df, laid_out=True)
        self.clear(set(days) - populated_days.keys())

    def replace_labelled(self, df: DataFrame, day: date) -> None:
        """Replace the partition for ``day`` with rows that have no date column."""
        days_to_drop = [day] if df.isEmpty() else []
        self.overwrite(df.withColumn(self.day, lit(day)), laid_out=True)
        self.clear(days_to_drop)

    def set_retention(self, retention: timedelta) -> None:
        """Store the retention period for ``apply_retention``, measured from each day's end, as a table property."""
        self.set_properties({_RETENTION_PROPERTY: retention // timedelta.resolution})

    def apply_retention(self, as_of: datetime) -> list[date]:
        """Run ``expire`` with the table's retention period, if one is set."""
        microseconds = self.exists() and self.properties().get(_RETENTION_PROPERTY)
        return (
            self.expire(timedelta(microseconds=int(microseconds)), as_of)
            if microseconds
            else []
        )

    def expire(self, retention: timedelta, as_of: datetime) -> list[date]:
        """Drop partitions whose day ended at least ``retention`` before ``as_of``, and return their dates.

        ``as_of`` must be timezone-aware. The new ``horizon`` is recorded first and never moves backward.
        """
        if not self.exists():
            return []
        min_timestamp = datetime.min.replace(tzinfo=UTC)
        horizon = max(
            self.horizon(),
            (as_of.astimezone(UTC) - min(retention, as_of - min_timestamp)).date(),
        )
        self.set_properties({_HORIZON_PROPERTY: horizon})
        expired_days = sorted(day for day in self.days() if day and day < horizon)
        self.clear(expired_days)
        return expired_days

    def horizon(self) -> date:
        """Return the earliest unexpired date. Missing partitions before it should be treated as expired, not empty."""
        stored_horizon = self.exists() and self.properties().get(_HORIZON_PROPERTY)
        return date.fromisoformat(stored_horizon) if stored_horizon else date.min

    def merge(
        self,
        updates_df: DataFrame,
        key: str,
        version_columns: Sequence[str],
        within: Collection[date | None] | None = None,
    ) -> set[date | None]:
        """Upsert ``updates_df``, keeping only the latest row, existing or incoming, for each of its keys.

        Existing keys are found in one scan of the key, version and date columns. Pass ``within`` to limit
        the scan to the partitions known to contain them. Only partitions that gain or lose a row are
        rewritten, and their dates are returned. Merging the same rows again rewrites nothing.
        """
        self.create(updates_df.schema)
        source_df = materialize(get_latest_versions(updates_df, key, version_columns))
        pushdown_filter = col(key).isNotNull() & build_pushdown_filter(source_df, key)
        target_df = (self.read() if within is None else self.read_days(within)).filter(
            pushdown_filter
        )
        target_versions_df = target_df.select(
            key,
            struct(*version_columns).alias("_stored"),
            col(self.day).alias("_stored_day"),
        )
        source_versions_df = source_df.select(
            key, struct(*version_columns).alias("_offered")
        )
        if can_broadcast := fits_broadcast(source_versions_df):
            target_versions_df = target_versions_df.withColumn("_copies", lit(1))
            hot_keys = None
            candidates = None
        else:
            # Both joins below shuffle, so they need the hot keys. Detect them from the small prefiltered set.
            join_prefilter = build_join_prefilter(
                target_versions_df, source_versions_df, [key]
            )
            target_versions_df = materialize(
                target_versions_df.filter(join_prefilter)
                .groupBy(*target_versions_df.columns)
                .agg(count("*").alias("_copies"))
            )
            hot_keys = HotKeys(target_versions_df, [key], counted_in="_copies")
            candidates = JoinCandidates(pushdown_filter & join_prefilter, hot_keys)
        key_status_df = (
            broadcast_or_salted_join(
                target_versions_df,
                source_versions_df,
                [key],
                fits=can_broadcast,
                hot_keys=hot_keys,
            )
            .groupBy(key)
            .agg(
                bool_or(col("_stored") > col("_offered")).alias("_outdated"),
                (
                    bool_and(col("_stored") == col("_offered"))
                    & (F.sum("_copies") == 1)
                ).alias("_in_place"),
                collect_set(struct("_stored_day")).alias("_places"),
            )
        )
        is_noop = coalesce(col("_outdated") | col("_in_place"), lit(False))
        upserts_df = materialize(
            source_df.join(key_status_df, key, "left").filter(~is_noop)
        )
        existing_days = coalesce(col("_places._stored_day"), array())
        affected_days = collect_distinct_days(
            upserts_df, explode(array_append(existing_days, col(self.day)))
        )
        if affected_days:
            merged_df = upsert_rows(
                self.read_days(affected_days),
                upserts_df,
                key,
                regroup_by=self.day,
                candidates=candidates,
            )
            self.replace_days(merged_df, affected_days)
        return affected_days
