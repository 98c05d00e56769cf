"""Validate landed CSV shards line by line against a schema, then load, reject or quarantine them."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from daymill.functions.csv_text import is_well_quoted, parse_field, split_fields
from daymill.functions.days import utc_day
from daymill.functions.literals import create_literal_df
from daymill.operators.columns import compute_once
from daymill.operators.partitioning import repartition_by_day
from daymill.session import materialize, run_concurrently
from daymill.sources.tables import DatePartitionedTable, Table

log = logging.getLogger(__name__)

EXPORT_KEY = ["folder_day", "export_no"]


class ValidationResult(NamedTuple):
    """Valid lines as typed rows, and invalid lines with their raw text and rejection reason."""

    good: DataFrame
    bad: DataFrame


def validate_lines(
    lines: DataFrame, schema: StructType, timestamp_col: str = "start_date"
) -> DataFrame:
    """Validate lines from ``.csv`` files, adding ``reason``, ``bad_column`` and, if valid, the typed ``record``.

    ``reason`` is null for a valid line. Otherwise it is the first failed check: ``bad_shape`` (an
    unclosed quote or wrong field count), ``missing_id`` (a required field is empty), ``bad_value``
    (``bad_column`` cannot be parsed as its type) or ``wrong_day`` (the UTC date of ``timestamp_col``
    does not match ``folder_day``). The raw text is retained only for invalid lines.
    """
    line = col("line")
    fields = col("fields")
    record = col("record")
    shard_lines = lines.filter(col("file_path").endswith(".csv"))
    tokenized = compute_once(
        shard_lines, fields=when(is_well_quoted(line), split_fields(line))
    )
    typed_cols = [
        parse_field(get(fields, i), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    parsed = compute_once(tokenized, record=struct(*typed_cols))

    null_string = lit(None).cast("string")
    invalid_fields = [
        when((get(fields, i) != "") & record[field.name].isNull(), field.name)
        for i, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    missing_fields = [
        when(get(fields, i) == "", field.name)
        for i, field in enumerate(schema)
        if not field.nullable
    ]
    reason = (
        when(fields.isNull() | (size(fields) != len(schema)), "bad_shape")
        .when(coalesce(*missing_fields, null_string).isNotNull(), "missing_id")
        .when(coalesce(*invalid_fields, null_string).isNotNull(), "bad_value")
        .when(
            ~utc_day(record[timestamp_col]).eqNullSafe(col("folder_day")), "wrong_day"
        )
    )
    return parsed.withColumn("reason", reason).select(
        "file_path",
        "line_no",
        *EXPORT_KEY,
        when(col("reason").isNotNull(), line).alias("line"),
        "reason",
        when(
            col("reason") == "bad_value", coalesce(*invalid_fields, null_string)
        ).alias("bad_column"),
        when(col("reason").isNull(), record).alias("record"),
    )


def split_by_validity(validated: DataFrame) -> ValidationResult:
    """Split validated lines into typed rows and rows to quarantine. Each line appears in exactly one output."""
    valid_rows = validated.filter(col("reason").isNull()).select(
        "file_path", "line_no", *EXPORT_KEY, "record.*"
    )
    return ValidationResult(
        valid_rows, validated.filter(col("reason").isNotNull()).drop("record")
    )


def quarantine_lines(
    lines: DataFrame, schema: StructType, valid_table: Table, quarantine_table: Table
) -> None:
    """Load valid lines as typed rows and quarantine invalid lines, without rejecting whole files."""
    valid_rows, invalid_rows = split_by_validity(
        materialize(validate_lines(lines, schema))
    )
    run_concurrently(
        lines.sparkSession,
        lambda: valid_table.replace(valid_rows),
        lambda: quarantine_table.replace(invalid_rows),
    )


def load_exports(
    lines: DataFrame, schema: StructType, raw_table: DatePartitionedTable
) -> DataFrame:
    """Overwrite each day's partition with its highest-numbered export that has no invalid lines.

    A partition is unchanged if there is no such export or it already holds a newer one. Returns the
    rejected exports, each with its invalid line count and first error.
    """
    is_invalid = col("reason").isNotNull()
    first_error = F.min(
        when(is_invalid, struct("file_path", "line_no", "reason", "bad_column"))
    )
    validated = materialize(validate_lines(lines, schema).drop("line"))
    export_stats = materialize(
        validated.groupBy(*EXPORT_KEY).agg(
            count("*").alias("lines"),
            count_if(is_invalid).alias("bad_lines"),
            first_error.alias("first_fault"),
        )
    )
    selected_exports = _select_exports_to_load(export_stats, raw_table)
    selected_exports_df = create_literal_df(
        lines.sparkSession,
        selected_exports,
        "folder_day date, export_no long, lines long",
    )
    # Safe to broadcast: one row per day, regardless of the number of lines.
    accepted = validated.join(broadcast(selected_exports_df), EXPORT_KEY, "left_semi")
    rows = raw_table.fitted(
        accepted.select(col("folder_day").alias(raw_table.day), "export_no", "record.*")
    )
    raw_table.overwrite(
        repartition_by_day(
            rows,
            raw_table.day,
            {export.folder_day: export.lines for export in selected_exports},
        ),
        laid_out=True,
    )

    rejected = export_stats.filter("bad_lines > 0").select(
        *EXPORT_KEY, "bad_lines", "first_fault.*"
    )
    if rejected_count := rejected.count():
        log.warning("%d exports were refused for %s", rejected_count, raw_table.name)
    return rejected


def _select_exports_to_load(
    export_stats: DataFrame, raw_table: DatePartitionedTable
) -> list[Row]:
    """Return ``folder_day``, ``export_no`` and ``lines`` for each day's latest valid export.

    Exports older than the one already loaded are skipped. There is at most one row per day, so the
    result is safe to collect to the driver.
    """
    latest_exports = (
        export_stats.filter("bad_lines = 0")
        .groupBy("folder_day")
        .agg(
            F.max("export_no").alias("export_no"),
            max_by("lines", "export_no").alias("lines"),
        )
        .collect()
    )
    if not raw_table.exists() or "export_no" not in raw_table.read().columns:
        return latest_exports
    existing = raw_table.read_days([export.folder_day for export in latest_exports])
    loaded_export_by_day = dict(
        existing.groupBy(raw_table.day).agg(F.max("export_no")).dropna().collect()
    )
    return [
        export
        for export in latest_exports
        if export.export_no
        >= loaded_export_by_day.get(export.folder_day, export.export_no)
    ]
