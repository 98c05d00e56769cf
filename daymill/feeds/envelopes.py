"""Landed JSON envelopes ``{"records": [...]}``, given as rows of ``file_id`` and ``body``.

A file is usable if it is one valid JSON object whose ``records`` is an array of objects.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StructType

from daymill.feeds.documents import parse_bodies
from daymill.functions.json_values import (
    is_object_array,
    parse_object_array,
    cast_members,
)
from daymill.operators.columns import compute_once

log = logging.getLogger(__name__)

PERSON_SCHEMA = (
    StructType()
    .add("name", "string")
    .add("age", "long")
    .add("street", "string")
    .add("city", "string")
    .add("state", "string")
    .add("zip", "string")
    .add("lng", "double")
    .add("lat", "double")
)


class LoadedEnvelopes(NamedTuple):
    """The loaded records and the files that failed validation."""

    records: DataFrame
    unusable: DataFrame


def parse_envelopes(files_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Parse each file's ``records`` and extract ``keys`` into ``members``, or set ``fault`` if it is invalid."""
    raw_records = col("document.records")
    parsed_df = compute_once(
        parse_bodies(files_df, ["records"]),
        members=parse_object_array(raw_records, keys),
    )
    rejection_reason = when(col("document").isNull(), "bad_json").when(
        ~is_object_array(col("members")), "no_records"
    )
    return compute_once(parsed_df, fault=rejection_reason).select(
        "file_id",
        "fault",
        when(col("fault").isNull(), col("members")).alias("members"),
        when(col("fault").isNull(), raw_records.cast("array<variant>")).alias(
            "records"
        ),
    )


def report_invalid_files(parsed_df: DataFrame) -> DataFrame:
    """Log the number of invalid files and return their ``file_id`` and ``fault``."""
    invalid_df = parsed_df.filter("fault IS NOT NULL").select("file_id", "fault")
    if invalid_count := invalid_df.count():
        log.warning("%d envelopes are unusable and give no records", invalid_count)
    return invalid_df


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed envelopes into rows of ``file_id``, 1-based ``record_no`` and VARIANT ``record``."""
    records_df = parsed_df.select(
        "file_id", posexplode("records").alias("index", "record")
    )
    return records_df.select(
        "file_id", (col("index") + 1).cast("long").alias("record_no"), "record"
    )


def get_first_records(
    files_df: DataFrame, schema: StructType = PERSON_SCHEMA
) -> DataFrame:
    """Return each file's record count (null for invalid files) and the fields of its first record."""
    first_records_df = compute_once(
        parse_envelopes(files_df, schema.names), first=get("members", 0)
    )
    record_count = array_size("members").cast("long").alias("record_count")
    return first_records_df.select(
        "file_id", record_count, *cast_members(col("first"), schema)
    )


def load_envelopes(
    files_df: DataFrame, target: str, schema: StructType = PERSON_SCHEMA
) -> LoadedEnvelopes:
    """Flatten envelopes into a new Parquet directory ``target``, with one row per record and one per invalid file.

    Each body is parsed once, without a shuffle. Missing fields and type mismatches become null.
    Returns the loaded records and the invalid files with their ``fault``.
    """
    exploded_df = parse_envelopes(files_df, schema.names).select(
        "file_id", "fault", posexplode_outer("members").alias("index", "record")
    )
    flattened_df = exploded_df.filter("index IS NOT NULL OR fault IS NOT NULL").select(
        "file_id",
        (col("index") + 1).cast("long").alias("record_no"),
        *cast_members(col("record"), schema),
        "fault",
    )
    flattened_df.write.parquet(target)
    loaded_df = files_df.sparkSession.read.schema(flattened_df.schema).parquet(target)
    return LoadedEnvelopes(
        loaded_df.filter("fault IS NULL").drop("fault"), report_invalid_files(loaded_df)
    )
