"""Batch and streaming readers that load files from a landing directory for the feed and shard jobs."""

from collections.abc import Collection
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    regexp_extract,
    replace,
    split,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from daymill.functions.days import day_key, day_stamp, parse_day_key
from daymill.functions.literals import create_literal_df
from daymill.operators.partitioning import (
    coalesce_small_files,
    estimate_small_file_tasks,
)
from daymill.sources.csv_records import without_return
from daymill.sources.folders import create_dir, list_dir, qualified_uri
from daymill.sources.text_files import number_lines, split_lines, write_files

_EXPORT_PATH_PATTERN = r"/([0-9]{8})/export-([0-9]{1,18})/[^/]+\z"
_SHARD_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": True,
}
_SHARD_LINES_SCHEMA = "file_path string, line_no long, folder_day date, export_no long, landed_at timestamp, line string"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "100000d")


def read_landed_files(
    spark: SparkSession, landing_dir: str, pattern: str = "*", stream: bool = False
) -> DataFrame:
    """Recursively read one row per non-empty file: ``file_id``, ``file_path``, ``landed_at`` and ``body``.

    The id is a hash of the path. Each file must fit in a single row; use ``read_csv`` for larger CSV files.
    """
    reader = create_file_stream_reader(spark) if stream else spark.read
    files_df = reader.text(
        landing_dir, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("body"),
        col("_metadata.file_size").alias("file_size"),
    )
    return (files_df if stream else coalesce_small_files(files_df, "file_size")).drop(
        "file_size"
    )


def read_all_landed_files(
    spark: SparkSession, landing_dir: str, pattern: str = "*"
) -> DataFrame:
    """Like ``read_landed_files``, but include empty files, which Spark lists but never scans."""
    files_df = spark.read.format("binaryFile").load(
        landing_dir, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    listed_paths = pa.array(
        [path.replace(":///", ":/", 1) for path in files_df.inputFiles()], pa.string()
    )
    scanned_paths_df = files_df.select("_metadata.file_path").coalesce(
        estimate_small_file_tasks(files_df)
    )
    unscanned_paths_df = spark.createDataFrame(
        pa.table({"file_path": listed_paths})
    ).subtract(scanned_paths_df)
    empty_files_df = unscanned_paths_df.select(
        xxhash64("file_path").alias("file_id"), "file_path", lit("").alias("body")
    )
    return read_landed_files(spark, landing_dir, pattern).unionByName(
        empty_files_df, allowMissingColumns=True
    )


def relative_file_path(spark: SparkSession, base_dir: str) -> Column:
    """Return ``file_path`` relative to ``base_dir``, URL-decoded to match the name on the file system."""
    depth = (
        qualified_uri(spark, base_dir).replace(":///", ":/", 1).rstrip("/").count("/")
        + 1
    )
    relative_path = get(split("file_path", "/", depth + 1), depth)
    return url_decode(
        replace(
            coalesce(relative_path, substring_index("file_path", "/", -1)),
            lit("+"),
            lit("%2B"),
        )
    )


def read_shard_lines(
    spark: SparkSession, root: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read the shards ``root/YYYYMMDD/export-N/*.csv`` as numbered lines with their date and export number.

    If ``days`` is given, other days' directories are not listed. Large shards are split across tasks.
    """
    day_dirs = (
        [""]
        if days is None
        else sorted(set(map(day_stamp, days)).intersection(list_dir(spark, root)))
    )
    empty_df = create_literal_df(spark, [], _SHARD_LINES_SCHEMA)
    if not day_dirs:
        return empty_df
    text_df = spark.read.options(**_SHARD_OPTIONS).text(
        [f"{root}/{day_dir}" for day_dir in day_dirs]
    )
    return number_lines(_with_export_metadata(split_lines(text_df))).select(
        empty_df.columns
    )


def stream_shard_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream shard lines. Instead of ``line_no``, rows have the ``split_start`` that ``number_lines`` expects."""
    return _with_export_metadata(
        split_lines(
            create_file_stream_reader(spark).options(**_SHARD_OPTIONS).text(root)
        )
    )


def write_shard_lines(lines_df: DataFrame, root: str) -> None:
    """Write numbered lines, unchanged, to shard files by date and export. The inverse of ``read_shard_lines``."""
    file_name = substring_index("file_path", "/", -1)
    path = format_string(
        "%s/export-%d/%s", day_key(col("folder_day")), "export_no", file_name
    )
    content_df = lines_df.select(
        path.alias("path"), "line_no", concat("line", lit("\n")).alias("content")
    )
    create_dir(lines_df.sparkSession, root)
    write_files(
        content_df.repartition("path").sortWithinPartitions("path", "line_no"), root
    )


def _with_export_metadata(lines_df: DataFrame) -> DataFrame:
    derived_columns = {
        "folder_day": parse_day_key(
            regexp_extract("file_path", _EXPORT_PATH_PATTERN, 1)
        ),
        "export_no": regexp_extract("file_path", _EXPORT_PATH_PATTERN, 2).try_cast(
            "long"
        ),
        "line": without_return(col("line")),
    }
    return lines_df.withColumns(derived_columns).dropna(subset="folder_day")
