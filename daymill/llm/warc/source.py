"""The ``warc`` data source. Accepts local paths and URIs for any filesystem that pyarrow supports."""

import io
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema

from daymill.llm.warc.predicates import Predicate, filter_to_predicate
from daymill.llm.warc.records import (
    RecordBlock,
    CorruptArchiveError,
    encode_record,
    encode_gzip_member,
    parse_header_fields,
    scan_records,
    decode_chunked_body,
)

# Header fields exposed as top-level columns. All others go in the ``headers`` map.
FIELD_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(FIELD_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "http_content_type": pa.string(),
        "payload": pa.binary(),
    }
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_MAX_FILE_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
# Estimated file open cost and per-record header overhead in bytes, used to size partitions and batches.
_OPEN_BYTES, _HEADER_BYTES = 1 << 20, 512


def read_warc(
    spark: SparkSession, path: str, where: Column | None = None, payloads: bool = True
) -> DataFrame:
    """Read an archive, or a directory of ``.warc`` and ``.warc.gz`` files, into a DataFrame with ``RECORD_SCHEMA``.

    Predicates in ``where`` on the file or a header are pushed down, so the blocks of non-matching
    records are skipped. If ``payloads`` is false, each block is skipped after its HTTP headers and
    ``payload`` is null. A directory with no archives returns no rows; a corrupt file fails the job
    with an error that includes its path.
    """
    _register_data_source(spark)
    options = {
        "payloads": str(payloads),
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    records = spark.read.format("warc").options(**options).load(path)
    # Spark caches one set of pushed filters per loaded source and would apply it to every scan of that source.
    # The generator acts as an optimization barrier that prevents later filters from being pushed down.
    return (records if where is None else records.where(where)).select(
        inline(array(struct("*")))
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    max_file_bytes: int = _MAX_FILE_BYTES,
    level: int = 3,
) -> None:
    """Append ``.warc.gz`` files to a directory, writing one gzip member per row.

    Missing ``RECORD_SCHEMA`` columns are treated as null. Rows with an ``http_status`` are written as
    HTTP responses. Files become visible only after the whole job succeeds, so task retries do not
    create duplicates.
    """
    _register_data_source(records.sparkSession)
    records.write.format("warc").options(maxFileBytes=max_file_bytes, level=level).save(
        output_dir, mode="append"
    )


class WarcSource(DataSource):
    """Spark data source for WARC archives.

    Read options: ``payloads``, ``minPartitions``, ``maxPartitionBytes``.
    Write options: ``maxFileBytes``, ``level``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives can only be appended to a folder")
        return WarcWriter(self.options)


class WarcReader(DataSourceReader):
    def __init__(
        self, options: Mapping[str, str], columns: Iterable[str] = RECORD_SCHEMA.names
    ):
        self._path = options["path"]
        self._schema = pa.schema(map(RECORD_SCHEMA.field, columns))
        self._payloads = (
            "payload" in self._schema.names
            and options.get("payloads", "true").lower() == "true"
        )
        self._min_partitions = int(options.get("minPartitions", 1))
        self._max_partition_bytes = int(
            options.get("maxPartitionBytes", _MAX_FILE_BYTES)
        )
        self._predicates: list[Predicate] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for spark_filter in filters:
            predicate = filter_to_predicate(spark_filter)
            if predicate and predicate.column not in ("headers", "payload"):
                self._predicates.append(predicate)
            else:
                yield spark_filter

    def partitions(self) -> list[InputPartition]:
        """Bin-pack whole files, largest first, into partitions sized to use all cores.

        Files are not splittable, because a payload can contain bytes that look like a record boundary.
        """
        files = [
            file
            for file in _list_archive_files(self._path)
            if self._accepts({"file": file.path})
        ]
        total_bytes = sum(file.size + _OPEN_BYTES for file in files)
        capacity = min(self._max_partition_bytes, total_bytes / self._min_partitions)
        file_groups = []
        free_bytes = 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file.size + _OPEN_BYTES > free_bytes:
                file_groups.append([])
                free_bytes = capacity
            file_groups[-1].append(file.path)
            free_bytes -= file.size + _OPEN_BYTES
        return [InputPartition(paths) for paths in file_groups or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _HEADER_BYTES + len(row["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            _resolve_filesystem(self._path)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for fields, block in scan_records(file):
                    if row := self._row(path, fields, block):
                        yield row
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error

    def _row(
        self, path: str, fields: dict[str, str], block: RecordBlock
    ) -> dict | None:
        row = {
            column: fields.pop(name.lower(), None)
            for column, name in FIELD_COLUMNS.items()
        }
        row |= {"file": path, "content_length": int(fields.pop("content-length"))}
        if not self._accepts(row):
            return None
        status, http_headers = (
            _parse_http_headers(block)
            if (row["content_type"] or "").startswith("application/http")
            else (None, {})
        )
        http_columns = {
            "http_status": status,
            "http_content_type": http_headers.get("content-type"),
        }
        if not self._accepts(http_columns):
            return None
        payload = block.read() if self._payloads else None
        if payload and http_headers.get("transfer-encoding", "").lower() == "chunked":
            payload = decode_chunked_body(payload)
        return (
            row | http_columns | {"headers": list(fields.items()), "payload": payload}
        )

    def _accepts(self, partial_row: dict) -> bool:
        return all(
            matches(partial_row[column])
            for column, matches in self._predicates
            if column in partial_row
        )


@dataclass
class WarcCommitMessage(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._max_file_bytes = int(options.get("maxFileBytes", _MAX_FILE_BYTES))
        self._level = int(options.get("level", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        chunks = (
            batch.slice(offset, 256)
            for batch in iterator
            for offset in range(0, len(batch), 256)
        )
        members = (
            encode_gzip_member(_encode_row(row), self._level)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        file_names = []
        for first_member in members:
            file_names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{output_dir}/_{file_names[-1]}", None, _BUFFER_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self._max_file_bytes:
                        break
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: filesystem.move(
                        f"{output_dir}/_{name}", f"{output_dir}/{name}"
                    ),
                    _get_written_files(messages),
                )
            )

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        for name in _get_written_files(messages):
            filesystem.delete_file(f"{output_dir}/_{name}")


def _register_data_source(spark: SparkSession) -> None:
    """Enable Python filter pushdown and register the source.

    Spark rejects a source that implements ``pushFilters`` unless pushdown is enabled at planning time.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path)
        if urlsplit(path).scheme
        else (fs.LocalFileSystem(), os.path.abspath(path))
    )


def _list_archive_files(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    all_files = (
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
    )
    visible_files = (
        file for file in all_files if not file.base_name.startswith(("_", "."))
    )
    return [
        file
        for file in visible_files
        if file.base_name.lower().endswith((".warc", ".warc.gz"))
    ]


def _parse_http_headers(block: RecordBlock) -> tuple[int | None, dict[str, str]]:
    protocol, status, *_ = *block.readline().split(), b"", b""
    is_response = (
        protocol.startswith(b"HTTP/") and status.isdigit() and len(status) == 3
    )
    return int(status) if is_response else None, parse_header_fields(
        iter(block.readline, b"")
    )


def _encode_row(row: dict) -> bytes:
    block = row.get("payload") or b""
    if row.get("http_status") is not None:
        content_type = " ".join(
            (row.get("http_content_type") or "application/octet-stream").split()
        )
        http_header = f"HTTP/1.1 {row['http_status']} \r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        block, row = http_header.encode() + block, row | {
            "content_type": HTTP_RESPONSE_CONTENT_TYPE
        }
    fields = [(name, row.get(column)) for column, name in FIELD_COLUMNS.items()]
    return encode_record([*fields, *(row.get("headers") or ())], block)


def _get_written_files(messages: list[WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]
