"""Tests for the WARC reader and writer. All archives, including the corrupt ones, are synthetic."""

import gzip
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, length
from pyspark.sql.datasource import EqualTo, In, IsNotNull, Not, StringStartsWith

from daymill.llm import duckdb_sql, queries
from daymill.llm.inputs import CORPUS_SCHEMAS
from daymill.llm.warc.pages import archive_pages, list_archived_pages
from daymill.llm.warc.records import (
    CorruptArchiveError,
    encode_record,
    encode_gzip_member,
)
from daymill.llm.warc.source import (
    HTTP_RESPONSE_CONTENT_TYPE,
    WarcReader,
    read_warc,
    write_warc,
)
from tests.compare import assert_matches_sql
from tests.helpers import (
    to_multiset,
    inject_failure,
    fail_first_attempts,
    physical_plan,
)
from tests.llm.by_hand import prose

LONG_BODY = prose("page", 5000).encode()
CHUNKED_BODY = b"2\r\ngo\r\n2\r\nne\r\n0\r\n\r\n"


def record(
    record_type: str,
    uri: str | None,
    block: bytes,
    content_type: str = HTTP_RESPONSE_CONTENT_TYPE,
) -> bytes:
    return encode_record(
        [
            ("warc-type", record_type),
            ("WARC-Target-URI", uri),
            ("Content-Type", content_type),
        ],
        block,
    )


IGNORED_RECORDS = [
    record("warcinfo", None, b"software: none\r\n", "application/warc-fields"),
    record(
        "request",
        "http://a.example/",
        b"GET / HTTP/1.1\r\n\r\n",
        "application/http; msgtype=request",
    ),
    record(
        "response",
        "http://a.example/",
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + LONG_BODY,
    ),
    record(
        "response",
        "http://b.example/",
        b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\n\r\n" + CHUNKED_BODY,
    ),
]


def scan_warc(path, *filters, **options) -> list[dict]:
    reader = WarcReader({"path": str(path), **options})
    assert not list(reader.pushFilters(list(filters)))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"".join(IGNORED_RECORDS),
        gzip.compress(b"".join(IGNORED_RECORDS)),
        b"".join(map(gzip.compress, IGNORED_RECORDS)),
        b"".join(encode_gzip_member(raw_record, 6) for raw_record in IGNORED_RECORDS),
    ],
    ids=["plain", "one member", "members", "members with sizes"],
)
def test_reads_same_records_for_all_compression_layouts(tmp_path, content):
    path = tmp_path / "crawl.WARC"
    path.write_bytes(content)
    assert [row["payload"] for row in scan_warc(tmp_path)] == [
        b"software: none\r\n",
        b"",
        LONG_BODY,
        b"gone",
    ]
    assert [
        row["payload"] for row in scan_warc(path, EqualTo(("http_status",), 404))
    ] == [b"gone"]
    assert len(scan_warc(path, Not(StringStartsWith(("target_uri",), "http://a")))) == 1
    assert not scan_warc(path, Not(In(("record_type",), ("request", None))))
    assert [
        (row["http_status"], row["payload"])
        for row in scan_warc(path, payloads="false")
    ][2] == (200, None)

    path.write_bytes(content[: len(content) // 2])
    for payloads in ("true", "false"):
        with pytest.raises(CorruptArchiveError, match="crawl.WARC"):
            scan_warc(path, payloads=payloads)


def test_filtered_out_payloads_are_not_decompressed(tmp_path):
    members = [
        bytearray(encode_gzip_member(raw_record, 6)) for raw_record in IGNORED_RECORDS
    ]
    members[2][-2000:] = bytes(2000)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    assert [
        row["payload"]
        for row in scan_warc(tmp_path, EqualTo(("target_uri",), "http://b.example/"))
    ] == [b"gone"]
    with pytest.raises(CorruptArchiveError):
        scan_warc(tmp_path)


def test_files_are_grouped_into_partitions_and_pruned_by_filters(tmp_path):
    for name in (*"abcdefgh", "_unfinished"):
        (tmp_path / f"{name}.warc").write_bytes(IGNORED_RECORDS[0])
    reader = WarcReader({"path": str(tmp_path), "minPartitions": "4"})
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 2, 2]
    payload_filter = IsNotNull(("payload",))
    assert list(
        reader.pushFilters(
            [EqualTo(("file",), str(tmp_path / "c.warc")), payload_filter]
        )
    ) == [payload_filter]
    assert [partition.value for partition in reader.partitions()] == [
        [str(tmp_path / "c.warc")]
    ]


def test_filters_are_pushed_down_without_leaking_between_branches(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(IGNORED_RECORDS))
    responses = read_warc(
        spark,
        tmp_path.as_uri(),
        (col("record_type") == "response") & (length("payload") > 0),
    )
    (post_scan_filter,) = (
        node for node in physical_plan(responses).splitlines() if " Filter " in node
    )
    assert "payload" in post_scan_filter and "record_type" not in post_scan_filter
    union_df = responses.filter("http_status = 200").union(
        responses.filter("http_status = 404")
    )
    assert (
        to_multiset(union_df, "http_status")
        == to_multiset(responses, "http_status")
        == to_multiset([(200,), (404,)])
    )


def test_edge_case_pages_round_trip_with_task_retries(spark, tmp_path, at_either_scale):
    nested_warc = IGNORED_RECORDS[2].decode()
    small_body = "s" * 99
    large_body = "é" * 50
    pages = [
        (1, None, None, None),
        (2, "http://a.example/\r\nWARC-Type: revisit", "", None),
        (3, "u", small_body, None),
        (4, "u", small_body, None),
        (6, "u", large_body, 5),
        (5, "u", large_body, None),
        (5, "u", large_body, None),
        (None, "u", large_body, 5),
        *(
            (page_id, "u", nested_warc, 7 if page_id > 7 else None)
            for page_id in range(7, 15)
        ),
    ]
    pages_df = spark.createDataFrame(pages, CORPUS_SCHEMAS["pages"] + ", digest long")
    archive_pages(fail_first_attempts(pages_df), str(tmp_path))
    expected = [
        (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in pages
        for payload in [(html or "").encode()]
    ]
    assert to_multiset(
        list_archived_pages(spark, str(tmp_path)).drop("url")
    ) == to_multiset(expected)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("part-*")
    )


def test_files_roll_over_and_failed_job_commits_nothing(spark, tmp_path):
    records = spark.range(0, 6, 1, 2).select(
        col("id").cast("string").alias("target_uri")
    )
    with pytest.raises(Exception, match="breakdown"):
        write_warc(inject_failure(records, "target_uri", "5"), str(tmp_path))
    assert not scan_warc(tmp_path)
    write_warc(records, str(tmp_path), max_file_bytes=1)
    assert len(list(tmp_path.glob("part-*"))) == len(scan_warc(tmp_path)) == 6


def test_empty_input_produces_empty_listing(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], CORPUS_SCHEMAS["pages"]), str(tmp_path / "new")
    )
    assert list_archived_pages(spark, str(tmp_path / "new")).isEmpty()


def test_archived_pages_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        queries.archived_pages(spark, small_tables),
        small_tables,
        duckdb_sql.RESPONSES_AND_REVISITS_SQL,
    )
