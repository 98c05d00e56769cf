"""Tests for CSV, JSON and text file interoperability with other tools. The malformed lines are synthetic."""

import csv
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from daymill.operators.ordering import number_rows
from daymill.session import settings
from daymill.sources import queries
from daymill.sources.json_files import (
    read_envelopes,
    read_json_documents,
    write_envelopes,
    write_json_lines,
)
from daymill.sources.landed import read_shard_lines
from daymill.sources.schema_documents import parse_schema, load_schema
from daymill.sources.text_dump import write_dump
from tests.helpers import to_multiset, march, partition_sizes
from tests.odd_tables import CONTACTS

SCHEMA_DOCUMENT = [
    {"name": "id", "type": "STRING", "mode": "REQUIRED"},
    {"name": "seconds", "type": "integer"},
]


def test_inline_and_stored_schema_documents_parse_identically(spark, tmp_path):
    (tmp_path / "schema.json").write_text(json.dumps(SCHEMA_DOCUMENT, indent=2))
    expected = StructType().add("id", "string", nullable=False).add("seconds", "long")
    assert (
        parse_schema(SCHEMA_DOCUMENT)
        == load_schema(spark, f"{tmp_path}/schema.json")
        == expected
    )


@pytest.mark.parametrize(
    "entry", [{"type": "RECORD"}, {"type": "STRING", "mode": "REPEATED"}]
)
def test_parse_schema_rejects_fields_unsupported_by_csv(entry):
    with pytest.raises(ValueError, match="unsupported"):
        parse_schema([{"name": "odd", **entry}])


def test_exported_json_round_trips_through_python_parser(spark, odd_tables):
    rows = queries.contacts_json_export(spark, odd_tables).collect()
    assert to_multiset([row[2:] for row in rows]) == to_multiset(CONTACTS)
    for row in rows:
        assert "\n" not in row.doc and row.key_count == 5
        assert list(json.loads(row.doc).items()) == list(row.asDict().items())[2:]


@pytest.mark.parametrize("write", [write_json_lines, write_dump])
def test_export_does_not_overwrite_existing_directory(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("count", [0, 23, 901])
def test_envelopes_are_written_as_one_ordered_batch_per_file(spark, tmp_path, count):
    df = spark.createDataFrame(
        [(i * 3, None) for i in reversed(range(count))], "id long, name string"
    )
    write_envelopes(number_rows(df, ["id"]), f"{tmp_path}/out", records_per_envelope=2)
    records = [{"id": i * 3, "name": None} for i in range(count)]
    documents = [json.loads(path.read_bytes()) for path in tmp_path.rglob("*.json")]
    documents.sort(key=lambda document: document["records"][0]["id"])
    assert documents == [{"records": records[i : i + 2]} for i in range(0, count, 2)]
    expected = [(i // 2 + 1, i % 2 + 1, i * 3, None) for i in range(count)]
    assert to_multiset(
        read_envelopes(spark, f"{tmp_path}/out", df.schema)
    ) == to_multiset(expected)


def test_read_json_documents_preserves_nested_fields(spark, tmp_path):
    document = {"records": [{"home": {"city": "Bay"}, "tags": ["a"]}]}
    (tmp_path / "people.json").write_text(json.dumps(document, indent=2))
    assert (
        read_json_documents(spark, str(tmp_path)).first().asDict(recursive=True)
        == document
    )


@pytest.mark.parametrize(
    "text", ['{"a": 1}\n{"a": 2}', '[{"a": 1}] junk', '{"a": 1}]} junk']
)
def test_read_json_documents_rejects_trailing_content(spark, tmp_path, text):
    (tmp_path / "two.json").write_text(text)
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|text after its JSON document"
    ):
        read_json_documents(spark, str(tmp_path), "a long").collect()


def test_large_shard_is_split_across_partitions_and_keeps_line_numbers(spark, tmp_path):
    (tmp_path / "20180301/export-1").mkdir(parents=True)
    (tmp_path / "20180301/export-1/0.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 5001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        lines = read_shard_lines(spark, str(tmp_path), [march(1), march(2)])
    assert len(partition_sizes(lines)) > 4
    assert to_multiset(lines, "line_no", "line") == to_multiset(
        [(line_no, str(line_no)) for line_no in range(1, 5001)]
    )


def test_landed_shards_are_read_as_numbered_lines(spark, tmp_path):
    for name in (
        "20180301/export-2/0.csv",
        "20180301/export-2/1.csv.tmp",
        "20180230/export-1/0.csv",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"a\r\n\r\nb\n")
    lines = read_shard_lines(spark, str(tmp_path)).select(
        "folder_day", "export_no", "line_no", "line"
    )
    assert to_multiset(lines) == to_multiset(
        [(march(1), 2, 1, "a"), (march(1), 2, 2, ""), (march(1), 2, 3, "b")]
    )
