"""Tests for CLI commands, invoked as a scheduler would run them. All landed files are synthetic."""

import json
import shlex

import pytest

from daymill.cli import main
from daymill.cli.queries import discover_queries
from daymill.sources.text_dump import read_dump_lines, parse_dump_lines
from tests.helpers import to_multiset, read_lines, march
from tests.odd_tables import make_shard_line


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command), spark)


@pytest.fixture
def located(warehouse) -> str:
    return f"--warehouse {warehouse.name} --root {warehouse.root}"


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys() and all(
        descriptions.values()
    )


def test_query_writes_result_to_parquet(spark, run, odd_tables, tmp_path):
    assert (
        run(f"query contacts_head_rows --tables {odd_tables} --output {tmp_path}/head")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/head").count() == 5


def test_warehouse_lifecycle_from_initial_load_to_expiry(
    run, warehouse, located, odd_tables
):
    assert run(f"load {located} --tables {odd_tables} --day 2018-03-01") == 0
    assert (
        run(
            f"load {located} --tables {odd_tables} --day 2018-03-02 --last-day 2018-03-03"
        )
        == 1
    )
    assert run(f"mart {located} --day 2018-03-02 --last-day 2018-03-05") == 0
    assert warehouse.mart.days() == {march(2)}
    assert run(f"audit {located} --tables {odd_tables}") == 1

    assert (
        run(f"backfill {located} --tables {odd_tables}")
        == run(f"follow {located}")
        == 0
    )
    assert (
        run(f"late-trips {located} --tables {odd_tables}")
        == run(f"follow {located}")
        == 0
    )
    assert run(f"audit {located} --tables {odd_tables}") == 0
    totals = to_multiset(warehouse.mart.read())

    assert run(f"expire {located} --keep-days 1 --as-of 2018-03-05") == 0
    assert (
        run(f"late-trips {located} --tables {odd_tables} --as-of 2018-03-05")
        == run(f"follow {located}")
        == 0
    )
    assert min(warehouse.raw_trips.days()) == min(warehouse.fact.days()) == march(4)
    assert (
        to_multiset(warehouse.mart.read()) == totals
        and run(f"audit {located} --tables {odd_tables}") == 0
    )


def test_load_commands_accept_station_and_region_csv_files(
    run, warehouse, located, odd_tables, tmp_path
):
    (tmp_path / "stations.csv").write_bytes(b"id,name,region,docks\r\ns1,Quay,3,10\r\n")
    (tmp_path / "regions.csv").write_bytes(b"id,name\r\n3,North\r\n")
    (tmp_path / "trips/20180301/export-1").mkdir(parents=True)
    (tmp_path / "trips/20180301/export-1/0.csv").write_text(make_shard_line())
    csv_args = (
        f"--header --stations {tmp_path}/stations.csv --regions {tmp_path}/regions.csv"
    )
    assert (
        run(
            f"load-landing {located} {csv_args} --trips {tmp_path}/trips --day 2018-03-01"
        )
        == 0
    )
    assert run(f"load {located} {csv_args} --tables {odd_tables} --day 2018-03-02") == 0
    assert warehouse.dimension.read().collect() == [("s1", "Quay", "North", 10)]
    assert warehouse.fact.days() == {march(1), march(2)}


def test_load_shards_validates_against_stored_schema(
    spark, run, warehouse, located, tmp_path
):
    schema_document = [
        {"name": "trip_id", "type": "STRING"},
        {"name": "start_date", "type": "TIMESTAMP"},
    ]
    (tmp_path / "trips.json").write_text(json.dumps(schema_document))
    for export_no, line in enumerate(
        ["a,2018-03-01 07:00:00 UTC", make_shard_line()], 1
    ):
        export_dir = tmp_path / f"landed/20180301/export-{export_no}"
        export_dir.mkdir(parents=True)
        (export_dir / "0.csv").write_text(line)
    assert (
        run(
            f"load-shards {located} --schemas {tmp_path} {tmp_path}/landed --output {tmp_path}/refused"
        )
        == 0
    )
    assert to_multiset(
        warehouse.exported_trips.read(), "export_no", "trip_id"
    ) == to_multiset([(1, "a")])
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/refused"), "export_no", "reason"
    ) == to_multiset([(2, "bad_shape")])


def test_generated_files_can_be_converted_and_flattened(spark, run, tmp_path):
    assert (
        run(f"generate csv {tmp_path}/csv --count 30")
        == run(f"generate json {tmp_path}/json --count 9000")
        == 0
    )
    assert run(f"convert {tmp_path}/csv {tmp_path}") == 0
    assert (
        sum(
            len(json.loads(line))
            for line in read_lines(tmp_path / "converted/arrays", "*.json")
        )
        == 30
    )
    assert run(f"flatten {tmp_path}/json --output {tmp_path}/people") == 0
    assert spark.read.parquet(f"{tmp_path}/people").count() == 9000


def test_documents_are_indexed_searched_and_paginated(
    spark, run, namespace, odd_tables, tmp_path
):
    assert (
        run(f"index {namespace} {odd_tables}/user_docs.parquet --fields city zip") == 0
    )
    assert (
        run(
            f"search {namespace} --match city 'ALDER bay' --term zip 99999 --output {tmp_path}/hits"
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/hits"), "city") == to_multiset(
        [("Alder-on-Alder",), ("port alder ",)]
    )
    assert run(f"page {namespace} --after 9 --size 2 --output {tmp_path}/page") == 0
    assert to_multiset(spark.read.parquet(f"{tmp_path}/page"), "doc_id") == to_multiset(
        [(16,), (23,)]
    )
