"""Tests for file and API response ingestion not covered by the SQL comparisons. All payloads are synthetic."""

import json

import pandas as pd
import pytest
from pyspark.sql.functions import concat, lit

from daymill.feeds import crew, csv_arrays, csv_bodies, envelopes, layouts
from daymill.feeds.queries import (
    envelope_field_inventory,
    envelope_flatten_any_schema,
    feed_flatten_any_schema,
    feed_leaf_values,
)
from daymill.operators.partitioning import SMALL_FILE_BYTES, cores
from daymill.session import settings
from daymill.sources.landed import read_landed_files
from tests.helpers import (
    to_multiset,
    collect_plan_metric,
    make_input_df,
    partition_sizes,
    utc,
)
from tests.odd_tables import HEADER, make_crew_body


def files(spark, *bodies: str):
    return spark.createDataFrame(list(enumerate(bodies)), "file_id long, body string")


def read_json_arrays(target) -> dict[str, list]:
    folder = target / "converted/arrays"
    return {
        str(path.relative_to(folder)): json.loads(path.read_bytes())
        for path in sorted(folder.rglob("*.json"))
    }


def collect_flattened_records(spark, records: list[dict], **options) -> list[dict]:
    flattened_df = layouts.flatten_any_layout(
        files(spark, json.dumps({"records": records}), "{"), **options
    )
    return [
        row.asDict()
        for row in flattened_df.orderBy("record_no")
        .drop("file_id", "record_no")
        .collect()
    ]


def test_csv_converts_to_json_array_with_numbers_and_explicit_nulls(spark, tmp_path):
    files_df = files(
        spark,
        f"{HEADER}\nBo,7,,,,01234,-1.5,2\nAnn,,,,,,,\n",
        "a,b\n1,2\n",
        f'{HEADER}\n"',
    )
    with_paths = files_df.withColumn("file_path", concat(lit("in/"), "file_id"))
    converted = csv_bodies.convert_to_json(
        with_paths, str(tmp_path), separate_files=True
    )
    assert csv_bodies.report_rejections(converted) == {
        "wrong_header": 1,
        "bad_quotes": 1,
    }
    assert to_multiset(converted.dropna(subset="fault"), "file_path") == to_multiset(
        [("in/1",), ("in/2",)]
    )

    nulls = dict.fromkeys(HEADER.split(","))
    expected = [
        nulls | {"name": "Bo", "age": 7, "zip": 1234, "lng": -1.5, "lat": 2.0},
        nulls | {"name": "Ann"},
    ]
    assert read_json_arrays(tmp_path) == {"0.json": expected}


def test_inferred_schema_conversion_writes_json_arrays_and_overwrites_on_rerun(
    spark, tmp_path
):
    source = tmp_path / "landed here"
    bodies = {
        "a+b 100%/é.CSV": '\ufeffz,a,a.1,a,big\r\n01,1,"[x\r\n""]",,1e999\r\n-2,2.5,7,"",1\r\n',
        "header.csv": "only\n",
        "empty.csv": "",
        "ragged.csv": "a,b\n1\n",
        "notes.txt": "a\n1\n",
    }
    for name, body in bodies.items():
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_bytes(body.encode())
    rejected = csv_arrays.convert_csv_with_inferred_schema(
        spark, str(source), str(tmp_path)
    ).collect()
    rejection_reasons = {path.rpartition("/")[2]: reason for path, reason in rejected}
    assert rejection_reasons == {"empty.csv": "empty", "ragged.csv": "ragged"}
    columns = ["z", "a", "a.1", "a.2", "big"]
    rows = [[1, 1.0, '[x\r\n"]', None, 1e999], [-2, 2.5, "7", None, 1.0]]
    expected = {
        "a+b 100%/é.CSV.json": [dict(zip(columns, row)) for row in rows],
        "header.csv.json": [],
    }
    assert repr(read_json_arrays(tmp_path)) == repr(expected)

    csv_arrays.convert_csv_with_inferred_schema(
        spark, str(source / "header.csv"), str(tmp_path)
    )
    assert read_json_arrays(tmp_path) == {"header.csv.json": []}


def test_many_small_files_are_converted_and_read_back_in_few_tasks(spark, tmp_path):
    source = tmp_path / "landed"
    invalid_bodies = {"empty": "", "ragged": "a,b\n1\n", "bad_quotes": 'a\n"'}
    source.mkdir()
    for name, body in (
        invalid_bodies
        | {file_no: f"a,b\n{file_no},\n{file_no},\n" for file_no in range(60)}
    ).items():
        (source / f"{name}.csv").write_text(body)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        rejected = csv_arrays.convert_csv_with_inferred_schema(
            spark, str(source), str(tmp_path)
        )
        values = csv_arrays.read_array_values(spark, str(tmp_path))
        assert max(
            rejected.rdd.getNumPartitions(), values.rdd.getNumPartitions()
        ) <= 2 * cores(spark)
    assert to_multiset(
        [(path.rpartition("/")[2], reason) for path, reason in rejected.collect()]
    ) == to_multiset([(f"{reason}.csv", reason) for reason in invalid_bodies])
    expected = [
        (f"{file_no}.csv.json", record_no, name, value, None, None)
        for file_no in range(60)
        for record_no in (1, 2)
        for name, value in [("a", file_no), ("b", None)]
    ]
    assert to_multiset(values) == to_multiset(expected)


def test_partition_count_scales_with_small_files_and_large_files_get_own_partitions(
    spark, tmp_path
):
    sizes = [1] * 59 + [SMALL_FILE_BYTES] + [SMALL_FILE_BYTES + 1] * 3
    for file_no, size in enumerate(sizes):
        (tmp_path / f"{file_no}.txt").write_text("x" * size)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4m",
            "spark.daymill.taskBytes": 10 * SMALL_FILE_BYTES,
        },
    ):
        files_df = read_landed_files(spark, str(tmp_path))
        assert sorted(partition_sizes(files_df)) == [1, 1, 1, 8, 8, 8, 9, 9, 9, 9]
        assert sum(collect_plan_metric(files_df, "numFiles")) == len(sizes)
    assert files_df.columns == ["file_id", "file_path", "landed_at", "body"]
    assert sorted(len(row.body) for row in files_df.collect()) == sizes


def test_rerun_overwrites_only_converted_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    csv_bodies.convert_to_json(files(spark, HEADER, HEADER), str(tmp_path))
    assert csv_bodies.convert_to_json(
        files(spark, HEADER), str(tmp_path)
    ).collect() == [(0, None, None, [])]
    assert (tmp_path / "notes.txt").exists()


def test_invalid_envelopes_are_reported(spark, tmp_path):
    files_df = files(
        spark,
        '{"records": [{"age": 1, "age": 2}]}',
        '{"records": [',
        '{"records": 1}',
        '{"records": []}',
    )
    result = envelopes.load_envelopes(files_df, f"{tmp_path}/people")
    assert to_multiset(result.records, "file_id", "age") == to_multiset([(0, 2)])
    assert to_multiset(result.unusable) == to_multiset(
        [(1, "bad_json"), (2, "no_records")]
    )


def test_flatten_matches_pandas_json_normalize(spark):
    records = [
        {
            "name": "Ann",
            "age": 30,
            "home": {"city": "Bay", "fix": {"lat": 1, "sure": True}},
            "tags": ["a", "b"],
        },
        {"name": None, "home": {"fix": {"lat": 2.5}}, "tags": [], "odd `key`": "x"},
    ]
    expected = pd.json_normalize({"records": records}, record_path="records")
    assert collect_flattened_records(spark, records) == json.loads(
        expected.to_json(orient="records")
    )


def test_flatten_casts_mixed_types_to_string_and_suffixes_colliding_columns(spark):
    records = [
        {"age": 30, "Age": 1, "a.b": 2, "a": {"b": 3}, "file_id": 4},
        {"age": "old", "a": [{"x": 1}]},
    ]
    first, second = collect_flattened_records(spark, records)
    assert first == {
        "Age": 1,
        "a": None,
        "a.b": 3,
        "a.b~2": 2,
        "age~2": "30",
        "file_id~2": 4,
    }
    assert (second["age~2"], json.loads(second["a"])) == ("old", [{"x": 1}])


def test_flatten_raises_when_paths_exceed_max_columns(spark):
    with pytest.raises(ValueError, match="leaf_values"):
        collect_flattened_records(spark, [{"common": 1, "rare": 2}], max_columns=1)


def test_flatten_preserves_all_paths_and_values_with_over_600_columns(
    spark, small_tables
):
    wide_table = (
        feed_flatten_any_schema(spark, small_tables)
        .drop("file_id", "record_no")
        .toArrow()
    )
    leaves = feed_leaf_values(spark, small_tables).collect()
    assert {name.partition("~")[0] for name in wide_table.column_names} == {
        row.path for row in leaves
    }
    assert wide_table.num_columns > 600
    assert sum(
        len(wide_table) - column.null_count for column in wide_table.columns
    ) == sum(row.value != "null" for row in leaves)


def test_flattened_non_null_counts_match_field_inventory(spark, small_tables):
    inventory = envelope_field_inventory(spark, small_tables).where(
        "json_type != 'null'"
    )
    wide_table = (
        envelope_flatten_any_schema(spark, small_tables)
        .drop("file_id", "record_no")
        .toArrow()
    )
    non_null_counts = {
        name: len(wide_table) - wide_table[name].null_count
        for name in wide_table.column_names
    }
    expected = dict(inventory.groupBy("path").sum("record_count").collect())
    assert {name: count for name, count in non_null_counts.items() if count} == expected


def test_greeting_and_fallback_crew_are_configurable(spark):
    fetched_at = utc("2018-03-01")
    responses = make_input_df(
        spark,
        "api_responses",
        [(1, fetched_at, 200, make_crew_body()), (2, fetched_at, 503, "")],
    )
    greetings = crew.build_crew_greetings(
        responses,
        "Hi.",
        [crew.CrewMember("Ring", "Ann"), crew.CrewMember("Ring", "Bo")],
    )
    assert to_multiset(greetings.numbers) == to_multiset([(1, 1, False), (2, 2, True)])
    assert to_multiset(greetings.sentences, "response_id", "sentence") == to_multiset(
        [
            (2, f"{name} is currently in space flying on the Ring! Hi.")
            for name in ("Ann", "Bo")
        ]
    )
