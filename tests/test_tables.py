"""Tests for table writes, including that rejected or failed writes leave the table unchanged."""

from datetime import timedelta

import pytest

from daymill.session import settings
from daymill.sources.key_days import KeyPartitionIndex
from daymill.sources.tables import (
    BatchTable,
    DatePartitionedTable,
    Table,
    PartitionMismatchError,
)
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    inject_failure,
    collect_plan_metric,
    list_table_files,
    fail_first_attempts,
    march,
    physical_plan,
    rows_moved,
    utc,
)

SCHEMA = "id string, version int, day date"
STORED_ROWS = [
    ("a", 1, march(1)),
    ("a", 1, march(1)),
    ("b", 1, march(2)),
    ("c", 5, march(3)),
    ("d", None, None),
]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def plain(spark, namespace, rows) -> Table:
    table = Table(spark, f"{namespace}.plain")
    table.replace(rows(*STORED_ROWS))
    return table


@pytest.fixture
def by_day(spark, namespace, rows) -> DatePartitionedTable:
    table = DatePartitionedTable(spark, f"{namespace}.by_day", "day")
    table.overwrite(rows(*STORED_ROWS))
    return table


def test_failed_replace_preserves_data_and_leaves_no_staging_table(
    spark, namespace, plain, rows
):
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        plain.replace(inject_failure(rows(("x", 1, None), ("y", 1, None)), "id", "y"))
    assert to_multiset(plain.read()) == to_multiset(STORED_ROWS)
    assert [
        table.name
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    ] == ["plain"]


def test_replace_failing_between_renames_preserves_old_table(
    spark, plain, rows, monkeypatch
):
    original_rename = Table._rename

    def fail_rename_to_target(table: Table, old: str, new: str) -> None:
        if new == plain.name:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_rename(table, old, new)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Table, "_rename", fail_rename_to_target)
        plain.replace(rows(("x", 1, None)))
    assert to_multiset(Table(spark, plain.name).read()) == to_multiset(STORED_ROWS)


def test_replacing_table_from_itself_updates_count_view(spark, namespace, plain):
    plain.publish_count(f"{namespace}.size")
    plain.replace(plain.read().filter("id = 'a'"))
    assert spark.table(f"{namespace}.size").collect() == [(2,)]
    plain.replace(plain.read().limit(0))
    assert spark.table(f"{namespace}.size").collect() == [(0,)]


def test_append_matches_columns_by_name_and_keeps_duplicates(plain, rows):
    plain.append(rows(*STORED_ROWS).select("day", "version", "id"))
    with pytest.raises(ValueError, match="has the columns"):
        plain.append(rows(*STORED_ROWS).drop("version"))
    assert to_multiset(plain.read()) == to_multiset(STORED_ROWS * 2)


def test_rewriting_batch_overwrites_its_previous_rows(spark, namespace, rows):
    table = BatchTable(spark, f"{namespace}.batches")
    for label, batch in [
        ("first", STORED_ROWS),
        ("second", STORED_ROWS),
        ("second", STORED_ROWS[:1]),
    ]:
        table.put(rows(*batch), label)
    assert to_multiset(table.read(), "batch") == {
        ("first",): len(STORED_ROWS),
        ("second",): 1,
    }
    assert to_multiset(table.read().drop("batch")) == to_multiset(
        STORED_ROWS + STORED_ROWS[:1]
    )


def test_replace_days_overwrites_or_clears_only_target_partitions(by_day, rows):
    untouched_files = list_table_files(by_day, march(3))
    by_day.replace_days(rows(("x", 2, march(1))), [march(1), march(2), march(9), None])
    assert to_multiset(by_day.read()) == to_multiset(
        [("x", 2, march(1)), ("c", 5, march(3))]
    )
    assert by_day.days() == {march(1), march(3)}
    assert list_table_files(by_day, march(3)) == untouched_files


@pytest.mark.parametrize("stray_day", [march(2), None])
def test_replace_days_rejects_rows_outside_target_partitions(by_day, rows, stray_day):
    with pytest.raises(PartitionMismatchError):
        by_day.replace_days(rows(("x", 2, march(1)), ("y", 2, stray_day)), [march(1)])
    assert to_multiset(by_day.read()) == to_multiset(STORED_ROWS)


def test_mid_write_failure_preserves_all_partitions(by_day, rows):
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        by_day.replace_days(
            inject_failure(rows(("x", 2, march(1)), ("y", 2, march(1))), "id", "y"),
            [march(1), march(2)],
        )
    assert to_multiset(by_day.read()) == to_multiset(STORED_ROWS)


def test_retried_tasks_write_rows_exactly_once(by_day, rows):
    by_day.overwrite(fail_first_attempts(rows(*STORED_ROWS)), laid_out=True)
    assert to_multiset(by_day.read()) == to_multiset(STORED_ROWS)


def test_replace_labelled_clears_partition_on_empty_input(by_day, rows):
    by_day.replace_labelled(rows().drop("day"), march(1))
    assert to_multiset(by_day.read()) == to_multiset(STORED_ROWS[2:])


def test_partition_expires_at_end_of_day_plus_retention(by_day):
    retention = timedelta(days=10)
    assert by_day.expire(retention, utc("2018-03-11 23:59:59.999999")) == []
    assert by_day.expire(retention, utc("2018-03-12")) == [march(1)]
    assert by_day.expire(retention, utc("2018-03-12")) == []
    assert to_multiset(by_day.read()) == to_multiset(STORED_ROWS[2:])


def test_retention_is_persisted_and_cutoff_never_moves_back(spark, by_day):
    assert by_day.apply_retention(utc("2030-01-01")) == []
    by_day.set_retention(timedelta(days=10))
    reopened = DatePartitionedTable(spark, by_day.name, by_day.day)
    assert reopened.apply_retention(utc("2018-03-13 06:00")) == [march(1), march(2)]
    assert reopened.apply_retention(
        utc("2018-03-01")
    ) == [] and reopened.horizon() == march(3)


def test_read_days_prunes_partitions(by_day):
    pruned_df = by_day.read_days([march(1), march(3)])
    assert "PartitionFilters: [isnotnull(day" in physical_plan(pruned_df)
    assert set(pruned_df.inputFiles()) == list_table_files(
        by_day, march(1)
    ) | list_table_files(by_day, march(3))


@pytest.mark.usefixtures("at_either_scale")
def test_merge_upserts_across_partitions_and_ignores_stale_versions(by_day, rows):
    updates_df = rows(
        ("a", 2, march(4)),
        ("a", 3, march(5)),
        ("c", 4, march(1)),
        ("d", 1, march(5)),
        ("e", 1, None),
    )
    untouched_files = list_table_files(by_day, march(2)) | list_table_files(
        by_day, march(3)
    )
    assert by_day.merge(updates_df, "id", ["version"]) == {march(1), march(5), None}
    assert to_multiset(by_day.read()) == to_multiset(
        [("a", 3, march(5)), *STORED_ROWS[2:4], ("d", 1, march(5)), ("e", 1, None)]
    )
    assert untouched_files <= list_table_files(by_day)
    assert by_day.merge(updates_df, "id", ["version"]) == set()


def test_non_broadcast_merge_shuffles_few_existing_rows(
    spark, namespace, rows, monkeypatch
):
    existing_rows = [(str(i), 1, march(1 + i // 1000)) for i in range(8000)]
    updates = [(key, 2, day) for key, _, day in existing_rows[::50]]
    table = DatePartitionedTable(spark, f"{namespace}.merged", "day")
    shuffle_counts = []
    table.overwrite(rows(*existing_rows))

    def spy_overwrite(df, laid_out):
        shuffle_counts.extend(collect_plan_metric(df, "shuffleRecordsWritten"))
        DatePartitionedTable.overwrite(table, df, laid_out)

    monkeypatch.setattr(table, "overwrite", spy_overwrite)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        table.merge(rows(*updates), "id", ["version"])
    assert 0 < sum(shuffle_counts) < len(existing_rows) / 4
    assert to_multiset(table.read()) == to_multiset(existing_rows) - to_multiset(
        existing_rows[::50]
    ) + to_multiset(updates)


def test_non_broadcast_merge_scans_unaffected_partitions_once(spark, namespace, rows):
    existing_rows = [(str(i), 1, march(1 + i % 20)) for i in range(4000)]
    updates = [(key, 2, day) for key, _, day in existing_rows[::40]]
    table = DatePartitionedTable(spark, f"{namespace}.merged", "day")
    table.overwrite(rows(*existing_rows))
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.parquet.filterPushdown": False,
    }
    with settings(spark, conf_overrides), rows_moved(spark) as row_metrics:
        assert table.merge(rows(*updates), "id", ["version"]) == {march(1)}
    assert len(existing_rows) < row_metrics["read"] < 1.25 * len(existing_rows)
    assert to_multiset(table.read()) == to_multiset(existing_rows) - to_multiset(
        existing_rows[::40]
    ) + to_multiset(updates)


def test_non_broadcast_merge_does_not_recompute_join_on_write(
    spark, by_day, rows, monkeypatch
):
    plans = []

    def spy_replace_days(df, days):
        plans.append(physical_plan(df))
        DatePartitionedTable.replace_days(by_day, df, days)

    monkeypatch.setattr(by_day, "replace_days", spy_replace_days)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        by_day.merge(rows(("a", 2, march(2))), "id", ["version"])
    assert [(plan.count("FileScan"), plan.count("Join")) for plan in plans] == [(1, 0)]
    assert to_multiset(by_day.read()) == to_multiset(
        [("a", 2, march(2)), *STORED_ROWS[2:]]
    )


def test_merge_handles_null_keys_null_dates_and_hot_keys(
    spark, namespace, rows, at_either_scale
):
    unchanged_rows = [
        (None, 1, march(1)),
        (None, 1, march(1)),
        ("", 1, None),
        ("newer", 5, march(1)),
        ("same", 2, march(4)),
    ]
    unchanged_rows += [("also hot", 1, march(1))] * 10
    replaced_rows = [("hot", None, day) for day in (march(1), march(2), None)] * 10 + [
        ("twice", 2, march(3))
    ] * 2
    upserted_rows = [("hot", 1, march(1)), ("twice", 2, march(3)), (None, 2, None)]
    table = DatePartitionedTable(spark, f"{namespace}.merged", "day")
    table.overwrite(rows(*unchanged_rows, *replaced_rows))
    updates_df = rows(
        *upserted_rows, *upserted_rows, ("newer", 4, march(5)), ("same", 2, march(4))
    )
    assert table.merge(updates_df, "id", ["version"]) == {
        march(1),
        march(2),
        march(3),
        None,
    }
    assert table.merge(rows(), "id", ["version"]) == set()
    assert to_multiset(table.read()) == to_multiset(unchanged_rows + upserted_rows)
    assert march(2) not in table.days()


def test_key_index_returns_only_partitions_of_incoming_keys(by_day, rows, monkeypatch):
    monkeypatch.setattr("daymill.sources.key_days.MAX_APPENDS", 2)
    key_index = KeyPartitionIndex(by_day, "id")
    for version, expected_days in [
        (2, {march(2)}),
        (3, {march(2), march(12)}),
        (4, {march(13)}),
    ]:
        updates_df = rows(("b", version, march(10 + version)))
        assert key_index.admit(updates_df) == expected_days
        by_day.merge(updates_df, "id", ["version"], within=expected_days)
    assert to_multiset(by_day.read()) == to_multiset(
        [*STORED_ROWS[:2], ("b", 4, march(14)), *STORED_ROWS[3:]]
    )


def test_retry_completes_merge_interrupted_before_clearing_partition(
    by_day, rows, monkeypatch
):
    updates_df = rows(("b", 2, march(3)))
    with monkeypatch.context() as patch:
        patch.setattr(by_day, "clear", lambda days: None)
        by_day.merge(updates_df, "id", ["version"])
    by_day.merge(updates_df, "id", ["version"])
    assert to_multiset(by_day.read()) == to_multiset(
        [*STORED_ROWS[:2], ("b", 2, march(3)), *STORED_ROWS[3:]]
    )
