"""Compare skew-safe operators with plain Python on data where one key holds at least a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, date_add, expr, floor, lit, repeat, when

from daymill.operators.hot_keys import SALT_COLUMN, HotKeys
from daymill.operators.joins import (
    fits_broadcast,
    lookup_join,
    salted_join,
    sparse_join,
)
from daymill.operators.medians import compute_counts_and_medians
from daymill.operators.ordering import head, number_rows, top_k, with_lag
from daymill.operators.partitioning import (
    FEW_TASKS,
    repartition_daily_aggregates,
    plan_daily_write,
    repartition_small_scan,
)
from daymill.operators.versions import (
    deduplicate_with_counts,
    get_latest_versions,
    number_duplicates,
)
from daymill.session import settings
from tests.helpers import to_multiset, march, physical_plan, partition_sizes

SCHEMA = "key string, value long"


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(2)
    keys = rng.choices(["hot", None, "", *"abcdefgh"], weights=[10] + [1] * 10, k=300)
    values = [None, 0, 0, 7, -(2**40), 2**40, *range(-200_000, 200_000, 9_001)]
    return [(key, rng.choice(values)) for key in keys] + [
        ("lonely", 1),
        ("valueless", None),
    ]


ROWS = make_skewed_rows()
KEYED_ROWS = [row for row in ROWS if row[0] is not None]


def values_by_key(rows: list[tuple]) -> dict[str, list]:
    grouped = defaultdict(list)
    for key, value in rows:
        grouped[key].append(value)
    return grouped


@pytest.mark.usefixtures("at_either_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = spark.createDataFrame(ROWS, SCHEMA)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("absent", 5)],
        "key string, n int",
    )
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("at_either_scale")
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_join_matches_plain_join(spark, how):
    df = spark.createDataFrame(ROWS, SCHEMA)
    lookup_df = spark.createDataFrame(
        [("hot", 0), ("hot", 7), (None, 7), ("absent", None)], "key string, value int"
    )
    for join_key in df.columns:
        right_df = lookup_df.select(join_key, lit(1).alias("n"))
        assert to_multiset(sparse_join(df, right_df, [join_key], how)) == to_multiset(
            df.join(right_df, join_key, how)
        )


def test_lookup_is_broadcast_only_when_measured_size_fits_threshold(spark):
    lookup_df = spark.range(10).select(
        col("id").cast("string").alias("key"), repeat(lit("x"), 1000).alias("text")
    )
    assert fits_broadcast(lookup_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5KB"}):
        assert fits_broadcast(lookup_df.select("key"))
        assert "Broadcast" not in physical_plan(
            lookup_join(spark.createDataFrame(ROWS, SCHEMA), lookup_df, ["key"])
        )


def test_precomputed_counts_give_same_hot_keys_as_raw_rows(spark, as_if_huge):
    df = spark.createDataFrame(ROWS, SCHEMA)
    counts_df = df.groupBy("key", "value").count()
    assert to_multiset(
        HotKeys(counts_df, ["key"], counted_in="count").scatter(df)
    ) == to_multiset(HotKeys(df, ["key"]).scatter(df))


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.usefixtures("as_if_huge")
def test_duplicate_hot_key_rows_are_salted_evenly(spark):
    df = spark.range(0, 800, 1, 8).select(lit("hot").alias("key"))
    assert (
        list(to_multiset(HotKeys(df, ["key"]).scatter(df), SALT_COLUMN).values())
        == [100] * 8
    )


def test_hot_key_in_single_input_partition_is_salted(spark):
    df = spark.range(0, 50_000, 1, 1).withColumn("key", lit("hot"))
    salt_counts = to_multiset(HotKeys(df, ["key"]).scatter(df), SALT_COLUMN)
    assert len(salt_counts) == 3 and max(salt_counts.values()) < 20_000


@pytest.mark.usefixtures("at_either_scale")
def test_medians_are_exact(spark):
    expected = []
    for key, values in values_by_key(KEYED_ROWS).items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (key, len(values), statistics.median(non_null) if non_null else None)
        )
    assert to_multiset(
        compute_counts_and_medians(
            spark.createDataFrame(KEYED_ROWS, SCHEMA), ["key"], "value"
        )
    ) == to_multiset(expected)


@pytest.mark.usefixtures("at_either_scale")
def test_deduplication_counts_duplicates_and_versions(spark):
    row_counts = Counter(KEYED_ROWS)
    version_counts = Counter(key for key, _ in row_counts)
    expected = [
        (*row, count, version_counts[row[0]]) for row, count in row_counts.items()
    ]
    assert to_multiset(
        deduplicate_with_counts(spark.createDataFrame(KEYED_ROWS, SCHEMA), "key")
    ) == to_multiset(expected)


@pytest.mark.usefixtures("at_either_scale")
def test_duplicates_are_numbered_after_subtracting_existing_rows(spark):
    existing_rows = ROWS[:100] + [("lonely", 1)] * 2
    expected = [
        (*row, i + 1)
        for row, count in (Counter(ROWS) - Counter(existing_rows)).items()
        for i in range(count)
    ]
    numbered_df = number_duplicates(
        spark.createDataFrame(ROWS, SCHEMA),
        "copy",
        spark.createDataFrame(existing_rows, SCHEMA),
    )
    assert to_multiset(numbered_df) == to_multiset(expected)


def test_get_latest_versions_treats_null_version_as_oldest(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", -5), ("a", -5), ("a", -9), ("b", None)], SCHEMA
    )
    assert to_multiset(get_latest_versions(df, "key", ["value"])) == to_multiset(
        [("a", -5), ("b", None)]
    )


@pytest.mark.parametrize("tasks", [1, 7])
def test_head_is_independent_of_partitioning(spark, tasks):
    df = spark.createDataFrame(
        [(None, 0), ("b", None), ("b", 2), ("b", 2), ("B", 9)], SCHEMA
    ).repartition(tasks)
    assert head(df, ["key", "value"], 4).collect() == [
        (1, "B", 9),
        (2, "b", 2),
        (3, "b", 2),
        (4, "b", None),
    ]


@pytest.mark.parametrize("planned_up_to", [1000, 1])
def test_top_k_with_and_without_window_group_limit(spark, planned_up_to):
    rows = [row for row in ROWS if row[1] is not None]
    expected = [
        (key, value, rank)
        for key, values in values_by_key(rows).items()
        for rank, value in enumerate(sorted(values)[:3], 1)
    ]
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": planned_up_to}
    ):
        assert to_multiset(
            top_k(spark.createDataFrame(rows, SCHEMA), ["key"], ["value"], 3, "rank")
        ) == to_multiset(expected)


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_rows_are_numbered_without_gaps_across_partitions(spark, count):
    df = spark.range(count).select((col("id") * -7).alias("value"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered = number_rows(df, ["value"])
    assert numbered.total == count
    assert to_multiset(numbered.rows) == to_multiset(
        [(-7 * (count - 1 - i), i) for i in range(count)]
    )
    assert len(partition_sizes(numbered.rows)) == min(count, 4)


def test_lag_crosses_bucket_boundaries(spark):
    times = [0, 1, 2, 3, 10, 25, 26, 40, 41, 49]
    values = [None if time in (3, 25) else time for time in times]
    events = [(key, *pair) for key in "ab" for pair in zip(times, values)]
    df = spark.createDataFrame(events, ["key", "time", "value"])
    lagged_df = with_lag(
        df, "key", ["time"], floor(col("time") / 10), "value", "previous"
    )
    assert to_multiset(lagged_df) == to_multiset(
        [
            (key, *triple)
            for key in "ab"
            for triple in zip(times, values, [None, *values])
        ]
    )


def test_daily_write_balances_skewed_day_across_tasks(spark):
    uniform_day = date_add(lit(march(1)), expr("int(id % 9)"))
    day = when(col("id") % 2 == 0, march(5)).when(col("id") > 999, uniform_day)
    df = spark.range(0, 20_000, 1, 1).withColumn("day", day)
    repartitioned_df, rows_per_day = plan_daily_write(df, "day")
    assert rows_per_day == {
        day: count for (day,), count in to_multiset(df, "day").items()
    }
    assert to_multiset(repartitioned_df) == to_multiset(df)
    assert max(partition_sizes(repartitioned_df)) < 1.1 * 20_000 / 4


def test_daily_write_skips_shuffle_for_time_ordered_input(spark):
    df = spark.range(0, 8000, 1, 4).withColumn(
        "day", date_add(lit(march(1)), expr("int(id / 1000)"))
    )
    assert "Exchange" not in physical_plan(plan_daily_write(df, "day").rows)


def test_daily_write_skips_shuffle_when_output_files_are_large_enough(spark):
    df = spark.range(0, 300_000, 1, 3).withColumn(
        "day", date_add(lit(march(1)), expr("int(id % 10)"))
    )
    assert "Exchange" not in physical_plan(plan_daily_write(df, "day").rows)
    assert "Exchange" in physical_plan(
        plan_daily_write(df.filter("id % 1000 < 10"), "day").rows
    )


def test_only_small_scans_are_repartitioned(spark, tmp_path):
    spark.range(0, 1000, 1, 1).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    assert len(partition_sizes(repartition_small_scan(df))) == 4
    with settings(spark, {"spark.daymill.taskBytes": 100}):
        assert repartition_small_scan(df) is df


def test_small_write_caps_partition_count_on_large_cluster(spark, monkeypatch):
    monkeypatch.setattr("daymill.operators.partitioning.cores", lambda session: 8000)
    df = spark.range(0, 1000, 1, 1).withColumn("day", lit(march(1)))
    for repartitioned_df in (
        repartition_small_scan(df),
        repartition_daily_aggregates(df, "day"),
        plan_daily_write(df, "day").rows,
    ):
        assert len(partition_sizes(repartitioned_df)) <= FEW_TASKS
