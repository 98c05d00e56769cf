import math
from collections import Counter

import pytest

from daymill.llm import queries
from daymill.llm.mixing import (
    assign_cyclic_weights,
    resample_documents,
    plan_mix,
    with_repeat_count,
)
from tests.helpers import to_multiset, physical_plan
from tests.llm.by_hand import mix_targets

SIZES_SCHEMA = "doc_id long, source string, size long"


def test_query_samples_each_source_close_to_target(spark, tables):
    result = queries.source_mix(spark, tables)
    rows = result.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = mix_targets(source_sizes)
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.copies - math.floor(row.target / row.source_size) in (0, 1)
            and row.copies <= 3
        )
    assert "Python" not in physical_plan(result)


def test_mix_redistributes_excess_and_is_independent_of_partitioning(
    spark, at_either_scale
):
    counts = {
        "hot": 3000,
        "Zed": 200,
        "é": 300,
        "tiny": 2,
        "😀": 900,
        "￿": 50,
        None: 500,
    }
    rows = [
        (doc_id, source, 10) for doc_id, source in enumerate(Counter(counts).elements())
    ]
    rows += [(None, "blank", None), (None, "blank", None), (-1, "blank", 0)]
    sizes = spark.createDataFrame(rows, SIZES_SCHEMA).selectExpr(
        "*", "'own' AS key", "'own' AS rate", "'own' AS copies"
    )
    plan = plan_mix(sizes, assign_cyclic_weights(sizes, (1, 2, 3)))
    targets = mix_targets(
        {source: 10 * count for source, count in counts.items()} | {"blank": 0}
    )
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(targets)

    resampled = to_multiset(resample_documents(sizes, plan))
    rows_with_counts = with_repeat_count(sizes.repartition(7), plan).collect()
    assert resampled == Counter(
        {(*row[:3], "own", "own", "own"): row.copies for row in rows_with_counts}
    )
    sampled_counts = Counter(row[1] for row in resampled.elements())
    assert {source: 10 * sampled_counts[source] for source in targets} == pytest.approx(
        targets, rel=0.02
    )


def test_respects_explicit_weights_and_budget(spark):
    sizes = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 10), (3, "unweighted", 10)], SIZES_SCHEMA
    )
    weights = spark.createDataFrame(
        [("a", 1), ("b", 4), ("absent", 5)], "source string, weight int"
    )
    assert to_multiset(
        resample_documents(sizes, plan_mix(sizes, weights, total=50, max_rate=10)),
        "doc_id",
    ) == {(1,): 1, (2,): 4}
    assert to_multiset(
        resample_documents(sizes, plan_mix(sizes, weights, total=1000)), "doc_id"
    ) == {(1,): 3, (2,): 3}


def test_empty_input_returns_empty_mix(no_docs):
    sizes = queries.count_document_words(no_docs)
    assert resample_documents(
        no_docs, plan_mix(sizes, assign_cyclic_weights(sizes, (1, 2, 3)))
    ).isEmpty()
