import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from daymill.llm import duckdb_sql, queries
from daymill.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from daymill.llm.ragged import encode_utf8
from daymill.llm.shingles import (
    compute_lsh_band_keys,
    build_shingle_sets,
    cluster_by_jaccard,
)
from tests.compare import assert_matches_sql
from tests.helpers import to_multiset
from tests.llm.by_hand import near_duplicate_components, prose, shingles
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df


def make_shingle_sets(texts: list, shingle_words: int):
    return build_shingle_sets(encode_utf8(pa.array(texts, pa.string())), shingle_words)


def mutate_text(text: str, num_edits: int, seed: object) -> str:
    words = text.split()
    rng = random.Random(str(seed))
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


def assert_matches_reference(result, texts: dict, shingle_words: int) -> None:
    component_ids = near_duplicate_components(texts, shingle_words)
    assert to_multiset(result) == to_multiset(
        [
            (
                n,
                len(shingles(texts[n], shingle_words)),
                component_ids[n],
                component_ids[n] == n,
            )
            for n in texts
        ]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé \n", max_size=24), min_size=1, max_size=12),
    st.integers(1, 3),
)
def test_shingle_counts_and_clusters_match_reference(texts, shingle_words):
    shingle_sets = make_shingle_sets(texts, shingle_words)
    assert shingle_sets.lengths.tolist() == [
        len(shingles(text, shingle_words)) for text in texts
    ]
    component_ids = near_duplicate_components(dict(enumerate(texts)), shingle_words)
    assert cluster_by_jaccard(shingle_sets, Fraction(4, 5)).tolist() == list(
        component_ids.values()
    )


def test_lsh_band_collision_rate_matches_theory():
    words = [[f"w{pair}x{n}" for n in range(100)] for pair in range(3000)]
    left_keys, right_keys = (
        compute_lsh_band_keys(
            make_shingle_sets(
                [" ".join(pair_words[word_slice]) for pair_words in words], 1
            ),
            24,
            4,
        )
        for word_slice in (slice(0, 90), slice(10, 100))
    )
    matching_bands = (left_keys == right_keys).sum(axis=1)
    assert abs(matching_bands.mean() / 24 - 0.8**4) < 0.01
    assert (
        np.count_nonzero(matching_bands < 2) <= 1
        and MinHashConfig().miss_probability(0.8) < 1e-4
    )


def test_query_matches_all_pairs_comparison(spark, tables):
    assert_matches_sql(
        queries.near_duplicates(spark, tables),
        tables,
        duckdb_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    )


def test_splitting_groups_into_blocks_preserves_components(spark, as_if_huge):
    original = prose("original", 200)
    passage = prose("passage", 80)
    chain = [prose("chain", 200)]
    for step in range(12):
        chain.append(mutate_text(chain[-1], 8, step))
    texts = [
        *(mutate_text(original, 2 + i % 14, i) for i in range(60)),
        *(f"{passage} {prose(i, i)}" for i in range(30)),
        *chain,
        *[original] * 3,
        "a b c d e f",
        "A B C D E",
        "k l m n o",
        "k l m n",
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    config = MinHashConfig(shingle_words=2, block_docs=7, witnesses=2)
    result = find_near_duplicate_groups(
        make_docs_df(spark, texts, "node", "kept"), config
    )
    assert_matches_reference(result, dict(enumerate(texts)), 2)


def test_keeps_one_row_per_duplicate_group(spark):
    text, other_text = prose(1, 300), prose(2, 300)
    rows = [
        (3, text),
        (3, text),
        (5, mutate_text(text, 1, 0)),
        (6, other_text),
        (7, None),
        (8, None),
        (None, text),
    ]
    deduplicated = drop_near_duplicates(
        make_docs_df(spark, rows, "kept", "component_id")
    )
    assert to_multiset(deduplicated) == to_multiset(
        [(*row, "own", "own") for row in (rows[0], *rows[3:])]
    )


def test_keeps_unrelated_texts_with_same_id(spark):
    first, second, third, fourth = (prose(seed, 300) for seed in range(4))
    expected = [(1, first), (1, second), (2, third), (2, None), (3, fourth)]
    duplicates = [
        (1, first),
        (2, mutate_text(first, 1, 0)),
        (3, third),
        (4, mutate_text(fourth, 1, 0)),
    ]
    assert to_multiset(
        drop_near_duplicates(make_docs_df(spark, duplicates + expected))
    ) == to_multiset(expected)


def test_heavily_duplicated_row_is_compared_once(spark):
    text = prose(1, 12)
    duplicates = spark.range(100_000).select(
        lit(1).cast("long").alias("doc_id"), lit(text).alias("text")
    )
    result = find_near_duplicate_groups(
        duplicates.union(make_docs_df(spark, [(2, f"{text} more")]))
    )
    assert to_multiset(result.groupBy("doc_id", "component_id").count()) == to_multiset(
        [(1, 1, 100_000), (2, 1, 1)]
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()
