from daymill.llm.copies import with_group_size
from daymill.llm.quality import compute_text_metrics
from daymill.session import settings
from tests.helpers import to_multiset, rows_moved
from tests.llm.by_hand import prose
from tests.llm.corpus import make_docs_df


def test_groups_near_duplicates_but_not_docs_sharing_a_quote(spark, at_either_scale):
    text = prose("text", 200)
    quote = prose("line", 20)
    duplicates = [text] * 5 + [f"{text} {prose(seed, 3)}" for seed in range(5)]
    non_duplicates = [
        None,
        "",
        "too short",
        *(f"{quote} {prose(seed, 200)}" for seed in range(10)),
    ]
    result_df = with_group_size(make_docs_df(spark, duplicates + non_duplicates))
    assert to_multiset(result_df, "doc_id", "group_size") == to_multiset(
        list(enumerate([10] * len(duplicates) + [1] * len(non_duplicates)))
    )


def test_preserves_rows_with_null_or_duplicate_ids_and_texts(spark, at_either_scale):
    frequent_text = prose("copied", 50)
    paired_text = prose("twice", 50)
    expected = (
        [(None, frequent_text, 7)] * 4
        + [(1, frequent_text, 7)] * 3
        + [(1, paired_text, 2), (2, paired_text, 2), (2, prose(2, 50), 1)]
    )
    expected += [(None, None, 1), (3, "", 1), (4, "too short", 1)] * 2
    docs_df = make_docs_df(spark, [row[:2] for row in expected])
    assert to_multiset(with_group_size(docs_df)) == to_multiset(expected)
    assert with_group_size(docs_df.limit(0)).isEmpty()


def test_singleton_keys_are_shuffled_only_for_counting(spark):
    docs_df = make_docs_df(spark, [prose(seed, 60) for seed in [0, *range(300)]])
    sketches_df = compute_text_metrics(docs_df)
    key_count = sum(len(row["keys"]) for row in sketches_df.collect())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), rows_moved(
        spark
    ) as metrics:
        group_sizes = to_multiset(
            with_group_size(docs_df, sketches=sketches_df), "group_size"
        )
    assert group_sizes == {(1,): 299, (2,): 2}
    assert key_count / 2 < metrics["shuffled"] < 1.25 * key_count


def test_sketches_of_unique_texts_are_not_shuffled(spark):
    texts = [prose(seed, 60) for seed in range(1000)]
    docs_df = make_docs_df(spark, texts + texts[:1] * 4 + [None, None, "", "", ""])
    with rows_moved(spark) as metrics:
        sketches_df = compute_text_metrics(docs_df)
    assert to_multiset(sketches_df, "rows") == {(1,): 999, (5,): 1, (2,): 1, (3,): 1}
    key_bytes = 8 * sum(len(row["keys"]) for row in sketches_df.collect())
    assert 0 < metrics["shuffled_bytes"] < key_bytes / 3
