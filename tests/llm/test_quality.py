import random
import tracemalloc

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from daymill.llm import queries
from daymill.llm.inputs import read_corpus
from daymill.llm.quality import (
    BUCKETS,
    fit_log_ratios,
    fit_quality_model,
    score_quality,
    filter_by_quality,
    compute_text_metrics,
)
from tests.helpers import to_multiset, physical_plan
from tests.llm.by_hand import base_quality_metrics, prose
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "#|\n", "\n", " \n"]
    repetitive = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + repetitive), (None, "twice"), (None, "twice")]
    scored = score_quality(
        make_docs_df(spark, rows, "n_words", "kept", "bucket"), [0.0] * 8
    )
    expected = [(doc_id, "own", *base_quality_metrics(text)) for doc_id, text in rows]
    assert to_multiset(scored, "doc_id", "bucket", *BASE_METRIC_COLUMNS) == to_multiset(
        expected
    )
    assert scored.filter(col("kept") == col("base_failed")).isEmpty()
    assert "Python" not in physical_plan(scored) and "Exchange" not in physical_plan(
        scored
    )


def test_query_computes_metrics_for_every_document(spark, small_tables, small_texts):
    expected = [
        (doc_id, *base_quality_metrics(text)) for doc_id, text in small_texts.items()
    ]
    assert to_multiset(
        queries.quality_verdicts(spark, small_tables), "doc_id", *BASE_METRIC_COLUMNS
    ) == to_multiset(expected)


def test_query_does_not_retokenize_for_scoring(spark, small_tables):
    plan = physical_plan(queries.quality_verdicts(spark, small_tables))
    assert plan.count("regexp_extract_all") == 1 and "array_distinct" not in plan


def test_precomputed_metrics_give_same_model_and_scores(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, prose("copied", 50))] * 3,
        (0, "one two three four five " * 5),
    ]
    docs = make_docs_df(spark, rows, "hash", "n_bytes", "n_words", "windows")
    metrics = compute_text_metrics(docs)
    trusted = docs.filter("doc_id % 2 = 0")
    model = fit_quality_model(docs, trusted, buckets=64)
    assert fit_quality_model(docs, trusted, buckets=64, measured=metrics) == model
    actual = score_quality(docs, *model, measured=metrics)
    expected = score_quality(docs, *model)
    assert actual.dtypes == expected.dtypes and to_multiset(actual) == to_multiset(
        expected
    )
    with pytest.raises(Exception, match="not measured"):
        score_quality(
            make_docs_df(spark, [prose("other", 20)]), *model, measured=metrics
        ).collect()


def test_predictions_match_held_out_labels(spark, tables):
    docs = read_corpus(spark, tables)
    labels = read_corpus(spark, tables, "labels")
    log_ratios = fit_log_ratios(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    scored = score_quality(docs, log_ratios)
    held_out = to_multiset(
        scored.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
            "NOT base_failed"
        ),
        "quality",
        "kept",
    )
    assert (
        held_out[1, False] == held_out[0, True] == 0
        and min(held_out[1, True], held_out[0, False]) > 5
    )
    assert to_multiset(filter_by_quality(docs, log_ratios)) == to_multiset(
        scored.filter("kept"), *docs.columns
    )


def test_fit_peak_memory_is_under_twice_log_ratios_size(spark):
    docs = make_docs_df(spark, [prose(seed, 50) for seed in range(30)])
    fit_quality_model(docs, docs, buckets=8)
    tracemalloc.start()
    try:
        model = fit_quality_model(docs, docs.filter("doc_id < 20"))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(model.log_ratios) == BUCKETS and any(model.log_ratios)
    assert peak < 2 * 8 * BUCKETS


def test_falls_back_to_base_rules_without_trusted_text(spark, no_docs):
    docs = make_docs_df(spark, [prose(1, 50), "short", None], "trusted", "id")
    assert not any(fit_log_ratios(no_docs, docs))
    assert to_multiset(
        filter_by_quality(docs, fit_log_ratios(docs, no_docs)), "doc_id"
    ) == to_multiset([(0,)])
    assert score_quality(no_docs, [0.0]).isEmpty()


@pytest.mark.parametrize("edits", [0, 2])
def test_keeps_clean_text_duplicated_in_a_third_of_rows(spark, tables, edits):
    docs = read_corpus(spark, tables).select("doc_id", "text")
    labels = read_corpus(spark, tables, "labels")
    clean_docs = docs.join(labels.filter("quality = 1"), "doc_id").filter(
        "length(text) BETWEEN 1000 AND 3000"
    )
    original = clean_docs.orderBy("doc_id").first().text
    rng = random.Random(0)
    duplicates = []
    for i in range(1, docs.count() // 2 + 1):
        words = original.split(" ")
        for position in rng.sample(range(len(words)), edits):
            words[position] = prose((i, position), 1)
        duplicates.append((-i, " ".join(words)))
    filtered = corpus_pipeline.filter_quality(
        spark, docs.union(make_docs_df(spark, duplicates)), tables
    )
    assert filtered.filter("doc_id < 0").count() == len(duplicates)


def test_rejects_rare_low_quality_documents(spark, tmp_path):
    # One row in a thousand is synthetic low-quality text: prose with symbols after every second word.
    noisy_texts = [
        " ".join(f"{prose((doc_id, part), 2)}&&&" for part in range(20))
        for doc_id in range(5)
    ]
    docs = make_docs_df(spark, noisy_texts + [prose(seed, 100) for seed in range(4995)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.filter("doc_id >= 5 AND doc_id % 3 = 0").selectExpr(
        "doc_id", "1L AS quality"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rejected = queries.quality_verdicts(spark, str(tmp_path)).filter("NOT kept")
    assert to_multiset(rejected, "doc_id") == to_multiset(
        [(doc_id,) for doc_id in range(5)]
    )
