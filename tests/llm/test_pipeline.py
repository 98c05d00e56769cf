"""Tests for the corpus pipeline. The documents and the email address in one of them are synthetic."""

import pyarrow.parquet as pq

import corpus_pipeline
from daymill.llm.inputs import CORPUS_SCHEMAS
from daymill.session import materialize_as_table
from tests.helpers import to_multiset
from tests.llm.by_hand import prose, sequence_token_counts


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (1, prose(1, 300), "a"),
        (1, prose(1, 300), "a"),
        (2, prose(1, 300) + " postscript", "a"),
        (3, f"{prose(3, 299)} kim@mail.example", None),
        (4, " ".join(f"{word}###" for word in prose(4, 300).split()), "a"),
        (5, None, "a"),
        (6, "same line again\n" * 50, "a"),
        (None, prose(7, 300), "a"),
    ]
    schema = CORPUS_SCHEMAS["documents"] + ", kept string"
    docs = spark.createDataFrame(
        [(doc_id, text, None, source, 0, "own") for doc_id, text, source in rows],
        schema,
    )
    labels = spark.createDataFrame([(1, 1, 0), (3, 1, 0)], CORPUS_SCHEMAS["labels"])
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_as_table(stage(spark, results[-1], str(tmp_path)), name)
        )
    _, filtered, deduplicated, redacted, mixed, packed = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert to_multiset(filtered, "doc_id") == {(1,): 2, (2,): 1, (3,): 1, (None,): 1}
    assert to_multiset(deduplicated, "doc_id") == {(1,): 1, (3,): 1, (None,): 1}
    redacted_text = f"{prose(3, 299)} [EMAIL]"
    assert to_multiset(redacted.filter("doc_id = 3"), "text", "n_chars") == {
        (redacted_text, len(redacted_text)): 1
    }
    assert to_multiset(mixed, "doc_id")[3,] == 2
    assert to_multiset(packed.filter("start = 0"), "doc_id") == to_multiset(
        mixed, "doc_id"
    )


def test_end_to_end_run_packs_sequences_with_little_padding(spark, small_tables):
    token_counts = sequence_token_counts(
        corpus_pipeline.run(spark, small_tables).collect()
    )
    assert max(token_counts) <= 4096 and sum(token_counts) > 0.9 * 4096 * len(
        token_counts
    )


def test_empty_input_returns_no_pieces(spark, small_tables, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{small_tables}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
