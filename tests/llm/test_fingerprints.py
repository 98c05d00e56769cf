from hashlib import sha512

import pytest
from pyspark.sql.functions import Column, lit

from daymill.llm.fingerprints import (
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_similarity,
    with_fingerprints,
)
from tests.helpers import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_docs_df


def by_hand(text: str | None) -> str:
    digests = [
        sha512(line.encode()).hexdigest()
        for line in (text or "").replace("\r\n", "\n").split("\n")
        if line
    ]
    return "".join(
        f"{sum(2 * int(digest[i], 16) - 15 for digest in digests) % 65536:04x}"
        for i in range(128)
    )


def lines(paragraph_ids) -> Column:
    return lit("\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids))


def test_fingerprint_is_sum_of_paragraph_hashes(spark, no_docs):
    texts = [*EDGE_CASE_TEXTS, "one", "many\n" * 20_000]
    result_df = with_fingerprints(make_docs_df(spark, texts, "fingerprint"))
    assert [row.fingerprint for row in collect_sorted_by_id(result_df)] == list(
        map(by_hand, texts)
    )
    assert "Python" not in physical_plan(result_df) and "Exchange" not in physical_plan(
        result_df
    )
    assert with_fingerprints(no_docs).isEmpty()


def test_fingerprint_ignores_paragraph_order_but_not_duplicates(spark):
    row = (
        spark.range(1)
        .select(
            *(
                fingerprint(lines(order))
                for order in ([1, 2, 3], [3, 1, 2], [1, 2, 3, 3])
            )
        )
        .first()
    )
    assert row[0] == row[1] != row[2]


def test_inserts_and_deletes_paragraphs_without_original_text(spark):
    stored_df = spark.range(1).select(fingerprint(lines([1, 2, 3])).alias("stored"))
    row = stored_df.select(
        delete_paragraphs(insert_paragraphs("stored", lines([4, 5])), lines([2])),
        fingerprint(lines([5, 1, 3, 4])),
        delete_paragraphs("stored", lines([3, 2, 1])),
        insert_paragraphs(lit(None), lines([1])),
    ).first()
    assert row[0] == row[1] and row[2] == "0" * 512 and row[3] is None


def test_similarity_approximates_paragraph_jaccard_index(spark):
    base = fingerprint(lines(range(60)))
    empty = fingerprint(lit(None))
    similarities = [
        estimate_similarity(base, fingerprint(lines(range(shift, 60 + shift))))
        for shift in (0, 5, 20, 60)
    ]
    edge_cases = (
        estimate_similarity(empty, empty),
        estimate_similarity(empty, base),
        estimate_similarity(base, lit(None)),
    )
    row = spark.range(1).select(*similarities, *edge_cases).first()
    assert row[1:4] == pytest.approx((55 / 65, 40 / 80, 0), abs=0.12)
    assert (row[0], *row[4:]) == (1.0, 1.0, 0.0, None)
