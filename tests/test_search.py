"""Tests for index lifecycle, pagination, block scoring and search-server-style ranking, using synthetic text."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from daymill.search import queries
from daymill.search.scroll import paginate, get_page_after
from tests.helpers import to_multiset


def prose(rng: random.Random, length: int) -> list[str]:
    """Sample words from a Zipf distribution to mimic natural language."""
    return rng.choices(
        [f"w{rank}" for rank in range(400)],
        [1 / (rank + 1) for rank in range(400)],
        k=length,
    )


def make_corpus() -> tuple[dict[int, list[str]], list[list[str]]]:
    """Generate documents and search queries. One third of the documents are identical."""
    rng = random.Random(4)
    texts = [prose(rng, rng.choice([0, 3, 30, 45, 300])) for _ in range(400)] + [
        prose(rng, 20)
    ] * 200
    search_queries = [prose(rng, 25) for _ in range(12)] + [
        texts[-1],
        ["w0"],
        ["w399", "absent"],
        ["absent"],
        [],
    ]
    return dict(enumerate(texts)), search_queries


DOCUMENTS, SEARCHES = make_corpus()


def documents(spark, *texts: str, first_id: int = 0):
    return spark.createDataFrame(
        list(enumerate(texts, first_id)), "doc_id long, text string"
    )


def test_keyset_pagination_returns_each_document_once(spark):
    df = spark.range(998).select((col("id") * 3 - 100).alias("doc_id"))
    pages, last_doc_id = [], None
    while page := [row.doc_id for row in get_page_after(df, last_doc_id).collect()]:
        pages.append(page)
        last_doc_id = page[-1]
    assert list(map(len, pages)) == [500, 498]
    expected = [
        (doc_id, page_no, position, 998)
        for page_no, page in enumerate(pages, 1)
        for position, doc_id in enumerate(page, 1)
    ]
    assert to_multiset(paginate(df)) == to_multiset(expected)
