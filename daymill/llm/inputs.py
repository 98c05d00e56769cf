"""Readers for corpus tables and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymill.operators.partitioning import repartition_small_scan

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``corpus_dir``, partitioned so that expensive per-row work uses every core."""
    return repartition_small_scan(
        spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
            f"{corpus_dir}/{table_name}.parquet"
        )
    )


def read_trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document with ``quality == 1`` in the labels table."""
    return (
        read_corpus(spark, corpus_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def read_tokenizer(path: str, base_dir: str | None = None) -> str:
    """Read a tokenizer's JSON text. A relative ``path`` is resolved against ``base_dir`` (default ``$TOKENIZER_DIR``).

    The text is shipped with the tasks, so only the driver needs the file.
    """
    with open(
        os.path.join(base_dir or os.environ.get("TOKENIZER_DIR", ""), path),
        encoding="utf-8",
    ) as tokenizer_file:
        return tokenizer_file.read()
