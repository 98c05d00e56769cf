"""Detection of high-frequency terms per field, which slow down searches and add little to ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
)

from daymill.functions.text import tokens


def find_common_terms(
    documents: DataFrame, fields: Sequence[str], one_in_n: int = 200
) -> DataFrame:
    """Return ``field``, ``term`` and ``docs`` for terms that occur in at least ``1 / one_in_n`` of the documents.

    No index is required, so the result can guide index design. Counts are exact: each task partially
    aggregates its own documents, so only per-term counts are shuffled rather than every occurrence.
    """
    distinct_terms = [
        struct(
            lit(field).alias("field"), array_distinct(tokens(col(field))).alias("terms")
        )
        for field in fields
    ]
    doc_terms = documents.select(inline(array(*distinct_terms))).select(
        "field", explode("terms").alias("term")
    )
    doc_freqs = doc_terms.groupBy("field", "term").agg(count("*").alias("docs"))
    return doc_freqs.filter(
        col("docs") * one_in_n >= documents.agg(count("*")).scalar()
    )
