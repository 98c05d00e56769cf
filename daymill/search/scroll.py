"""Pagination over all documents in an index, in ascending ``doc_id`` order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daymill.operators.ordering import number_rows, split_index

PAGE_SIZE = 500


def get_page_after(
    documents: DataFrame,
    last_doc_id: int | str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the page after ``last_doc_id``, or the first page if it is None. Pages past the end are empty.

    Keyset pagination only needs the last id seen, so there is no cursor that could expire.
    """
    remaining = (
        documents
        if last_doc_id is None
        else documents.filter(col("doc_id") > last_doc_id)
    )
    return remaining.orderBy("doc_id").limit(page_size)


def paginate(documents: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return all documents with ``page_no``, ``page_pos`` and ``total_hits`` added."""
    numbered = number_rows(documents, ["doc_id"])
    page_no, page_pos = split_index(col(numbered.index), page_size)
    return numbered.rows.select(
        "doc_id",
        page_no.alias("page_no"),
        page_pos.cast("int").alias("page_pos"),
        lit(numbered.total).cast("long").alias("total_hits"),
        *documents.drop("doc_id").columns,
    )
