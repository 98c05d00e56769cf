"""Incremental search indexing from a stream of documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from daymill.search.index import SearchIndex
from daymill.streaming.batches import StreamConfig


def index_documents(
    documents: DataFrame, progress: StreamConfig, index: SearchIndex
) -> StreamingQuery:
    """Add each micro-batch as a separate index batch. Existing IDs are skipped, so replays are idempotent.

    Stop the job periodically to ``compact`` the index.
    """
    return progress.start(documents, lambda batch_df, _: index.add(batch_df))


def get_vocabulary(index: SearchIndex) -> DataFrame:
    """Return the document frequency, total term frequency and earliest ``sent_at`` per field and term."""
    return (
        index.postings()
        .join(index.documents().select("doc_id", "sent_at"), "doc_id")
        .groupBy("field", "term")
        .agg(
            count("*").alias("doc_freq"),
            F.sum("tf").alias("total_tf"),
            F.min("sent_at").alias("first_sent_at"),
        )
    )
