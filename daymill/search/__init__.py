"""Full-text search implemented as joins and aggregations over stored documents, postings and statistics."""
