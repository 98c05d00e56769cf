"""Data quality reports for the sources, the warehouse and the search index."""
