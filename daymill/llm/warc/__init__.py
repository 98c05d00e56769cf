"""Spark data source for reading and writing web archives (WARC, ISO 28500)."""
