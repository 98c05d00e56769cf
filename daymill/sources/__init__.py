"""Readers and writers: input tables, catalog tables, files, databases and generated data."""
