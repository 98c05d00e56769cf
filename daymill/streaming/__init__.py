"""Structured Streaming versions of the batch jobs. All are restartable, and none drops late data."""
