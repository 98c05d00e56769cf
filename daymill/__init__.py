"""Daily warehouse loads, file conversion, database transfer and text search on Apache Spark."""

__version__ = "0.1.0"
