"""Data quality, warehousing and fraud analytics for retail-banking extracts, on Apache Spark."""

__version__ = "0.1.0"
