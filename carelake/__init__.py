"""Multi-tenant health data processing on Spark: ingestion, data quality, data lake, analytics and human review."""

__version__ = "0.1.0"
