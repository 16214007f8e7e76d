"""Customer-churn analytics for retail banking, on Apache Spark."""

__version__ = "0.2.0"
