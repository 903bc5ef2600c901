"""Subscription analytics on Spark: from raw exports to revenue, churn and engagement reports."""

__version__ = "0.1.0"
