"""Trip analytics on Spark: audited loads, data quality rules, marts, reports and monitoring."""

__version__ = "0.1.0"
