"""Outlier detection and frequent-item mining for large tables and streams on Apache Spark."""

__version__ = "0.1.0"
