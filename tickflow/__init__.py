"""Streaming price analytics on Spark: from provider responses to serving tables and reports."""

__version__ = "0.1.0"
