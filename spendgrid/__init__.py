"""Procurement portfolio analytics on Spark: clean, segment, model and monitor purchased items."""

__version__ = "0.1.0"
