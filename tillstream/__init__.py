"""Streaming analytics for point-of-sale invoices, built on PySpark."""

__version__ = "0.1.0"
