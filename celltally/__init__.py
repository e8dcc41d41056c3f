"""Streaming and batch analytics for mobile call detail records (CDRs), built on PySpark."""

__version__ = "0.1.0"
