"""Spark jobs that load cryptocurrency market feeds and report on them."""

__version__ = "0.1.0"
