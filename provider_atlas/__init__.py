"""Spark jobs that build county-level analytics from a healthcare provider registry."""

__version__ = "0.1.0"
