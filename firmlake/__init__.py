"""Spark jobs that turn the monthly snapshots of a company registry into a lakehouse."""

__version__ = "0.1.0"
