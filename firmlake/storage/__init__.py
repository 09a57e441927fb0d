"""Sinks: versioned Parquet tables, their file layout, scratch space and the relational replica."""
