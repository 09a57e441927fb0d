"""Readers for registry source data: archives, delimited files, manifests and tables."""
