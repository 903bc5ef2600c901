"""Readers and writers for CSV exports, uploaded files, Parquet layers and incrementally updated tables."""
