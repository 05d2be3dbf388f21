"""Readers and writers: Parquet, CSV, workbooks, settings and keyed tables."""
