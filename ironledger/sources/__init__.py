"""Readers: Parquet tables, landed CSV snapshots, CSV text lines and ZIP archives."""
