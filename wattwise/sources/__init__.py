"""Readers of landed feeds and writers of tables (Parquet folders)."""
