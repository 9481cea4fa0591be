"""Readers for Parquet, CSV files, zip archives and external databases."""
