"""Ingestion of raw CSV files into typed Parquet datasets, with pre-load validation."""
