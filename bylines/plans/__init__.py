"""Batch jobs: table dependencies, loading, storage and data quality tests."""
