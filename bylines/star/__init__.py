"""Dimension tables, fact tables and data quality checks for the star schema."""
