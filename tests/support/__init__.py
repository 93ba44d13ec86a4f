"""Test data builders and helpers for comparing results with the reference SQL."""
