"""Domain-agnostic distributed operators that give exact results on skewed data."""
