"""Models relating the composition of a collaboration to its success."""
