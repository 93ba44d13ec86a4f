"""Parse raw JSON records into flat, typed tables."""
