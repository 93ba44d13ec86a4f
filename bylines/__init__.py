"""Research-collaboration analytics on Spark: from raw article records to a tested star schema."""
