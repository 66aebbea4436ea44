"""General-purpose DataFrame operators that preserve parallelism on large and skewed data."""
