"""Native column expressions: each takes columns and returns a column."""
