"""Brute-force, pure Python reference implementations used to verify the Spark results."""
