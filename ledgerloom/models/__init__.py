"""Models trained on the cleaned tables."""
