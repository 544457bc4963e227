"""End-to-end batch jobs that read input folders or tables and store the results."""
