"""Readers and writers for folders, file formats, stored tables and databases."""
