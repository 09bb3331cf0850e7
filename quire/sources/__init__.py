"""Readers and writers for the stored tables and exported files."""
