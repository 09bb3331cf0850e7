"""End-to-end jobs: read stored tables from a base path, run operators, write outputs."""
