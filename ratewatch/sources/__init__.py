"""Readers and writers for input tables, raw CSV files, job outputs and persistent tables."""
