"""Batch jobs. Each takes DataFrames and a destination directory, where it writes one table per output."""
