"""Data sources: stored tables, line-delimited archives, landing directories and the stream service."""
