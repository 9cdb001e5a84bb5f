"""Structured Streaming jobs. Each stores its tables, checkpoint and status log in one destination folder."""
