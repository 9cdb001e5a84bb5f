"""Column expressions for sequence numbers, timestamps, strict JSON and type-tagged values."""
