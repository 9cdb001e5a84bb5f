"""Output sinks: tables backed by append-only storage, and the shard archive."""
