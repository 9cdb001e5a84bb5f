"""Replay stored data as a stream, one split per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shardwake.sinks.files import escape_glob
from shardwake.sinks.tables import Journal, new_attempt_id


class Backfill:
    """Writes splits to a landing folder read by a single streaming query.

    A file source only lists new files between batches. Writing each split while the previous one is being
    processed therefore guarantees that every batch contains exactly one complete split.
    """

    def __init__(self, path: str, parts: Sequence[DataFrame]) -> None:
        self.parts = parts
        self._landing = Journal(parts[0].sparkSession, path)
        self._attempt = new_attempt_id()

    def land(self, index: int) -> None:
        """Write the split at ``index``, unless a previous run already wrote it or the index is out of range."""
        if index < len(self.parts):
            self._landing.write(self.parts[index], index, self._attempt)

    def stream(self) -> DataFrame:
        """Stream the splits committed by previous runs or written by this one, skipping partial writes from crashes."""
        self.land(0)
        path = self._landing.path
        committed = [
            folder.removeprefix(f"{path}/")
            for folder in self._landing.folders().values()
        ]
        folders = [
            f"*/{self._attempt}",
            *(folder for folder in committed if not folder.endswith(self._attempt)),
        ]
        reader = self._landing.spark.readStream.schema(self.parts[0].schema)
        return reader.parquet(f"{escape_glob(path)}/{{{','.join(folders)}}}")
