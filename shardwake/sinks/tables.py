"""Versioned tables with atomic, idempotent writes on any file system.

Each write goes to a new directory, ``<path>/<number>/<attempt>``, and is committed once Spark
creates its ``_SUCCESS`` marker. Nothing is overwritten, renamed or deleted, so a failed write leaves
the table unchanged, and rewriting a committed version number is a no-op. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shardwake.session import run_concurrently
from shardwake.sinks.files import FORMAT_OPTIONS, find, escape_glob


class VersionedWrites:
    """Base class for versioned writes under one path. Subclasses choose which committed versions to read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"file_format must be one of {sorted(FORMAT_OPTIONS)}, not {file_format!r}"
            )
        self.spark = spark
        self.path = path
        self._format = file_format
        self._schema = schema
        self._partition_by = partition_by

    def folders(self, number: int | None = None) -> dict[int, str]:
        """Map committed version numbers to their directories, optionally filtered to version ``number``."""
        committed = find(
            self.spark,
            self.path,
            f"{'*' if number is None else _format_version(number)}/*/_SUCCESS",
        )
        return {
            int(version): f"{self.path}/{version}/{attempt_id}"
            for version, attempt_id, _ in committed
        }

    def next_number(self) -> int:
        """Return the next version number. This requires listing all committed versions."""
        return max(self.folders(), default=-1) + 1

    def write(
        self, rows: DataFrame, number: int | None = None, attempt_id: str | None = None
    ) -> DataFrame:
        """Write ``rows`` as version ``number`` (by default the next) unless it exists; return the stored rows."""
        number = self.next_number() if number is None else number
        self._schema = rows.schema
        folder = self.folders(number).get(number)
        if folder is None:
            folder = f"{self.path}/{_format_version(number)}/{attempt_id or new_attempt_id()}"
            options = {
                "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
                **FORMAT_OPTIONS[self._format],
            }
            rows.write.save(
                folder,
                self._format,
                partitionBy=list(self._partition_by) or None,
                **options,
            )
        return self._load([folder])

    def _load_writes(self, versions: Iterable[int]) -> DataFrame:
        folder_by_version = {
            version: self.folders(version).get(version) for version in versions
        }
        if None in folder_by_version.values():
            raise FileNotFoundError(
                f"{self.path} has not been written yet, or has lost a write"
            )
        return self._load(folder_by_version.values())

    def _load(self, folders: Iterable[str]) -> DataFrame:
        folders = [escape_glob(folder) for folder in folders]
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.spark.read.load(
            folders, self._format, self._schema, **FORMAT_OPTIONS[self._format]
        )


class Table(VersionedWrites):
    """A snapshot table in which each write replaces the full contents."""

    def read(self, number: int | None = None) -> DataFrame:
        """Read version ``number``, or the latest version by default."""
        return self._load_writes([self.next_number() - 1 if number is None else number])

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union ``rows`` with any existing rows, apply ``combine``, and write the result as a new version."""
        number = self.next_number()
        if number > 0:
            rows = self.read(number - 1).select(rows.columns).unionByName(rows)
        return self.write(combine(rows), number)


class Journal(VersionedWrites):
    """An append-only table in which each write adds rows."""

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, or all versions by default."""
        return (
            self._load(self.folders().values())
            if versions is None
            else self._load_writes(versions)
        )


class PartitionedTable(VersionedWrites):
    """A table with dynamic partition overwrite semantics. Requires a schema and exactly one partition column."""

    def read(self) -> DataFrame:
        latest_paths = {
            partition: f"{folder}/{partition}"
            for folder in self.folders().values()
            for (partition,) in find(self.spark, folder, "*=*")
        }
        return (
            self._load(latest_paths.values())
            if latest_paths
            else self.spark.createDataFrame([], self._schema)
        )


class KeyedTable(VersionedWrites):
    """A merge-on-read table with one row per key, upserted by each streaming micro-batch.

    ``combine`` reduces rows to one per key and must give the same result when applied incrementally. Most
    batches write a delta of only the keys they touch, and reads merge the deltas. Every ``compact_every``
    batches the table is compacted into a full snapshot, which bounds the number of directories a read opens.
    Rows are clustered by ``cluster_by`` to enable data skipping when filtering on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = 32,
        cluster_by: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._combine = combine
        self._compact_every = compact_every
        self._cluster_by = cluster_by

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one batch and return the rows stored for it. Batch ids must be consecutive, starting at 0."""
        if batch_id > 0 and batch_id % self._compact_every == 0:
            rows = rows.unionByName(self.parts(batch_id - 1))
        rows = self._combine(rows)
        if self._cluster_by:
            rows = rows.repartition(self._cluster_by).sortWithinPartitions(
                self._cluster_by
            )
        return self.write(rows, batch_id)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the table as of ``batch_id`` (inclusive), or the latest batch by default."""
        return self._combine(
            self.parts(self.next_number() - 1 if batch_id is None else batch_id)
        )

    def parts(self, batch_id: int) -> DataFrame:
        """Return the unmerged rows that ``read`` combines, so that callers can filter them first."""
        versions = range(
            max(batch_id - batch_id % self._compact_every, 0), batch_id + 1
        )
        return self._load_writes(versions)


def publish(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows`` and return them as read back from storage."""
    return Table(rows.sparkSession, path, file_format).write(rows)


def publish_all(destination: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each to ``<destination>/<name>``."""
    steps = [
        partial(publish, rows, f"{destination}/{name}") for name, rows in tables.items()
    ]
    return dict(
        zip(
            tables,
            run_concurrently(next(iter(tables.values())).sparkSession, *steps),
            strict=True,
        )
    )


def new_attempt_id() -> str:
    """Generate a unique id for a write attempt, used as its directory name."""
    return uuid.uuid4().hex[:12]


def _format_version(number: int) -> str:
    return f"{number:010d}"
