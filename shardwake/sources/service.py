"""The stream service interface, defined as three DataFrame operations."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from shardwake.sources.schemas import RECORD_SCHEMA

PAGES_SCHEMA = f"""
    pull_id bigint, page_no int, iterator string, is_answered boolean, next_iterator string,
    n_failed_calls bigint, error_text string, fetched_at timestamp_ntz, records array<struct<{RECORD_SCHEMA}>>
"""


class ServiceError(RuntimeError):
    """Raised when a reader's request for a stream or shard fails."""


class StreamService(Protocol):
    """The service interface used by jobs. ``LiveService`` calls the API; ``RecordedService`` replays its responses."""

    def describe(self, streams: DataFrame) -> DataFrame:
        """Return the description pages for each ``stream_arn``. Failures are rows with ``error_text`` set."""

    def open(self, requests: DataFrame) -> DataFrame:
        """Get a shard iterator for each request, returning ``(pull_id, first_iterator, error_text)``.

        A request has a ``pull_id``, a stream and shard, an ``iterator_type`` and an ``initial_sequence_number``.
        If both the iterator and the error are null, the shard is closed and has no records.
        """

    def follow(self, pulls: DataFrame, max_pages: int | None = None) -> DataFrame:
        """Paginate from each pull's ``first_iterator``, returning one ``PAGES_SCHEMA`` row per distinct iterator.

        Only a null next iterator marks the end of a shard; an empty page does not. A pull that fails or pauses (e.g.
        after ``max_pages``) ends with a row where ``is_answered`` is false, and can resume from that row's iterator.
        Each pull may optionally set ``is_open`` for its shard and override ``page_size`` and ``timeout_ms``.
        """
