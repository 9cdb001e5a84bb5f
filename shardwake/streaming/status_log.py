"""Status logging for streaming jobs: start, progress, idle, failure and termination events."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import listener

from shardwake.functions.times import utc_now
from shardwake.sinks.files import create_text_file


class StatusLog:
    """A directory of single-line JSON status files. Reporting runs no Spark job, so it works even when jobs are failing."""

    SCHEMA = "reported_at timestamp_ntz, status string, error_text string, batch_id bigint, n_rows bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def report(self, status: str, error_text: str | None = None, **counts: int) -> None:
        entry = {
            "reported_at": utc_now().isoformat(),
            "status": status,
            "error_text": error_text,
            **counts,
        }
        create_text_file(
            self._spark,
            f"{self._path}/{uuid.uuid4().hex}.json",
            json.dumps(entry) + "\n",
        )

    def read(self) -> DataFrame:
        return self._spark.read.json(self._path, self.SCHEMA)


class RunListener(listener.StreamingQueryListener):
    """Forwards one query run's idle and failure events to callbacks, since a background job cannot detect them itself."""

    def __init__(
        self,
        run_id: str,
        on_idle: Callable[[], None],
        on_failure: Callable[[str], None],
    ) -> None:
        self._run_id = run_id
        self._on_idle = on_idle
        self._on_failure = on_failure

    def onQueryIdle(self, event: listener.QueryIdleEvent) -> None:
        if str(event.runId) == self._run_id:
            self._on_idle()

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run_id and event.exception:
            self._on_failure(event.exception)

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        """No-op: the job reports its own start."""

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        """No-op: the job reports its own batch progress."""
