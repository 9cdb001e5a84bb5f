"""A stream service that calls the DynamoDB Streams API from executors."""

from __future__ import annotations

import base64
import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardwake.defaults import DEFAULT_PAGE_SIZE, DEFAULT_TIMEOUT_MS
from shardwake.functions.times import utc_now
from shardwake.operators.descriptions import listed_shards
from shardwake.operators.envelopes import (
    ENVELOPE_MEMBERS,
    IMAGE_MEMBERS,
    PAYLOAD_MEMBER,
    PAYLOAD_MEMBERS,
)
from shardwake.operators.records import SHARD_KEY
from shardwake.plans.checkpoints import NUMBERED_KINDS
from shardwake.session import fixed_parallelism, materialize
from shardwake.sources.schemas import STREAM_DESCRIPTIONS_SCHEMA
from shardwake.sources.service import PAGES_SCHEMA


def boto3_client(endpoint: str | None) -> Any:
    """Create the default client. Executors need ``boto3``, which resolves the region and credentials itself."""
    try:
        import boto3
    except ImportError as error:
        raise RuntimeError(
            "install boto3 on the executors, or pass a client of your own"
        ) from error
    return boto3.client("dynamodbstreams", endpoint_url=endpoint)


@dataclass(frozen=True)
class LiveService:
    """A ``StreamService`` that distributes API calls across the cluster, with one client per task.

    ``client`` is a factory that takes the endpoint and returns an object with the ``describe_stream``,
    ``get_shard_iterator`` and ``get_records`` methods of a boto3 client. Each call is tried up to ``attempts`` times
    with exponential backoff. Responses are nondeterministic, so every result is materialized before it is read.

    A closed shard is read to its end, regardless of empty pages. An open shard is unbounded, so its pull pauses
    once it has caught up, or has received only empty pages for ``timeout_ms`` or for ``max_empty_pages``
    consecutive calls (if set).
    """

    client: Callable[[str | None], Any] = boto3_client
    endpoint: str | None = None
    page_size: int = DEFAULT_PAGE_SIZE
    attempts: int = 4
    first_pause_s: float = 0.2
    timeout_ms: int = DEFAULT_TIMEOUT_MS
    max_empty_pages: int | None = None

    def describe(self, streams: DataFrame) -> DataFrame:
        describe = partial(self._describe, observed_at=utc_now())
        return self._per_row(
            streams.select("stream_arn"),
            describe,
            f"{STREAM_DESCRIPTIONS_SCHEMA}, error_text string",
        )

    def open(self, requests: DataFrame) -> DataFrame:
        return self._per_row(
            requests,
            self._open,
            "pull_id bigint, first_iterator string, error_text string",
        )

    def follow(self, pulls: DataFrame, max_pages: int | None = None) -> DataFrame:
        opened = pulls.dropna(subset="first_iterator")
        if "is_open" not in pulls.columns:
            descriptions = self.describe(opened.select("stream_arn").distinct()).where(
                F.col("error_text").isNull()
            )
            opened = opened.join(
                listed_shards(descriptions).select(*SHARD_KEY, "is_open"),
                SHARD_KEY,
                "left",
            )
        follow = partial(self._follow, max_pages=max_pages, began_at=utc_now())
        return self._per_row(opened.fillna({"is_open": True}), follow, PAGES_SCHEMA)

    def _per_row(
        self, df: DataFrame, handler: Callable[[Any, dict], Iterator[dict]], ddl: str
    ) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        arrow_schema = to_arrow_schema(schema)

        def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client = None
            for row in (row for batch in batches for row in batch.to_pylist()):
                client = client or self.client(self.endpoint)
                for result in handler(client, row):
                    yield pa.RecordBatch.from_pylist([result], arrow_schema)

        # Requests are small but slow, so repartition explicitly instead of letting data size set the task count.
        return materialize(
            df.repartition(fixed_parallelism(df.sparkSession)).mapInArrow(
                call_service, schema
            )
        )

    def _call(
        self, method: Callable[..., dict], **kwargs: Any
    ) -> tuple[dict | None, list[str]]:
        """Call ``method`` with retries. Return the response (None if every attempt failed) and any error messages."""
        errors = []
        while len(errors) < self.attempts:
            if errors:
                time.sleep(self.first_pause_s * 2 ** (len(errors) - 1))
            try:
                return (
                    method(
                        **{
                            name: value
                            for name, value in kwargs.items()
                            if value is not None
                        }
                    ),
                    errors,
                )
            except Exception as error:
                errors.append(f"{type(error).__name__}: {error}")
        return None, errors

    def _describe(
        self, client: Any, stream: dict, observed_at: datetime
    ) -> Iterator[dict]:
        arn, last_shard_id = stream["stream_arn"], None
        for page_no in count():
            response, errors = self._call(
                client.describe_stream,
                StreamArn=arn,
                ExclusiveStartShardId=last_shard_id,
            )
            if response is None:
                yield {"stream_arn": arn, "error_text": errors[-1]}
                return
            page = _description_columns(response["StreamDescription"])
            yield {
                "stream_arn": arn,
                "observed_at": observed_at,
                "page_no": page_no,
                **page,
            }
            if (last_shard_id := page["last_evaluated_shard_id"]) is None:
                return

    def _open(self, client: Any, request: dict) -> Iterator[dict]:
        iterator_type = request["iterator_type"]
        response, errors = self._call(
            client.get_shard_iterator,
            StreamArn=request["stream_arn"],
            ShardId=request["shard_id"],
            ShardIteratorType=iterator_type.upper().replace("-", "_"),
            SequenceNumber=(
                request["initial_sequence_number"]
                if iterator_type in NUMBERED_KINDS
                else None
            ),
        )
        result = (
            {"error_text": errors[-1]}
            if response is None
            else {"first_iterator": response.get("ShardIterator")}
        )
        yield {"pull_id": request["pull_id"], **result}

    def _follow(
        self, client: Any, pull: dict, max_pages: int | None, began_at: datetime
    ) -> Iterator[dict]:
        page_size = pull.get("page_size") or self.page_size
        timeout_s = (
            self.timeout_ms if pull.get("timeout_ms") is None else pull["timeout_ms"]
        ) / 1000
        iterator, visited = pull["first_iterator"], set()
        n_empty = 0
        idle_since = time.monotonic()
        has_caught_up = False
        while iterator is not None and iterator not in visited:
            response, errors = None, []
            if len(visited) != max_pages and not (has_caught_up and pull["is_open"]):
                response, errors = self._call(
                    client.get_records, ShardIterator=iterator, Limit=page_size
                )
            visited.add(iterator)
            page = {
                "pull_id": pull["pull_id"],
                "page_no": len(visited),
                "iterator": iterator,
            }
            page |= {
                "is_answered": response is not None,
                "n_failed_calls": len(errors),
                "fetched_at": utc_now(),
            }
            if response is None:
                yield page | {"error_text": errors[-1] if errors else None}
                return
            records = [
                _record_columns(record) for record in response.get("Records") or []
            ]
            if records:
                n_empty, idle_since = 0, time.monotonic()
                has_caught_up = (records[-1]["changed_at"] or began_at) > began_at
            else:
                n_empty += 1
                has_caught_up = (
                    n_empty == self.max_empty_pages
                    or time.monotonic() - idle_since >= timeout_s
                )
            iterator = response.get("NextShardIterator")
            yield page | {"next_iterator": iterator, "records": records}


def _description_columns(description: dict) -> dict:
    return {
        "stream_label": description.get("StreamLabel"),
        "stream_status": description.get("StreamStatus"),
        "stream_view_type": description.get("StreamViewType"),
        "created_at": _to_naive_utc(description.get("CreationRequestDateTime")),
        "table_name": description.get("TableName"),
        "key_schema": [
            (key.get("AttributeName"), key.get("KeyType"))
            for key in description.get("KeySchema") or []
        ],
        "shards": [_shard_columns(shard) for shard in description.get("Shards") or []],
        "last_evaluated_shard_id": description.get("LastEvaluatedShardId") or None,
    }


def _shard_columns(shard: dict) -> dict:
    sequence_range = shard.get("SequenceNumberRange") or {}
    return {
        "shard_id": shard.get("ShardId"),
        "parent_shard_id": shard.get("ParentShardId"),
        "starting_sequence_number": sequence_range.get("StartingSequenceNumber"),
        "ending_sequence_number": sequence_range.get("EndingSequenceNumber"),
    }


def _record_columns(record: dict) -> dict:
    payload = record.get(PAYLOAD_MEMBER) or {}
    columns = {name: record.get(member) for name, member in ENVELOPE_MEMBERS.items()}
    columns |= {name: payload.get(member) for name, member in PAYLOAD_MEMBERS.items()}
    columns |= {
        name: _serialize_image(columns[name])
        for name in IMAGE_MEMBERS
        if columns[name] is not None
    }
    return columns | {"changed_at": _to_naive_utc(columns["changed_at"])}


def _serialize_image(image: dict) -> str:
    return json.dumps(
        image, separators=(",", ":"), default=lambda raw: base64.b64encode(raw).decode()
    )


def _to_naive_utc(timestamp: datetime | float | None) -> datetime | None:
    if timestamp is None:
        return None
    epoch_seconds = (
        timestamp.timestamp() if isinstance(timestamp, datetime) else timestamp
    )
    return datetime.fromtimestamp(epoch_seconds, UTC).replace(tzinfo=None)
