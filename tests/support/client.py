"""A fake DynamoDB Streams client that returns canned, synthetic responses."""

import sys
from collections import Counter
from datetime import UTC

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeStreamsClient:
    """``shards`` holds ``(shard, parent, start, end)``; ``pages`` maps an iterator to its records and next iterator.

    ``get_shard_iterator`` returns ``shard_id/ITERATOR_TYPE/sequence_number`` if that page exists, else the shard ID.
    ``failures`` maps an iterator, ``open <shard_id>`` or ``describe`` to the number of initial calls that fail.
    """

    def __init__(self, shards=(), pages=None, failures=None):
        self.shards = list(shards)
        self.pages = pages or {}
        self.failures = Counter(failures)

    def __call__(self, endpoint):
        self.endpoint = endpoint
        return self

    def describe_stream(self, StreamArn, ExclusiveStartShardId=None):
        self._maybe_fail("describe")
        offset = [None, *(shard[0] for shard in self.shards)].index(
            ExclusiveStartShardId
        )
        entries = [
            {
                "ShardId": shard_id,
                "ParentShardId": parent,
                "SequenceNumberRange": {
                    "StartingSequenceNumber": str(start),
                    "EndingSequenceNumber": str(end or ""),
                },
            }
            for shard_id, parent, start, end in self.shards[offset : offset + 2]
        ]
        last_shard_id = (
            entries[-1]["ShardId"] if offset + 2 < len(self.shards) else None
        )
        return {
            "StreamDescription": {
                "TableName": self.endpoint,
                "Shards": entries,
                "LastEvaluatedShardId": last_shard_id,
            }
        }

    def get_shard_iterator(
        self, StreamArn, ShardId, ShardIteratorType, SequenceNumber=""
    ):
        self._maybe_fail(f"open {ShardId}")
        iterator = f"{ShardId}/{ShardIteratorType}/{SequenceNumber}"
        return {"ShardIterator": iterator if iterator in self.pages else ShardId}

    def get_records(self, ShardIterator, Limit):
        self._maybe_fail(ShardIterator)
        if ShardIterator not in self.pages:
            raise LookupError("iterator expired")
        records, next_iterator = self.pages[ShardIterator]
        return {"Records": records[:Limit], "NextShardIterator": next_iterator}

    def _maybe_fail(self, call_key):
        if self.failures[call_key] > 0:
            self.failures[call_key] -= 1
            raise ConnectionError("rate exceeded")


def records(*sequence_numbers, made_at=None):
    created_at = made_at and made_at.replace(tzinfo=UTC)
    return [
        {
            "dynamodb": {
                "SequenceNumber": str(n),
                "ApproximateCreationDateTime": created_at,
            }
        }
        for n in sequence_numbers
    ]
