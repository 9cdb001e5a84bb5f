"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shardwake.queries import (
    archives,
    audits,
    capacity,
    continuous,
    decoding,
    readers,
    reads,
    replicas,
    service,
    shards,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        reads,
        continuous,
        service,
        shards,
        readers,
        decoding,
        archives,
        replicas,
        audits,
        capacity,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
