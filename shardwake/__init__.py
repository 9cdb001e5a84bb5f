"""Shardwake: reading, decoding and replicating sharded change streams with Spark."""

import sys

from pyspark import cloudpickle

from shardwake.functions.typed import ANY, decode_image, set_of
from shardwake.jobs.live_reading import read_live, read_live_stream
from shardwake.jobs.positions import catch_up
from shardwake.jobs.reading import ReadResult, read_once, read_stream
from shardwake.operators.parsers import plain_parser, raw_parser, typed_parser
from shardwake.plans.checkpoints import Checkpoint, single_reader
from shardwake.session import build_session
from shardwake.sinks.tables import Journal, Table
from shardwake.sources.landing import LandingFolder
from shardwake.sources.live import LiveService
from shardwake.sources.tables import Tables
from shardwake.streaming.job import with_pages
from shardwake.streaming.lineage import LineageReader
from shardwake.streaming.readers import ContinuousReader
from shardwake.streaming.tail import ServiceTail

__all__ = [
    "ANY",
    "Checkpoint",
    "ContinuousReader",
    "Journal",
    "LandingFolder",
    "LineageReader",
    "LiveService",
    "ReadResult",
    "ServiceTail",
    "Table",
    "Tables",
    "build_session",
    "catch_up",
    "decode_image",
    "plain_parser",
    "raw_parser",
    "read_live",
    "read_live_stream",
    "read_once",
    "read_stream",
    "set_of",
    "single_reader",
    "typed_parser",
    "with_pages",
]

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
