"""Column expressions over arrays of zero-based, half-open spans ``struct<start, end>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardwake.functions.binding import let

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a span from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return F.coalesce(spans, F.array().cast(SPANS_SCHEMA))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in sorted order.

    With starts and ends sorted separately, a merged span ends exactly where an end is less than the next start.
    """

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    sorted_bounds = let(
        spans, lambda s: F.array(F.sort_array(s["start"]), F.sort_array(s["end"]))
    )
    return let(sorted_bounds, lambda bounds: merge_sorted_bounds(bounds[0], bounds[1]))


def find_gaps(merged_spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after merged spans in ``[0, length)``. The first and last may be empty."""
    return F.zip_with(
        F.array_prepend(merged_spans["end"], 0),
        F.array_append(merged_spans["start"], length),
        span,
    )


def covered_length(merged_spans: Column) -> Column:
    """Return the total length of the merged spans."""
    return F.aggregate(
        merged_spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
