"""Skew-tolerant running aggregates over groups of any size.

A window processes each group in one task, and one stream, shard or item may hold a third of the log.
``with_running_aggregates`` therefore range-partitions oversized groups into slices, runs the window per
slice, and combines each row's result with the aggregates of its group's other slices. The slice
boundaries come from a sample; they affect how the work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shardwake.functions.binding import let
from shardwake.session import SLICE_ROWS, materialize_with_metric, get_size_limit

SAMPLES_PER_SLICE = 32
# Larger samples are downsampled before collection. Boundaries are then capped at MAX_SLICES, so the slices grow.
MAX_SAMPLE = 131_072
MAX_SLICES = 16_384


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row, excluding the row itself.

    ``over`` computes it in a window, ``summarize`` reduces a whole slice to one input of ``over``, and
    ``combine`` merges the result from a row's own slice with that from the other slices (null if there are none).
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over the preceding rows, 0 if there are none."""
    return RunningAggregate(
        value,
        over=lambda v, w: F.coalesce(F.sum(v).over(_preceding_frame(w)), F.lit(0)),
        summarize=lambda v, _: F.sum(v),
        combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over the following rows, 0 if there are none."""
    return replace(sum_before(value), backward=True)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over the preceding rows."""
    return RunningAggregate(
        value,
        lambda v, w: F.max(v).over(_preceding_frame(w)),
        lambda v, _: F.max(v),
        F.greatest,
    )


def min_before(value: Column) -> RunningAggregate:
    """Return the minimum over the preceding rows."""
    return RunningAggregate(
        value,
        lambda v, w: F.min(v).over(_preceding_frame(w)),
        lambda v, _: F.min(v),
        F.least,
    )


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over the following rows."""
    return replace(min_before(value), backward=True)


def lag_struct(*columns: str) -> RunningAggregate:
    """Return a struct of the previous row's columns, null for the first row."""
    return RunningAggregate(
        F.struct(*columns), lambda v, w: F.lag(v).over(w), F.max_by, F.coalesce
    )


def lead_struct(*columns: str) -> RunningAggregate:
    """Return a struct of the next row's columns, null for the last row."""
    return RunningAggregate(
        F.struct(*columns), lambda v, w: F.lead(v).over(w), F.min_by, F.coalesce
    )


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    sample_on: Sequence[str] = (),
    sample_from: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per ``RunningAggregate``, partitioned by ``group`` and ordered by ``order``.

    Two options reduce the cost of sampling. Rows are sampled by a hash of the ``sample_on`` columns, by default the
    first ``group`` column plus ``order``; if those come straight from the largest input, Spark pushes the filter down
    to the scan, below any join. ``sample_from`` is a DataFrame distributed like ``df`` but cheaper to compute.
    """
    sample_source = df if sample_from is None else sample_from
    slicing = _slice_large_groups(
        sample_source, group, order, sample_on or [group[0], *order]
    )
    if slicing is None:
        return df.withColumns(
            {
                name: _apply_window(agg, agg.value, group, order)
                for name, agg in aggregates.items()
            }
        )

    is_large, slice_no = slicing
    slice_key = ["_group", "_slice"]
    sliced = df.withColumns(
        {"_group": F.struct(*group), "_slice": F.when(is_large, slice_no).otherwise(0)}
    )
    partial_aggs = [
        agg.summarize(agg.value, F.struct(*order)).alias(name)
        for name, agg in aggregates.items()
    ]
    cross_slice_aggs = [
        _apply_window(agg, F.col(name), ["_group"], ["_slice"]).alias(f"_other_{name}")
        for name, agg in aggregates.items()
    ]
    cross_slice_df = (
        sliced.where(is_large)
        .groupBy(slice_key)
        .agg(*partial_aggs)
        .select(*slice_key, *cross_slice_aggs)
    )
    return (
        sliced.withColumns(
            {
                name: _apply_window(agg, agg.value, slice_key, order)
                for name, agg in aggregates.items()
            }
        )
        .join(cross_slice_df, slice_key, "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col(f"_other_{name}"))
                for name, agg in aggregates.items()
            }
        )
        .select(*df.columns, *aggregates)
    )


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    sample_on: Sequence[str] = (),
) -> DataFrame:
    """Add the bigint column ``name``, numbering each group's rows from 1 by ``order``."""
    numbered = with_running_aggregates(
        df, group, order, sample_on=sample_on, **{name: sum_before(F.lit(1))}
    )
    return numbered.withColumn(name, F.col(name) + 1)


def with_aggregates_as_of(
    facts: DataFrame,
    probes: DataFrame,
    group: Sequence[str],
    as_of_col: str,
    *,
    probe_id: str,
    sample_from: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add to each probe the running aggregates over its group's facts, as of its ``as_of_col`` value.

    Facts with an equal value sort before the probe. Both sides are unioned and sorted once, so the cost
    scales with facts plus probes, whereas a range join would pair every probe with every fact. The
    aggregated values must be null on probe rows, as fact-only columns are.
    """
    combined = facts.unionByName(probes, allowMissingColumns=True)
    if sample_from is not None:
        sample_from = sample_from.withColumn(
            probe_id, F.lit(None).cast(probes.schema[probe_id].dataType)
        )
    aggregated = with_running_aggregates(
        combined, group, [as_of_col, probe_id], sample_from=sample_from, **aggregates
    )
    return aggregated.where(F.col(probe_id).isNotNull()).select(
        *probes.columns, *aggregates
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _apply_window(
    aggregate: RunningAggregate,
    value: Column,
    group: Sequence[str],
    order: Sequence[str],
) -> Column:
    direction = F.desc if aggregate.backward else F.asc
    return aggregate.over(
        value, Window.partitionBy(*group).orderBy(*map(direction, order))
    )


def _slice_large_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[str], sample_on: Sequence[str]
) -> tuple[Column, Column] | None:
    """Return expressions for whether a row's group is split and for its slice number; None if no group is split."""
    # Hash the leading column separately so its filter can be pushed down to the scan even if the others are derived.
    hashes = {"_group": F.xxhash64(*group), "_lead": F.xxhash64(group[0])}
    sort_key = F.struct(*(value.alias(name) for name, value in hashes.items()), *order)
    fraction = min(SAMPLES_PER_SLICE / get_size_limit(df.sparkSession, SLICE_ROWS), 1.0)
    sampled_rows = df.where(F.xxhash64(*sample_on) / 2.0**64 + 0.5 <= fraction)
    sample = sampled_rows.select(sort_key.alias("point"))
    bounds = _choose_slice_bounds(sample)
    if not bounds:
        return None

    bounds_array = F.from_json(
        F.lit(f"[{','.join(bound.json for bound in bounds)}]"),
        ArrayType(sample.schema[0].dataType),
    )
    group_matches, lead_matches = (
        value.isin(list({bound.point[name] for bound in bounds}))
        for name, value in hashes.items()
    )
    return lead_matches & group_matches, let(
        sort_key, lambda key: _bisect_right(bounds_array, len(bounds), key)
    )


def _choose_slice_bounds(sample: DataFrame) -> list[Row]:
    """Return sorted boundaries from the sample that split each oversized group evenly."""
    sample, n_sampled = materialize_with_metric(sample, F.count("*"))
    if n_sampled <= SAMPLES_PER_SLICE:
        return []
    fraction = min(MAX_SAMPLE / n_sampled, 1.0)
    points = (
        sample.sample(fraction, seed=0).withColumn("json", F.to_json("point")).collect()
    )
    points.sort(key=lambda row: [(value is not None, value) for value in row.point])
    points_per_slice = max(SAMPLES_PER_SLICE * fraction, MAX_SAMPLE / MAX_SLICES)

    bounds = []
    for _, group_iter in groupby(points, key=lambda row: row.point["_group"]):
        group_points = list(group_iter)
        n_slices = math.ceil(len(group_points) / points_per_slice)
        bounds += [
            group_points[len(group_points) * i // n_slices] for i in range(1, n_slices)
        ]
    return bounds


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def advance(n: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, n + stride - 1) <= value, n + stride
        ).otherwise(n)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(length.bit_length()))]),
        F.lit(0),
        advance,
    )
