import math
import os
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shardwake.models import load, splits
from shardwake.operators import sketches
from shardwake.operators.records import deduplicate_records
from shardwake.queries import capacity
from shardwake.sources.tables import Tables
from tests.support.expected import load_reference_dataset
from tests.support.rows import make_delivery, descriptions, log, poll, values
from tests.support.world import group_by


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    keyed = [
        record for record in load_reference_dataset(folder).records if record.item_key
    ]
    groups = group_by(keyed, lambda r: ("shard", *r.id[:2])) | group_by(
        keyed, lambda r: ("stream", r.stream_arn, "")
    )
    actual = {
        row[:3]: row[3:]
        for row in capacity.approx_distinct_items(spark, folder).collect()
    }
    assert actual.keys() == groups.keys()
    for group, records in groups.items():
        assert actual[group] == (
            len(records),
            pytest.approx(len({r.item_key for r in records}), rel=0.05, abs=3),
        )


def test_hot_items_include_frequent_and_exclude_infrequent_keys(spark, folder):
    item_counts = Counter(
        (record.stream_arn, record.item_key)
        for record in load_reference_dataset(folder).records
        if record.item_key
    )
    stream_counts = Counter(stream for stream, _ in item_counts.elements())
    actual = {
        row[:2]: row[2:] for row in capacity.approx_hot_items(spark, folder).collect()
    }
    assert actual.keys() >= {
        item
        for item, n in item_counts.items()
        if n >= 0.05 * stream_counts[item[0]] >= 2.5
    }
    for item, (estimate, total) in actual.items():
        assert total == stream_counts[item[0]] >= 50
        assert (
            item_counts[item] >= 0.04 * total
            and abs(estimate - item_counts[item]) <= 0.01 * total
        )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, folder):
    records = load_reference_dataset(folder).records
    metrics = [
        (r.stream_arn, "size_bytes", r.size_bytes)
        for r in records
        if r.size_bytes is not None
    ]
    timed = (record for record in records if record.changed_at)
    metrics += [
        (
            r.stream_arn,
            "delay_ms",
            (r.landed_at - r.changed_at) // timedelta(milliseconds=1),
        )
        for r in timed
    ]
    groups = group_by(sorted(metrics), lambda row: row[:2])
    actual = capacity.approx_record_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == list(groups)
    for row in actual:
        ordered = [value for _, _, value in groups[row[:2]]]
        assert (row.n_values, row.max_value) == (len(ordered), ordered[-1])
        for name, rank in sketches.QUANTILES.items():
            lower = bisect_left(ordered, row[name])
            upper = bisect_right(ordered, row[name])
            assert (
                lower < upper
                and lower / len(ordered) <= rank + 0.01
                and upper / len(ordered) >= rank - 0.01
            )


def test_sketch_error_bounds_hold_at_high_cardinality(spark):
    n, row_id = 200_000, F.col("id")
    item = (
        F.when(row_id % 100 < 5, "hot")
        .when(row_id % 1000 > 960, "lukewarm")
        .otherwise(row_id.cast("string"))
    )
    records = spark.range(n).withColumns(
        {
            **dict.fromkeys(("stream_arn", "shard_id"), F.lit("one")),
            **dict.fromkeys(
                ("changed_at", "landed_at"), F.lit(None).cast("timestamp_ntz")
            ),
            "key_attrs": F.format_string('{"id":{"S":"%s"}}', item),
            "size_bytes": row_id,
        }
    )
    assert values(sketches.find_hot_items(records), "item_key", "approx_records") == [
        ("id=hot", pytest.approx(0.05 * n, abs=0.01 * n))
    ]
    assert values(
        sketches.distinct_item_counts(records), "approx_items"
    ) == pytest.approx([0.911 * n] * 2, rel=0.05)
    [quantiles] = values(
        sketches.size_and_delay_quantiles(records), *sketches.QUANTILES
    )
    assert quantiles == pytest.approx(
        [rank * n for rank in sketches.QUANTILES.values()], abs=0.01 * n
    )


def test_split_model_meets_auc_threshold_on_held_out_shards(spark, large_dir):
    by_label = group_by(
        capacity.shard_split_model(spark, large_dir).collect(),
        lambda row: row.did_split,
    )
    positives, negatives = (
        sorted(row.split_score for row in by_label[label]) for label in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 30
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    assert u_statistic / len(positives) / len(negatives) >= 0.8


def test_training_examples_include_unlisted_parent_shard(spark):
    pages = descriptions(
        spark, poll(0, ("a", "trimmed", 5, None), ("b", "trimmed", 5, None))
    )
    examples = splits.build_split_examples(
        deduplicate_records(log(spark, make_delivery(1, "trimmed", 1))), pages
    )
    labelled = examples.dropna(subset="did_split")
    assert values(labelled, "shard_id", "did_split", "has_entry") == [
        ("trimmed", True, False)
    ]


def test_all_shards_outside_training_set_are_scored(spark, hostile_dir):
    description_pages = load_reference_dataset(hostile_dir).table("stream_descriptions")
    polls = group_by(
        description_pages, lambda page: (page.stream_arn, page.observed_at)
    )
    entries = [
        (stream, entry["shard_id"], entry["parent_shard_id"], observed_at)
        for (stream, observed_at), pages in polls.items()
        if any(page.last_evaluated_shard_id is None for page in pages)
        for page in pages
        for entry in page.shards or []
        if entry and entry["shard_id"] is not None
    ]
    children = group_by(entries, lambda entry: (entry[0], entry[2]))
    expected = {
        shard: (
            len({child[1] for child in children[shard]}) > 1
            if children[shard]
            else None
        )
        for shard in {entry[:2] for entry in entries}
        if all(child[3] >= capacity.SPLIT_LABEL_CUTOFF for child in children[shard])
    }
    scored = capacity.shard_split_model(spark, hostile_dir).collect()
    assert {row[:2]: row.did_split for row in scored} == expected and len(
        scored
    ) == len(expected)
    assert all(0 <= row.split_score <= 1 for row in scored)


def test_forecast_outperforms_daily_mean_baseline(spark, large_dir):
    origin = capacity.FORECAST_ORIGIN
    records = deduplicate_records(Tables(spark, large_dir).change_records)
    changed_at = F.col("changed_at")
    last_day = records.where(
        (changed_at >= str(origin - timedelta(days=1))) & (changed_at < str(origin))
    )
    daily_counts = Counter(dict(last_day.groupBy("stream_arn").count().collect()))
    forecast = capacity.stream_load_forecast(spark, large_dir).collect()
    error = sum(abs(row.forecast_records - row.actual_records) for row in forecast)
    assert error < 0.6 * sum(
        abs(daily_counts[row.stream_arn] / 24 - row.actual_records) for row in forecast
    )


def test_forecast_does_not_leak_future_records(spark, hostile_dir):
    origin = capacity.FORECAST_ORIGIN
    reference = load_reference_dataset(hostile_dir)
    records = deduplicate_records(Tables(spark, hostile_dir).change_records)
    with_future = values(load.backtest(records, origin, 6))
    history_only = values(
        load.backtest(records.where(F.col("changed_at") < str(origin)), origin, 6)
    )
    assert [row[3] for row in with_future] == pytest.approx(
        [row[3] for row in history_only]
    )
    for stream, hour_start, actual, forecast in with_future:
        times = (
            record.changed_at
            for record in reference.by_stream[stream]
            if record.changed_at
        )
        assert actual == sum(
            hour_start <= time < hour_start + timedelta(hours=1) for time in times
        )
        assert 0 <= forecast < math.inf
