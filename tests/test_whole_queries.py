"""Check each exact query against its reference SQL or brute-force implementation."""

import pytest

from shardwake.queries.catalog import QUERIES
from tests.support.expected import EXACT_QUERIES, assert_matches_expected

NON_EXACT_QUERIES = {
    "approx_distinct_items",
    "approx_hot_items",
    "approx_record_quantiles",
    "shard_split_model",
    "stream_load_forecast",
    "stream_parents_first",
}


@pytest.mark.whole_query
@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("data", ["sample", "hostile"])
def test_result_matches_reference(results, folders, name, data):
    result = results[name, data].result()
    assert result.num_rows > 0
    assert_matches_expected(name, folders[data], result)


@pytest.mark.whole_query
@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_no_rows(results, name, data):
    assert results[name, data].result().num_rows == 0


def test_only_non_exact_queries_lack_a_reference_check():
    assert set(QUERIES) - set(EXACT_QUERIES) == NON_EXACT_QUERIES
