"""Compare query results against their reference SQL or brute-force implementations."""

import json
from collections import Counter
from decimal import Decimal
from functools import cache

import duckdb

from shardwake.queries.catalog import QUERIES
from shardwake.queries.sql import load_statements
from shardwake.sources.schemas import TABLE_SCHEMAS
from tests.support import brute_force
from tests.support.values import to_canonical_json
from tests.support.world import ReferenceDataset

STATEMENTS = load_statements()
EXACT_QUERIES = [
    name for name in QUERIES if name in STATEMENTS or hasattr(brute_force, name)
]
# JSON columns with unspecified whitespace and escaping, canonicalized before comparison.
FREEFORM_JSON_COLUMNS = {"decode_records": ("key_attrs", "new_image", "old_image")}

load_reference_dataset = cache(ReferenceDataset)


def assert_matches_expected(name, data_dir, result):
    """Assert that the Arrow table ``result`` has the expected rows, ignoring order but counting duplicates."""
    if name in STATEMENTS:
        with duckdb.connect() as connection:
            for table in TABLE_SCHEMAS:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
            relation = connection.sql(STATEMENTS[name])
            assert relation.columns == result.column_names
            expected = Counter(relation.fetchall())
    else:
        expected = Counter(getattr(brute_force, name)(load_reference_dataset(data_dir)))

    def normalize_cell(column, value):
        is_freeform_json = value and column in FREEFORM_JSON_COLUMNS.get(name, ())
        return (
            to_canonical_json(json.loads(value, parse_float=Decimal))
            if is_freeform_json
            else value
        )

    actual = Counter(
        tuple(normalize_cell(*cell) for cell in row.items())
        for row in result.to_pylist()
    )
    missing, unexpected = (
        sorted(rows, key=repr) for rows in (expected - actual, actual - expected)
    )
    assert (
        not missing and not unexpected
    ), f"{len(missing)} rows missing, such as {missing[:2]}; {len(unexpected)} unexpected, such as {unexpected[:2]}"
