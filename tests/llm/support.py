"""Helpers for building small test corpora and checking results. All texts are synthetic."""

import os
import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shardwake.llm import queries
from shardwake.llm.sql import get_query_sql

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "_key",
    "KEY_",
    "start",
    "statistics",
    "block",
    "root",
    "count",
    "window",
    "match",
    "row",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "\t\r\n",
    "\x00",
    "a",
    "É é ß İ ǅ",
    "😀 中文\u00a0x\u2028y\u3000 z",
    "▁a ▁",
    "<s>",
]


def random_text(seed, n_words, words_per_line=None):
    """Generate a text of random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdeéfghiklmnoprstuü", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]
    step = words_per_line or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def table(spark, rows, id_column="doc_id", text_column="text"):
    """Create a DataFrame from ``(id, text)`` pairs."""
    schema = pa.schema({id_column: pa.int64(), text_column: pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def corpus(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(df):
    assert set(
        collect_multiset(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == {tuple(CONFLICTING_COLUMNS)}


def collect_multiset(df, *columns):
    """Collect the rows as a multiset."""
    return Counter(map(frozen, (df.select(*columns) if columns else df).collect()))


def frozen(value):
    if isinstance(value, dict):
        return frozen(list(value.values()))
    return tuple(map(frozen, value)) if isinstance(value, list | tuple) else value


def contiguous_ranges(positions):
    """Merge a set of positions into maximal contiguous ``(start, end)`` ranges, with ``end`` exclusive."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    return tuple(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )


def reference_tokenize(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def load_texts(data_dir):
    """Load the ``(doc_id, text)`` pairs from a data directory."""
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def assert_matches_sql(spark, name, data_dir):
    with duckdb.connect() as connection:
        for file in {"documents.parquet", "pages.parquet", "benchmark.parquet"} & set(
            os.listdir(data_dir)
        ):
            connection.read_parquet(f"{data_dir}/{file}").create_view(
                file.removesuffix(".parquet")
            )
        expected = connection.sql(get_query_sql(name))
        result = getattr(queries, name)(spark, str(data_dir))
        assert result.columns == expected.columns
        assert collect_multiset(result) == Counter(map(frozen, expected.fetchall()))
