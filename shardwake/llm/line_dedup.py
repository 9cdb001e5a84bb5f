"""Removing runs of lines that the corpus has had before. Only built-in functions are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions.binding import let
from shardwake.llm.corpus import (
    WIDE_HASH_FIELDS,
    join_by_key,
    select_keyed_texts,
    wide_hash,
)
from shardwake.llm.spans import find_gaps, merge_spans, spans_or_empty, span
from shardwake.session import prepare_lookup, materialize


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = 3, spans_column: str = "removed_lines"
) -> DataFrame:
    """``docs`` with every later occurrence of a window of consecutive lines cut out of ``text``.

    Lines end at ``\\n`` and are compared exactly. Blank lines are no evidence of copying: windows skip them, and
    they go only from the inside of a removed window. Occurrences are ordered by ``doc_id`` and then by line, so a
    document also loses what it repeats of itself. Windows overlap and are judged on the input.

    There is one row per input row, with all other columns unchanged. ``spans_column`` is added or replaced, and
    holds the removed runs of line numbers. A null text stays null, a text with fewer lines than a window stays as it
    is, and one that loses all lines becomes empty. A null id comes first, and different texts under one id are
    ordered by their fingerprints. Repeated rows are one occurrence, and all get the same result.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    windows = select_keyed_texts(docs).select(
        "key", F.inline(_hash_line_windows(F.col("text"), window_lines))
    )
    windows = materialize(windows.select("key", "start", "end", "hash.*"))
    place = F.struct("key", "start")
    repeated = (
        windows.groupBy(*WIDE_HASH_FIELDS)
        .agg(F.min(place).alias("first"), F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    removals = (
        windows.join(prepare_lookup(repeated), WIDE_HASH_FIELDS)
        .where(place != F.col("first"))
        .groupBy("key")
        .agg(
            merge_spans(F.collect_set(span(F.col("start"), F.col("end")))).alias(
                spans_column
            )
        )
    )
    runs = F.col(spans_column)
    shortened = F.when(runs.isNull(), F.col("text")).otherwise(
        _remove_line_spans(F.col("text"), runs)
    )
    marked = join_by_key(docs.drop(spans_column), removals, "left")
    return marked.withColumns({"text": shortened, spans_column: spans_or_empty(runs)})


def _hash_line_windows(text: Column, size: int) -> Column:
    """Each window's lines as ``start`` and ``end``, and the ``hash`` of their content."""

    def window(lines: Column, numbers: list[Column]) -> Column:
        content = wide_hash(*(lines[number] for number in numbers))
        return F.struct(
            numbers[0].alias("start"),
            (numbers[-1] + 1).alias("end"),
            content.alias("hash"),
        )

    def slide(lines: Column, filled: Column) -> Column:
        starts = F.slice(filled, 1, F.greatest(F.size(filled) - size + 1, F.lit(0)))
        return F.transform(
            starts,
            lambda _, i: window(lines, [filled[i + ahead] for ahead in range(size)]),
        )

    def filled_numbers(lines: Column) -> Column:
        return F.array_compact(
            F.transform(lines, lambda line, number: F.when(line.rlike(r"\S"), number))
        )

    return let(
        F.split(text, "\n"),
        lambda lines: let(filled_numbers(lines), lambda filled: slide(lines, filled)),
    )


def _remove_line_spans(text: Column, runs: Column) -> Column:
    def kept(lines: Column) -> Column:
        between = find_gaps(runs, F.size(lines))
        return F.flatten(
            F.transform(
                between,
                lambda gap: F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"]),
            )
        )

    return F.array_join(let(F.split(text, "\n"), kept), "\n")
