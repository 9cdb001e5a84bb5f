"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Exclude exact duplicates, so each text is vectorized and counted in the document frequencies only once.
2. Compute MinHash sketches and split them into LSH bands. Texts that share a band hash are candidates.
3. Group the candidates of each band by its most typical text, the *pivot*. Verify each *candidate group* in *tiles*
   of bounded size, which emit a spanning forest of their similar pairs instead of every pair.
4. Partition groups that are too large for one tile, replicating the pivot to every partition. This usually links most
   of the group. A weight bound prunes most remaining texts, and the rest are compared against the whole group, so no
   candidate pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.llm.arrays import (
    limit_arrow_batch_size,
    flatten,
    lengths_to_offsets,
    expand_ranges,
)
from shardwake.llm.components import connected_components
from shardwake.llm.corpus import (
    document_key,
    join_by_key,
    build_keyed_schema,
    select_keyed_texts,
    deduplicate_by_key,
    unique_column_name,
)
from shardwake.llm.shingle_weights import weigh_shingles
from shardwake.llm.weighted_minhash import WeightedSampler
from shardwake.session import prepare_lookup, materialize, materialize_with_metric

# Weights are stored as float32. Rounding must not reject a pair whose similarity is exactly the threshold.
_ROUNDING_TOLERANCE = 1e-6
# Per-row overhead added to the content size, which also bounds the row count of blocks and tiles of tiny texts.
_ROW_BYTES = 512
_CORPUS_BYTES_PER_BUCKET = 6 << 20


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_samples: int = 5,
    block_bytes: int = 4 << 20,
    smoothing: float = 0.1,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``is_representative`` for each input row.

    Documents are linked if their texts are equal, or the weighted Jaccard similarity of their TF-IDF shingle vectors
    (see ``weigh_shingles``) is at least ``threshold``. Each cluster is a connected component, represented and
    identified by its lowest ID (nulls first). Every link is verified. A pair with similarity ``s`` is missed with
    probability ``(1 - s ** band_samples) ** bands``, which by default is 3 in a million at 0.8. ``block_bytes`` sets
    how much data a task processes at once. With the default ``smoothing`` (see ``inverse_document_frequency``), texts
    that share 90% of their shingles are linked at any corpus size, even if their cluster is a third of the corpus.

    Null text is treated as empty, and a text without words is linked only to its exact duplicates. Duplicate rows get
    the same result, and different texts with the same ID are separate documents. Other columns are ignored.
    """
    clusters = _cluster_documents(
        docs, shingle_words, threshold, bands, band_samples, block_bytes, smoothing
    )
    return clusters.select(
        "key.doc_id",
        F.col("root.doc_id").alias("class_id"),
        (F.col("key") == F.col("root")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_samples: int = 5,
    block_bytes: int = 4 << 20,
    smoothing: float = 0.1,
) -> DataFrame:
    """Return one representative row per cluster, preserving all columns. See ``near_duplicate_classes``."""
    clusters = _cluster_documents(
        docs, shingle_words, threshold, bands, band_samples, block_bytes, smoothing
    )
    is_representative = F.col("key") == F.col("root")
    duplicates = materialize(
        clusters.groupBy("key", "root")
        .count()
        .where(~is_representative | (F.col("count") > 1))
    )
    unique_docs = join_by_key(docs, duplicates.select("key"), "left_anti")
    repeated_representatives = duplicates.where(is_representative).select("key")
    if repeated_representatives.isEmpty():
        return unique_docs
    key_column = unique_column_name(docs, "key")
    deduplicated = (
        join_by_key(docs, repeated_representatives, "left_semi")
        .withColumn(key_column, document_key())
        .dropDuplicates([key_column])
    )
    return unique_docs.union(deduplicated.drop(key_column))


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    bands: int,
    band_samples: int,
    block_bytes: int,
    smoothing: float,
) -> DataFrame:
    """Return each input row's ``key`` and ``root``, the lowest key in its cluster."""
    if min(shingle_words, bands, band_samples) < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "sizes must be positive, and the threshold above 0 and at most 1"
        )
    if smoothing < 0:
        raise ValueError("smoothing must not be negative")
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_keyed_texts(docs)
    rows = _mark_exact_duplicates(texts)
    is_original = F.col("key") == F.col("original")
    n_bytes, n_texts = rows.agg(F.sum("size"), F.count_distinct("original")).first()
    n_blocks = max(
        (n_bytes or 0) // block_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    n_buckets = max((n_bytes or 0) // _CORPUS_BYTES_PER_BUCKET, 16)

    distinct_texts = _partition_distinct_texts(
        deduplicate_by_key(texts, rows), rows.where(~is_original), n_blocks
    )
    vectors = materialize(
        weigh_shingles(
            distinct_texts,
            n_texts,
            n_buckets,
            shingle_words,
            smoothing,
            threshold - _ROUNDING_TOLERANCE,
        )
    )
    candidate_groups = _build_candidate_groups(
        materialize(_compute_sketches(vectors, bands, band_samples))
    )
    roots = _link_candidate_groups(
        candidate_groups, vectors, threshold - _ROUNDING_TOLERANCE, block_bytes // 4
    )
    joined = rows.join(
        prepare_lookup(roots.withColumnRenamed("key", "original")), "original", "left"
    )
    return joined.select("key", F.coalesce("root", "original").alias("root"))


def _mark_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``size`` and ``original``, the lowest key with identical text."""
    size = F.octet_length("text") + _ROW_BYTES
    rows = materialize(
        texts.select(
            "key", size.alias("size"), F.unhex(F.sha2("text", 256)).alias("digest")
        )
    )
    duplicate_digests = (
        rows.groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    joined = rows.join(prepare_lookup(duplicate_digests), "digest", "left")
    return materialize(
        joined.select("key", "size", F.coalesce("first", "key").alias("original"))
    )


def _partition_distinct_texts(
    texts: DataFrame, duplicates: DataFrame, n_blocks: int
) -> DataFrame:
    """Drop exact duplicates and hash-partition the texts into blocks. Joining on the block does both in one shuffle."""
    block = F.pmod(F.xxhash64("key"), F.lit(n_blocks)).alias("block")
    duplicates_by_block = duplicates.groupBy(block).agg(
        F.collect_set("key").alias("copies")
    )
    is_duplicate = F.coalesce(F.array_contains("copies", F.col("key")), F.lit(False))
    partitioned = texts.select(block, "key", "text").join(
        duplicates_by_block.hint("merge"), "block", "left"
    )
    return partitioned.where(~is_duplicate).drop("copies")


def _compute_sketches(vectors: DataFrame, bands: int, band_samples: int) -> DataFrame:
    """Return each vector's ``key``, ``size`` in bytes, shingle ``rarity`` and LSH band hashes (``bands``)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = None
        for batch in batches:
            sampler = sampler or WeightedSampler(bands, band_samples)
            shingles, offsets = flatten(batch["shingles"], np.uint64)
            weights, _ = flatten(batch["weights"], np.float32)
            # Shingles unique to one text can never match another text, so they are collapsed into a single element.
            unshared = zip(
                batch["own_element"].to_numpy().view(np.uint64),
                batch["own_weight"].to_numpy(),
                strict=True,
            )
            hashes = []
            for (start, end), (element, weight) in zip(
                pairwise(offsets), unshared, strict=True
            ):
                elements = np.append(shingles[start:end], element)
                element_weights = np.append(weights[start:end], weight)
                hashes.append(
                    sampler.band_hashes(
                        elements[element_weights > 0],
                        element_weights[element_weights > 0],
                    )
                )
            metadata = batch.select(["key", "size", "rarity"])
            yield metadata.append_column(
                "bands", pa.array(hashes, pa.list_(pa.int64()))
            )

    sketch_inputs = vectors.withColumns(
        {
            "size": (F.length("shingles") + F.length("weights") + _ROW_BYTES).cast(
                "long"
            ),
            "rarity": F.col("total_weight") / F.length("shingles"),
            "own_element": F.xxhash64("key"),
        }
    )
    return sketch_inputs.mapInArrow(
        sketch_batches,
        build_keyed_schema(vectors, "size long, rarity double, bands array<long>"),
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return each ``pivot`` with the ``key`` and ``size`` of every text in its LSH buckets, including itself."""
    banded = sketches.select("key", "size", "rarity", F.explode("bands").alias("band"))
    pivots = (
        banded.groupBy("band")
        .agg(
            F.min(F.struct("rarity", "key"))["key"].alias("pivot"),
            F.count("*").alias("members"),
        )
        .where(F.col("members") > 1)
    )
    return materialize(
        banded.join(materialize(pivots), "band")
        .select("pivot", "key", "size")
        .distinct()
    )


def _link_candidate_groups(
    crowds: DataFrame, vectors: DataFrame, threshold: float, part_bytes: int
) -> DataFrame:
    """Verify the candidate groups in ``crowds`` and return the cluster ``root`` of each linked ``key``."""
    n_partitions = F.ceil(F.sum("size") / part_bytes).alias("n_parts")
    partition_counts, max_partitions = materialize_with_metric(
        crowds.groupBy("pivot").agg(n_partitions), F.max("n_parts")
    )
    partition_ids = F.when(_is_pivot(), _index_range(F.col("n_parts"))).otherwise(
        F.array(_hash_partition_id("n_parts"))
    )
    tiles = (
        crowds.join(partition_counts, "pivot")
        .withColumn("tile", F.explode(partition_ids))
        .withColumn("root", F.col("key"))
    )
    roots = connected_components(_link_tiles(tiles, vectors, threshold))
    if max_partitions <= 1:
        return roots

    oversized_groups = crowds.join(
        partition_counts.where(F.col("n_parts") > 1), "pivot", "left_semi"
    )
    # Even if all its shared shingles overlap, a text cannot match one whose total weight exceeds this bound ("reach").
    weight = F.col("total_weight")
    max_match_weight = (weight - F.col("own_weight")) * (1 + 1 / threshold) - weight
    with_weights = oversized_groups.join(
        vectors.select("key", weight, max_match_weight.alias("reach")), "key"
    )
    with_roots = with_weights.join(roots, "key", "left").withColumn(
        "root", F.coalesce("root", "key")
    )
    tiles, n_tile_rows = materialize_with_metric(
        _remaining_tiles(materialize(with_roots), part_bytes), F.count("*")
    )
    return (
        connected_components(roots.unionByName(_link_tiles(tiles, vectors, threshold)))
        if n_tile_rows
        else roots
    )


def _remaining_tiles(crowds: DataFrame, part_bytes: int) -> DataFrame:
    """Build tiles covering every pair in a candidate group that could still merge two clusters.

    Each such pair includes a text outside the largest cluster. It also includes a text with a lower total weight than
    the pivot, or one outside that cluster whose weight bound (``reach``) is at least the pivot's weight. The smaller
    of these two sets is hashed into the first, *outer* partitions, and all other texts into the *inner* partitions.
    Each tile pairs an outer partition with any other partition.
    """
    group_stats = (
        crowds.groupBy("pivot", "root")
        .agg(
            F.sum("size").alias("size"),
            F.max(F.when(_is_pivot(), F.col("total_weight"))).alias("pivot_weight"),
        )
        .groupBy("pivot")
        .agg(
            F.max(F.struct("size", "root"))["root"].alias("largest"),
            F.max("pivot_weight").alias("pivot_weight"),
        )
    )
    members = crowds.join(prepare_lookup(group_stats), "pivot")
    pivot_weight = F.col("pivot_weight")
    is_outside_largest = F.col("root") != F.col("largest")
    passes_weight_filter = (F.col("total_weight") < pivot_weight) | (
        is_outside_largest & (F.col("reach") >= pivot_weight)
    )
    outside_bytes, unpruned_bytes = (
        F.sum(F.col("size") * condition.cast("int"))
        for condition in (is_outside_largest, passes_weight_filter)
    )
    layout = members.groupBy("pivot").agg(
        (unpruned_bytes < outside_bytes).alias("by_weight"),
        F.ceil(F.least(outside_bytes, unpruned_bytes) / part_bytes).alias("n_outer"),
        F.ceil(
            (F.sum("size") - F.least(outside_bytes, unpruned_bytes)) / part_bytes
        ).alias("n_inner"),
    )
    is_outer = F.when(F.col("by_weight"), passes_weight_filter).otherwise(
        is_outside_largest
    )
    n_outer = F.col("n_outer")
    partition_id = F.when(is_outer, _hash_partition_id("n_outer")).otherwise(
        n_outer + _hash_partition_id("n_inner")
    )
    paired_partition_ids = _index_range(
        F.when(is_outer, n_outer + F.col("n_inner")).otherwise(n_outer)
    )
    tile_ids = F.transform(
        paired_partition_ids,
        lambda other_id: F.greatest(partition_id, other_id) * n_outer
        + F.least(partition_id, other_id),
    )
    members_with_layout = members.join(
        prepare_lookup(layout.where(n_outer > 0)), "pivot"
    )
    return members_with_layout.select(
        "pivot", F.explode(tile_ids).alias("tile"), "key", "root"
    )


def _is_pivot() -> Column:
    return F.col("key") == F.col("pivot")


def _hash_partition_id(partition_count_column: str) -> Column:
    return F.pmod(F.xxhash64("key"), F.col(partition_count_column))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _link_tiles(tiles: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return edges from each ``key`` to ``root``, the lowest key it is connected to within a tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.take(
            pc.array_sort_indices(
                tile["key"].combine_chunks(), null_placement="at_start"
            )
        )
        roots = _find_cluster_roots(tile, threshold)
        non_root_rows = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {
                "key": tile["key"].take(non_root_rows),
                "root": tile["key"].take(roots[non_root_rows]),
            }
        )

    tile_vectors = tiles.select(
        "pivot", "tile", "key", F.xxhash64("root").alias("known_class")
    ).join(vectors, "key")
    edges = tile_vectors.groupBy("pivot", "tile").applyInArrow(
        find_edges, vectors.select("key", F.col("key").alias("root")).schema
    )
    return edges.select(
        F.greatest("key", "root").alias("key"), F.least("key", "root").alias("root")
    )


def _find_cluster_roots(tile: pa.Table, threshold: float) -> np.ndarray:
    """Return the lowest row index in each row's cluster. Rows that are already connected are not compared."""
    shingles, offsets = flatten(tile["shingles"], np.uint64)
    weights = flatten(tile["weights"], np.float32)[0].astype(float)
    total_weights = tile["total_weight"].to_numpy()
    lengths = np.diff(offsets)
    distinct_shingles, shingles = np.unique(shingles, return_inverse=True)
    _, first_rows, cluster_indices = np.unique(
        tile["known_class"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_rows[cluster_indices]
    dense_weights = np.zeros(len(distinct_shingles))
    for row, (start, end) in enumerate(pairwise(offsets)):
        candidates = row + np.flatnonzero(roots[row:] != roots[row])
        if not len(candidates):
            break
        flat_indices = expand_ranges(offsets[candidates], lengths[candidates])
        dense_weights[shingles[start:end]] = weights[start:end]
        intersection = np.add.reduceat(
            np.minimum(dense_weights[shingles[flat_indices]], weights[flat_indices]),
            lengths_to_offsets(lengths[candidates])[:-1],
        )
        dense_weights[shingles[start:end]] = 0
        similar_rows = candidates[
            intersection
            >= threshold
            * (total_weights[row] + total_weights[candidates] - intersection)
        ]
        if len(similar_rows):
            roots_to_merge = roots[np.append(similar_rows, row)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots
