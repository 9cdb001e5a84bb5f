"""Detect each file's license from its own notice or the nearest license file up the directory tree.

Uses only built-in Spark functions. Texts are read once, and only passages that may match a template are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardwake.functions.binding import let
from shardwake.llm.corpus import once, text_or_empty, wide_hash
from shardwake.llm.license_passages import (
    find_candidate_passages,
    least_share,
    extract_terms,
)
from shardwake.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from shardwake.session import (
    fixed_parallelism,
    prepare_lookup,
    materialize,
    materialize_as_table,
    materialize_with_metric,
)

UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser))?\z"
)


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    rows = (
        F.struct(F.lit(spdx).alias("license"), F.lit(text).alias("text"))
        for spdx, text in TEMPLATES
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``cosine`` and ``license_path`` for each row of ``files``.

    ``files`` must have ``doc_id``, ``path`` and ``text`` columns. Each file is split into passages: the full text,
    paragraphs, comment blocks, headers (consecutive lines of template wording, anywhere in the file), single lines,
    and the sentences in each of these. A passage is assigned the license of the template with the highest TF-IDF
    cosine similarity over unigrams and bigrams, if it is at least ``min_cosine``. Within a file, license grants take
    precedence over "all rights reserved", then passages are ranked by the number of terms shared with their template.

    A file without its own license inherits from the nearest ancestor directory that contains a license file. A license
    file that matches no template yields ``NOASSERTION``, so an unknown license never falls back to an ancestor's.
    ``license_path`` is the file the result came from. Ties are broken by the alphabetically last name.

    The three result columns are null if no license applies. Null text is treated as empty, and rows with a null path
    neither inherit nor propagate a license. Duplicate rows and paths each keep the result for their own text. Other
    columns are ignored.
    """
    if templates is None:
        templates = default_templates(files.sparkSession)
    postings, unknown_idf = _build_postings(templates)
    weights = postings.select("template", "term", "idf", "weight")
    candidates = find_candidate_passages(
        F.col("text"), weights.collect(), unknown_idf, min_cosine
    )
    is_license_file = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    # Directly on a local relation, Spark would evaluate the passage search before constant-folding its lookup tables.
    texts = files.select("doc_id", "path", once(text_or_empty()).alias("text"))
    # Materialize the generated row ID so that it stays stable across downstream task retries.
    rows = materialize_as_table(
        texts.select(
            "doc_id",
            F.col("path").cast("string"),
            F.monotonically_increasing_id().alias("row"),
            _parent_directories(F.col("path")).alias("directory"),
            is_license_file.alias("is_license_file"),
            candidates.alias("passages"),
        )
    )
    passages = rows.select("row", F.explode("passages").alias("text")).withColumn(
        "passage", wide_hash(F.col("text"))
    )
    matches = _match_templates(
        passages.select("passage", "text").distinct(), postings, unknown_idf, min_cosine
    )
    match_priority = F.struct(
        F.col("license") != ALL_RIGHTS_RESERVED, "n_terms", "cosine", "license"
    )
    matched_passages = passages.drop("text").join(prepare_lookup(matches), "passage")
    best_matches = matched_passages.groupBy("row").agg(
        F.max(match_priority).alias("best")
    )

    license_name = F.coalesce(
        "best.license", F.when(F.col("is_license_file"), UNRECOGNIZED)
    )
    detected_license = F.struct(
        F.col("best.cosine"),
        license_name.alias("license"),
        F.col("path").alias("license_path"),
    )
    scanned_files = materialize(
        rows.drop("passages")
        .join(best_matches, "row", "left")
        .withColumn("own", F.when(license_name.isNotNull(), detected_license))
    )
    effective_license = F.coalesce("own", "inherited")
    return scanned_files.join(
        prepare_lookup(_resolve_inherited_verdicts(scanned_files)), "directory", "left"
    ).select(
        "doc_id",
        "path",
        *(
            effective_license[name].alias(name)
            for name in ("license", "cosine", "license_path")
        ),
    )


def _parent_directories(path: Column) -> Column:
    """Return the directory components of a file path, starting from the root."""
    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    return let(
        segments,
        lambda segments: F.slice(
            segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))
        ),
    )


def _resolve_inherited_verdicts(scanned_files: DataFrame) -> DataFrame:
    """Map each ``directory`` with a license file in or above it to the nearest file's result, as ``inherited``."""
    license_files = scanned_files.where("is_license_file")
    directory_licenses = license_files.groupBy(
        F.col("directory").alias("ancestor")
    ).agg(F.max("own").alias("own"))
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    return (
        scanned_files.select("directory")
        .dropna()
        .distinct()
        .select("directory", F.explode(ancestors).alias("ancestor"))
        .join(prepare_lookup(directory_licenses), "ancestor")
        .groupBy("directory")
        .agg(F.max_by("own", F.size("ancestor")).alias("inherited"))
    )


def _compute_term_frequencies(texts: DataFrame, owner: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf``, grouped by the ``owner`` column and ``term`` (unigram or bigram)."""
    occurrences = texts.select(
        owner, F.explode(extract_terms(F.col("text"))).alias("term")
    )
    return occurrences.groupBy(owner, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_postings(templates: DataFrame) -> tuple[DataFrame, float]:
    """Return ``license``, ``idf`` and ``weight`` per ``template`` and ``term``, plus the out-of-vocabulary IDF.

    IDF is computed over the templates only, so a file's result does not depend on the other files.
    """
    keyed_templates = (
        templates.select("license", "text")
        .dropna()
        .distinct()
        .withColumn("template", F.xxhash64("*"))
    )
    keyed_templates, n_templates = materialize_with_metric(
        keyed_templates, F.count("*")
    )
    frequencies = materialize(_compute_term_frequencies(keyed_templates, "template"))
    idf_by_term = frequencies.groupBy("term").agg(
        (1 + F.log((1 + n_templates) / (1 + F.count("*")))).alias("idf")
    )
    postings = frequencies.join(idf_by_term, "term").join(
        keyed_templates.drop("text"), "template"
    )
    return materialize(
        postings.withColumn("weight", F.col("tf") * F.col("idf"))
    ), 1 + math.log(1 + n_templates)


def _match_templates(
    passages: DataFrame, postings: DataFrame, unknown_idf: float, min_cosine: float
) -> DataFrame:
    """Return the best template's ``license``, ``cosine`` and shared term count ``n_terms`` per matching ``passage``.

    Out-of-vocabulary terms still contribute to a passage's vector norm.
    """
    posting = F.struct("template", F.col("weight").alias("other"))
    inverted_index = postings.groupBy("term", "idf").agg(
        F.collect_list(posting).alias("partners")
    )
    templates = postings.groupBy("template", "license").agg(
        F.sum(F.col("weight") ** 2).alias("template_square")
    )
    self_posting = F.array(
        F.struct(
            F.lit(None).cast("long").alias("template"), F.col("weight").alias("other")
        )
    )
    is_self_product = F.col("template").isNull()

    # Aggregate dot products on two numeric keys, then join license names and norms to the much smaller result.
    # Also take each passage's dot product with itself, so the same pass over its terms yields its norm.
    indexed_passages = materialize(
        passages.withColumn("number", F.monotonically_increasing_id())
    )
    dot_products = (
        _compute_term_frequencies(
            indexed_passages.repartition(
                fixed_parallelism(indexed_passages.sparkSession), "number"
            ),
            "number",
        )
        .join(prepare_lookup(inverted_index), "term", "left")
        .withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(unknown_idf)))
        .select(
            "number",
            "weight",
            F.inline(F.coalesce(F.concat("partners", self_posting), self_posting)),
        )
        .groupBy("number", "template")
        .agg(
            F.sum(F.col("weight") * F.col("other")).alias("product"),
            F.sum(F.col("other") * F.col("other")).alias("shared_square"),
            F.count("*").alias("n_terms"),
        )
    )
    passage_squared_norm = F.max(F.when(is_self_product, F.col("product"))).over(
        Window.partitionBy("number")
    )
    return (
        dot_products.join(prepare_lookup(templates), "template", "left")
        .where(
            is_self_product
            | (
                F.col("shared_square")
                >= least_share(min_cosine) * F.col("template_square")
            )
        )
        .withColumn(
            "cosine",
            F.round(
                F.col("product")
                / F.sqrt(passage_squared_norm)
                / F.sqrt("template_square"),
                6,
            ),
        )
        .where(F.col("cosine") >= min_cosine)
        .groupBy("number")
        .agg(F.max(F.struct("cosine", "license", "n_terms")).alias("best"))
        .join(indexed_passages, "number")
        .select("passage", "best.*")
    )
