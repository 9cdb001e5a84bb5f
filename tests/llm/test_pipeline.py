from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shardwake.llm.queries import PIECE_MODEL, tokenizer_path
from shardwake.session import materialize_as_table
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table, collect_multiset

QUESTION = random_text("question", 20)
FOOTER = random_text("footer", 30, 10)
CLEAN_DOCS = {n: random_text(n, 200, 100) for n in range(12)} | {
    12: f"{random_text(12, 90)}\n{FOOTER}",
    13: random_text(13, 120, 20),
}
LOW_QUALITY_DOCS = {
    n: random_text(n, 200, 100).replace(" ", " ### ") for n in range(20, 28)
}
INJECTED_DOCS = {
    30: None,
    31: "too short",
    32: f"{random_text(32, 90)}\n{FOOTER}",
    33: CLEAN_DOCS[13],
    34: CLEAN_DOCS[1],
    35: f"{CLEAN_DOCS[2]} and more",
    36: f"{random_text(36, 90)} {QUESTION.title().replace('É', 'é').replace('Ü', 'ü')}",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    labelled_ids = [*range(8), *range(20, 26)]
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {
            "doc_id": labelled_ids,
            "quality": [int(n in CLEAN_DOCS) for n in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, data_dir):
    processor = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    assert {
        row.doc_id: processor.decode(row.token_ids) for row in encoded
    } == CLEAN_DOCS | {32: random_text(32, 90)}


LONG_TEXT = random_text("long", 100_000, 10)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, CLEAN_DOCS[0]),
    (50, CLEAN_DOCS[13]),
    (50, CLEAN_DOCS[13]),
    (51, LONG_TEXT),
    (52, QUESTION),
]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [*range(len(EDGE_CASE_TEXTS)), 52]),
        ("line_dedup", []),
        ("near_dedup", [EDGE_CASE_TEXTS.index(""), 50]),
        ("decontamination", [52]),
        ("piece_encoding", []),
    ],
)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, data_dir, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    extra_columns = {
        "n_chars": F.lit(None).cast("long"),
        "removed_lines": F.lit(1),
        "token_ids": F.lit(2),
    }
    docs = materialize_as_table(
        support.with_conflicting_columns(table(spark, EDGE_CASE_ROWS)).withColumns(
            extra_columns
        )
    )
    result = materialize_as_table(stage(spark, docs, data_dir))
    assert collect_multiset(docs, "doc_id") == collect_multiset(
        result, "doc_id"
    ) + Counter((doc_id,) for doc_id in dropped)
    assert name == "piece_encoding" or result.dtypes == docs.dtypes
    assert stage(spark, materialize_as_table(docs.limit(0)), data_dir).isEmpty()


def test_line_dedup_updates_n_chars(spark, data_dir):
    docs = table(
        spark, enumerate([FOOTER, f"é\n{FOOTER}", f"{FOOTER}\n\n"])
    ).withColumn("n_chars", F.lit(-1))
    deduplicated = corpus_pipeline.cut_repeated_lines(spark, docs, data_dir)
    assert sorted(collect_multiset(deduplicated)) == [(0, FOOTER, -1), (1, "é", 1)]
