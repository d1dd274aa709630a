"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from ledgerloom.sources.literals import create_dataframe
from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_junk_text,
    edge_case_rows,
    generate_prose,
)

CLEAN_DOCS = [(n, generate_prose(n)) for n in range(100, 200)]
JUNK_DOCS = [(n, generate_junk_text(n)) for n in range(200, 230)]
SHORT_DOCS = [(300, generate_prose(300, 30))]
DUPLICATE_DOCS = [
    (400, generate_prose(100)),
    (401, apply_random_edits(generate_prose(101), 1, 1).replace(". ", ".\n")),
    CLEAN_DOCS[2],
    (None, generate_prose(103)),
]


def write_corpus(spark, output_dir, documents) -> str:
    labels = [(n, 1) for n, _ in CLEAN_DOCS[::2]] + [(n, 0) for n, _ in JUNK_DOCS[::2]]
    make_documents_df(spark, documents).write.parquet(
        str(output_dir / "documents.parquet")
    )
    create_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_drops_expected_documents_and_preserves_columns(
    spark, tmp_path, scratch
):
    root = write_corpus(
        spark,
        tmp_path,
        [*CLEAN_DOCS, *JUNK_DOCS, *SHORT_DOCS, *DUPLICATE_DOCS, (500, None), (501, "")],
    )
    docs_df = spark.read.parquet(f"{root}/documents.parquet")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [
            CLEAN_DOCS + SHORT_DOCS + DUPLICATE_DOCS,
            CLEAN_DOCS + DUPLICATE_DOCS,
            CLEAN_DOCS,
        ],
        strict=False,
    ):
        docs_df = scratch.freeze(stage(spark, docs_df, root))
        assert rows(docs_df) == rows(make_documents_df(spark, expected))


def test_pipeline_packs_each_clean_document_once_with_edge_case_rows(spark, tmp_path):
    root = write_corpus(
        spark,
        tmp_path,
        [*CLEAN_DOCS, *JUNK_DOCS, *SHORT_DOCS, *DUPLICATE_DOCS, *edge_case_rows()],
    )
    doc_id_counts = Counter(
        doc_id
        for (doc_id,) in rows(
            corpus_pipeline.run(spark, root).filter("piece = 0"), "doc_id"
        )
    )
    assert doc_id_counts == Counter(
        [*(n for n, _ in CLEAN_DOCS), None, -5, -5, 2**63 - 1]
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
