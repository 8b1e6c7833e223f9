"""End-to-end pipeline tests on a synthetic corpus with injected low-quality rows and duplicates."""

from collections import Counter

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from tests.builders import make_arrow_table, sha
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    make_documents_table,
    with_conflicting_columns,
)

GOOD = [
    (100 + seed, generate_text(100 + seed, 60 + seed), "en", "abc"[seed % 3])
    for seed in range(60)
]
LOW_QUALITY_ROWS = [
    (200 + seed, generate_text(seed, 60).upper().replace(" ", "!! "), "en", "a")
    for seed in range(30)
]
DUPLICATE_ROW = (300, GOOD[0][1].replace(" ", "\t", 1), "en", "a")
NEAR_DUPLICATE_ROW = (301, f"{LONG_TEXT} and a little more.", "en", "a")


def write_labels(data_dir, rows: list[tuple]) -> None:
    labels = [(row[0], int(row not in LOW_QUALITY_ROWS)) for row in rows]
    pq.write_table(
        make_arrow_table({"doc_id": "bigint", "quality": "int"}, labels),
        data_dir / "labels.parquet",
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, scratch):
    write_labels(tmp_path, [*GOOD[10:], *LOW_QUALITY_ROWS[10:]])
    rows = [
        *EDGE_CASE_ROWS,
        *GOOD,
        *LOW_QUALITY_ROWS,
        DUPLICATE_ROW,
        NEAR_DUPLICATE_ROW,
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "score", "kept", "token_ids"
    )
    columns, results = docs.columns, []
    for _, stage in STAGES:
        assert docs.columns == columns
        docs = scratch.save(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, deduped, near_deduped, mixed, _ = (
        Counter(row.doc_id for row in rows) for rows in results
    )

    assert {row[0] for row in GOOD} <= set(near_deduped) and not {
        row[0] for row in LOW_QUALITY_ROWS
    } & set(filtered)
    assert (
        filtered[4],
        filtered[5],
        filtered[300],
        deduped[4],
        deduped[5],
        deduped[300],
    ) == (2, 1, 1, 1, 0, 0)
    assert (deduped[7], deduped[301], near_deduped[7], near_deduped[301]) == (
        1,
        1,
        1,
        0,
    )
    assert set(mixed) <= set(near_deduped) and mixed[100] == 2
    assert Counter(row.decoded_sha256 for row in results[4]) == Counter(
        sha(row.text or "") for row in results[3]
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_labels(tmp_path, [])
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    tokens_df = run(spark, str(tmp_path))
    assert tokens_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert tokens_df.collect() == []
