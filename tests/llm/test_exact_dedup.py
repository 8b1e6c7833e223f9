"""Tests for exact deduplication and its persistent digest index."""

import re

import pyarrow.parquet as pq
import pytest

from tests.builders import sort_rows, collect_sorted_rows
from tests.comparison import assert_same_rows, run_reference_sql
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_corpus,
    get_physical_plan,
    make_documents_table,
    with_conflicting_columns,
)
from wardlake.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from wardlake.llm.queries import exact_duplicate_groups


def test_duplicate_groups_match_reference_sql(spark, small_data, tmp_path):
    texts = [
        *(row[1] for row in EDGE_CASE_ROWS),
        "a b",
        "a\x0b\x0cb",
        "ab\r\n",
        "a\xa0b",
        "A b",
        "é 𐐀",
        "é𐐀",
    ]
    pq.write_table(
        make_documents_table(enumerate(texts)), tmp_path / "documents.parquet"
    )
    for data_dir in (small_data, str(tmp_path)):
        groups_df = exact_duplicate_groups(spark, data_dir)
        assert not re.search("Python|Arrow", get_physical_plan(groups_df))
        assert_same_rows(
            groups_df.toArrow(), run_reference_sql("exact_duplicate_groups", data_dir)
        )


def test_reopened_index_adds_only_unseen_texts_idempotently(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "it's an index"), buckets=3)
    mark_exact_duplicates(make_corpus(spark, [(5, "old text"), (6, "other")]), index)
    spark.sql(f"DROP TABLE {index.name}")

    reopened = DigestIndex(spark, index.path)
    for _ in range(2):
        marked_df = mark_exact_duplicates(
            make_corpus(spark, [(1, "old   text"), (2, "new"), (3, "n e w")]), reopened
        )
        assert collect_sorted_rows(marked_df, "doc_id", "keep_id", "kept") == [
            (1, 5, False),
            (2, 3, False),
            (3, 3, True),
        ]
        assert collect_sorted_rows(reopened.entries(), "keeper.doc_id") == [
            (3,),
            (5,),
            (6,),
        ]
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, index.path, buckets=4)


def test_index_buckets_are_sorted_and_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    marked_df = mark_exact_duplicates(
        make_corpus(spark, [(doc_id, f"text {doc_id}") for doc_id in range(100)]), index
    )
    buckets = [
        pq.read_table(path)["digest"].to_pylist() for path in tmp_path.glob("*.parquet")
    ]
    assert len(buckets) == 4 and all(bucket == sorted(bucket) for bucket in buckets)

    plan = get_physical_plan(
        index.unseen(spark.createDataFrame(marked_df.select("digest").toArrow()))
    )
    assert re.search("SortMergeJoin .*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS), "kept", "keep_id"
    )
    deduped_df = drop_exact_duplicates(docs, DigestIndex.temporary(spark))
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(EDGE_CASE_ROWS[i] for i in (2, 3, 6, 8, 9, 10, 11))
    assert (
        drop_exact_duplicates(
            make_corpus(spark, []), DigestIndex.temporary(spark)
        ).collect()
        == []
    )
