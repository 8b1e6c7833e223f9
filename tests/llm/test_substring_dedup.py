"""Tests for line-level and passage-level deduplication."""

from pstats import Stats

import pytest
from pyspark.sql.functions import col, size, when

from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_from_texts,
    generate_text,
    read_stored_documents,
    with_conflicting_columns,
    split_words,
)
from wardlake.llm.queries import repeated_text_removal
from wardlake.llm.substring_dedup import UnitConfig, remove_duplicate_spans
from wardlake.session import defaults

NOTICE = "All rights are reserved by the publisher"


def remove_spans(text: str, spans) -> str:
    removed_positions = {
        position for span in spans for position in range(span.start, span.end)
    }
    return "".join(
        character
        for position, character in enumerate(text)
        if position not in removed_positions
    )


def test_keeps_first_occurrence_of_line_ignoring_case_and_whitespace(spark):
    texts = [
        f"{NOTICE}\nYes\n{NOTICE}",
        f"𐐀ß first\n  {NOTICE.upper().replace(' ', '  ')}\r\nYes",
        NOTICE,
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_spans(
            make_corpus_from_texts(spark, texts).repartition(3)
        ).collect()
    }
    assert [rows_by_id[doc_id].text for doc_id in range(3)] == [
        f"{NOTICE}\nYes",
        "𐐀ß first",
        "",
    ]
    assert [tuple(span) for span in rows_by_id[1].removed] == [(8, len(texts[1]), 8)]
    assert all(
        remove_spans(texts[doc_id], row.removed) == row.text
        for doc_id, row in rows_by_id.items()
    )


def test_removes_short_lines_after_first_occurrence(spark):
    texts = [
        "Menu\nAll rights reserved.",
        "first\nall rights reserved.",
        "MENU\nsecond\n\nthird\nsecond",
    ]
    deduplicated_df = remove_duplicate_spans(
        make_corpus_from_texts(spark, texts).repartition(3)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "first"),
        (2, "second\n\nthird"),
    ]


def test_deduplicates_paragraphs_by_custom_rank(spark):
    paragraph = "one two three\nfour five six"
    docs_df = make_corpus_from_texts(
        spark, [f"{paragraph}\n\nend", f"start\n \n{paragraph}", f"{paragraph}\nseven"]
    )
    deduplicated_df = remove_duplicate_spans(
        docs_df,
        UnitConfig("paragraph", passage_words=None),
        rank=when(col("doc_id") > 0, "first"),
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (0, "end"),
        (1, f"start\n \n{paragraph}"),
        (2, f"{paragraph}\nseven"),
    ]


def test_detects_inline_fifty_word_duplicates_and_preserves_surrounding_text(spark):
    passages = [generate_text(seed, 50) for seed in range(40)]
    texts = [
        f"{generate_text(100 + i, 30, 'XYZ')} {passages[i % 40]} {generate_text(200 + i, 9, 'XYZ')}"
        for i in range(80)
    ]
    for row in remove_duplicate_spans(make_corpus_from_texts(spark, texts)).collect():
        if row.doc_id < 40:
            assert (row.text, row.removed) == (texts[row.doc_id], [])
        else:
            (span,) = row.removed
            assert span.words >= 40
            assert (
                texts[row.doc_id][span.start : span.end].strip()
                in passages[row.doc_id - 40]
            )


def test_removes_entire_passage_when_first_occurrence_is_partial(spark):
    texts, expected = [], []
    for seed in range(20):
        passage = generate_text(seed, 50 + seed)
        partial_passage = " ".join(passage.split()[2:-2])
        texts += [
            f"A{seed} {partial_passage} B{seed}",
            f"C{seed} {passage} D{seed}",
            f"E{seed} {passage.upper()} F{seed}",
        ]
        expected.append((len(texts) - 1, f"E{seed} F{seed}"))
    actual = collect_sorted_rows(
        remove_duplicate_spans(make_corpus_from_texts(spark, texts).repartition(3)),
        "doc_id",
        "text",
    )
    assert set(expected) <= set(actual)
    assert all(text == texts[doc_id] for doc_id, text in actual if doc_id % 3 == 0)


def test_fully_removes_intra_document_and_periodic_duplicates(spark):
    passage = generate_text(1, 63)
    periodic_text = " ".join([generate_text(2, 30)] * 3)
    texts = [f"V {passage} W {passage} X", periodic_text, f"Y {periodic_text} Z"]
    text_by_id = dict(
        collect_sorted_rows(
            remove_duplicate_spans(make_corpus_from_texts(spark, texts).repartition(3)),
            "doc_id",
            "text",
        )
    )
    assert (text_by_id[0], text_by_id[2]) == (f"V {passage} W X", "Y Z")


def test_keeps_first_passage_of_periodic_text(spark):
    (row,) = remove_duplicate_spans(
        make_corpus_from_texts(spark, ["la " * 500])
    ).collect()
    assert 40 <= len(split_words(row.text)) < 100


def test_preserves_edge_case_rows_and_empties_only_later_duplicate(spark):
    deduplicated_df = remove_duplicate_spans(
        with_conflicting_columns(
            make_corpus(spark, EDGE_CASE_ROWS), "removed"
        ).repartition(3)
    )
    expected = [
        (doc_id, "" if doc_id == 5 else text, int(doc_id == 5), "mine")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", size("removed"), "digest"
    ) == sort_rows(expected)
    assert remove_duplicate_spans(make_corpus(spark, [])).collect() == []


def test_no_duplicate_lines_or_passages_remain_across_documents(spark, small_data):
    originals = {
        row["doc_id"]: row["text"] for row in read_stored_documents(small_data)
    }
    seen = set()
    for row in repeated_text_removal(spark, small_data).orderBy("doc_id").collect():
        original = originals.pop(row.doc_id)
        assert remove_spans(original, row.removed) == row.text
        assert row.removed_words == len(split_words(original)) - len(
            split_words(row.text)
        )

        def extract_dedup_units(text: str) -> set[tuple]:
            lines = (tuple(split_words(line)) for line in text.casefold().split("\n"))
            words = split_words(text.casefold())
            return {line for line in lines if line} | set(
                zip(*(words[offset:] for offset in range(50)))
            )

        assert not extract_dedup_units(row.text) & extract_dedup_units(original) & seen
        seen |= extract_dedup_units(original)
    assert not originals


def test_lines_and_passages_do_not_cross_document_boundaries(spark):
    words = generate_text(1, 70).split()
    texts = [" ".join(words[:35]), "", " \n", " ".join(words[35:]), " ".join(words)]
    deduplicated_df = remove_duplicate_spans(
        make_corpus_from_texts(spark, texts).coalesce(1)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(texts)
    )


def test_workers_make_fewer_python_calls_than_input_lines(spark, tmp_path):
    lines = [generate_text(seed, 12) for seed in range(10_000)]
    texts = [
        "\n".join(lines[start : start + 1000]) for start in range(0, len(lines), 1000)
    ]
    with defaults(spark, {"spark.sql.pyspark.udf.profiler": "perf"}):
        actual = collect_sorted_rows(
            remove_duplicate_spans(
                make_corpus_from_texts(spark, texts * 2).coalesce(1)
            ),
            "doc_id",
            "text",
        )
    spark.profile.dump(str(tmp_path))
    spark.profile.clear()
    assert actual == list(enumerate(texts + [""] * len(texts)))
    assert 0 < Stats(*map(str, tmp_path.iterdir())).total_calls < 2 * len(lines)


def test_rejects_invalid_unit_config():
    for settings in (
        {"kind": "page"},
        {"min_words": 0},
        {"passage_words": 10, "slack": 9},
    ):
        with pytest.raises(ValueError):
            UnitConfig(**settings)
