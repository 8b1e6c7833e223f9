"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import os
import unicodedata
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat_ws, lit

from tests.builders import sort_rows, collect_sorted_rows, sha
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    read_stored_documents,
    with_conflicting_columns,
)
from wardlake.llm.bpe import DEFAULT_RANK_FILE, SPLIT_PATTERN, Codec, Tokenizer
from wardlake.llm.prefix_table import PrefixTable, Vocabulary
from wardlake.llm.queries import token_digests

FRAGMENTS = [
    *"ae0=-.' \n\t\x1c\x85\xa0é日𐐀😀",
    "the",
    "ing",
    "aaa",
    "'ll",
    "  ",
    "\r\n",
    "<|endoftext|>",
    "ÃÂ" * 9,
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
property_test_settings = settings(max_examples=300, deadline=None, database=None)


@cache
def rank_file(name: str = DEFAULT_RANK_FILE) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@cache
def library(name: str = DEFAULT_RANK_FILE, pattern: str = SPLIT_PATTERN):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file(name).splitlines())
    }
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@cache
def codec(name: str = DEFAULT_RANK_FILE) -> Codec:
    return Codec(rank_file(name))


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary(rank_file())


@pytest.mark.parametrize("name", [DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@property_test_settings
@given(text=texts | st.text())
def test_encoding_matches_tiktoken_and_round_trips(name, text):
    (result,) = codec(name).round_trip(pa.array([text])).to_pylist()
    assert result == {"token_ids": library(name)(text), "decoded": text.encode()}


def test_assigned_unicode_characters_split_like_tiktoken():
    characters = map(chr, range(0x34000))
    text = "".join(
        f"{char}'s"
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs")
    )
    assert codec().encode(pa.array([text]))[0].as_py() == library()(text)


def test_long_pieces_are_encoded_without_chunking():
    for text in (
        "a" * 30_001,
        " " * 20_000 + "x",
        generate_text(1, 8000).replace(" ", ""),
    ):
        assert codec().encode(pa.array([text]))[0].as_py() == library()(text)


@property_test_settings
@given(st.lists(texts, min_size=1, max_size=4))
def test_prefix_table_append_matches_full_encoding(parts):
    table, full_text = PrefixTable(vocabulary()), ""
    for part in parts:
        table.append(part.encode())
        full_text += part
        assert table.ids() == library(pattern=r"[\s\S]+")(full_text)


@property_test_settings
@given(texts, texts, texts, texts)
def test_incremental_edit_matches_full_encoding(prefix, old, new, suffix):
    suffix *= 8
    table = PrefixTable(vocabulary(), (prefix + old + suffix).encode())
    start = len(prefix.encode())
    table.replace(start, start + len(old.encode()), new.encode())
    assert table.ids() == library(pattern=r"[\s\S]+")(prefix + new + suffix)

    row = {"text": prefix + new + suffix, "token_ids": library()(prefix + old + suffix)}
    edited = pa.array(
        [row], pa.struct({"text": pa.string(), "token_ids": pa.list_(pa.int32())})
    )
    assert codec().reencode(edited)[0].as_py() == library()(row["text"])


def test_edit_recomputes_only_nearby_entries():
    table = PrefixTable(vocabulary(), generate_text(2, 5000).encode())
    assert table.replace(1000, 1003, b"edit") < 2 * vocabulary().longest


def test_token_unreachable_by_merges_only_matches_whole_piece():
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    vocab = Vocabulary(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    assert [PrefixTable(vocab, piece).ids() for piece in (b"abc", b"abcd")] == [
        [256],
        list(b"abcd"),
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary(b"YQ== 0")


def test_encodes_reencodes_and_decodes_edge_case_rows(spark):
    tokenizer = Tokenizer(spark)
    encoded_df = tokenizer.encode(
        with_conflicting_columns(
            make_corpus(spark, EDGE_CASE_ROWS), "token_ids", "decoded"
        )
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == sort_rows(
        (row[0], library()(row[1] or "")) for row in EDGE_CASE_ROWS
    )

    decoded_df = tokenizer.decode(
        tokenizer.reencode(
            encoded_df.withColumn("text", concat_ws("", "text", lit("s more")))
        )
    )
    expected = [f"{row[1] or ''}s more" for row in EDGE_CASE_ROWS]
    assert collect_sorted_rows(decoded_df, "token_ids", "decoded") == sort_rows(
        (library()(text), text.encode()) for text in expected
    )
    assert tokenizer.round_trip(make_corpus(spark, [])).collect() == []


def test_null_or_unknown_ids_decode_to_null():
    ids = pa.array([[0], None, [1, None], [-1], [10**6], [], [2]], pa.list_(pa.int32()))
    assert codec().decode(ids[1:]).to_pylist() == [None, None, None, None, b"", b"#"]


def test_token_digests_match_tiktoken(spark, small_data):
    def build_expected_row(row: dict) -> tuple:
        ids = library()(row["text"])
        return row["doc_id"], len(ids), sha(" ".join(map(str, ids))), sha(row["text"])

    assert collect_sorted_rows(token_digests(spark, small_data)) == sorted(
        map(build_expected_row, read_stored_documents(small_data))
    )
