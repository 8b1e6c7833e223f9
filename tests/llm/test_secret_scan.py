"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import hashlib
import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import sort_rows, collect_sorted_rows, sha
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_from_texts,
    read_stored_documents,
    with_conflicting_columns,
)
from wardlake.llm.queries import secret_spans
from wardlake.llm.secret_scan import (
    BASE58,
    BASE62,
    GENERIC_RULES,
    SecretScanner,
    find_secrets,
    mask_secrets,
)

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "passwd",
        "secret",
        "secretoken",
        "api_key",
        "APIKEY",
        "to\N{KELVIN SIGN}en",
        "ſecret",
    ),
    *(
        ":",
        "=",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "𐐀",
        "abc",
        "x.y-z",
        "AKIA",
        "akia",
        "ABCDEFGH",
        "0123456789ab",
        "F",
    ),
]


def reference_scan(text: str) -> list[tuple[str, int, int]]:
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in patterns.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def written(value: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[value // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_prefiltered_scan_matches_reference_scan(text):
    assert SecretScanner(GENERIC_RULES).spans(text) == reference_scan(text)


def test_match_below_min_length_still_consumes_input():
    assert (
        SecretScanner().spans("token:token:abcdefg")
        == reference_scan("token:token:abcdefg")
        == []
    )


def test_detects_tokens_only_with_valid_checksum():
    body = "MadeUpForTheTest".ljust(30, "X")
    key = bytes.fromhex("0488ade4") + bytes(9) + b"made up for the test".ljust(65, b"!")
    checksum = hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    tokens = {
        "github_token": f"ghp_{body}{written(zlib.crc32(body.encode()), BASE62, 6)}",
        "npm_token": f"npm_{body}{written(zlib.crc32(body.encode()), BASE62, 6)}",
        "wallet_key": written(int.from_bytes(key + checksum, "big"), BASE58, 111),
        "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    for kind, token in tokens.items():
        assert SecretScanner().spans(f"é {token}.") == [(kind, 2, 2 + len(token))]
        assert SecretScanner().spans(f"{token[:20]}2{token[21:]}") == []


def test_masks_overlapping_spans_once_at_end_of_long_text(spark):
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{'MadeUp' * 12}\n-----END RSA PRIVATE KEY-----"
    docs_df = make_corpus_from_texts(
        spark, [f"{LONG_TEXT} token = {'ab' * 15}; {pem_block}!", None, "nothing here"]
    )
    assert collect_sorted_rows(
        mask_secrets(docs_df), "doc_id", "text", "secrets.kind"
    ) == [
        (0, f"{LONG_TEXT} [SECRET]; [SECRET]!", ["assign", "hex", "private_key"]),
        (1, None, []),
        (2, "nothing here", []),
    ]


def test_preserves_edge_case_rows_without_false_positives(spark):
    result_df = find_secrets(
        with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS), "secrets")
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "secrets") == sort_rows(
        (*row[:2], []) for row in EDGE_CASE_ROWS
    )
    assert find_secrets(make_corpus(spark, [])).collect() == []


def test_report_matches_reference_scan_of_corpus(spark, medium_data):
    def build_expected_row(row: dict) -> tuple:
        spans = reference_scan(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return row["doc_id"], *counts, sha(serialized_spans), serialized_spans

    report_rows = collect_sorted_rows(secret_spans(spark, medium_data))
    assert report_rows == sorted(
        map(build_expected_row, read_stored_documents(medium_data))
    )
    assert any(row[-1] for row in report_rows)
