"""Byte-level BPE encoding and decoding of a corpus, matching tiktoken's token IDs for the same ranks.

Text is pre-tokenized into pieces with a regex, and each piece is encoded using its prefix table.
Only the rank file is broadcast, and no shuffle is needed.

Unicode letter classification depends on the installed ``regex`` package. A recently added character
that only one of ``regex`` and tiktoken supports may be split differently, but still decodes losslessly.
"""

import os
from array import array
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import accumulate
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from wardlake.llm.corpus import sanitized_text, with_struct_fields
from wardlake.llm.prefix_table import PrefixTable, Vocabulary
from wardlake.llm.workers import make_arrow_udf

# The split pattern published with the GPT-2 vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Limits for the per-worker token ID cache: number of pieces, and piece length in characters.
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 40


class Tokenizer:
    """BPE tokenizer loaded from a rank file, by default ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``.

    The file only needs to be readable on the driver. Special tokens are not supported; their
    strings are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_path: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        if rank_path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "pass rank_path, or set TOKENIZER_DIR to the folder of the rank files"
            )
        path = Path(rank_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        self._spark, self._pattern = spark, pattern
        self._rank_file = spark.sparkContext.broadcast(path.read_bytes())

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column. Null or empty text produces an empty array."""
        return docs.withColumn(
            "token_ids", self._function(Codec.encode, "array<int>")(sanitized_text())
        )

    def decode(self, docs: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, which is null if any ID is null or unknown."""
        return docs.withColumn(
            "decoded",
            self._function(Codec.decode, "binary")(col("token_ids").cast("array<int>")),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` using a single Python worker per task."""
        return with_struct_fields(
            docs,
            self._function(Codec.round_trip, "token_ids array<int>, decoded binary")(
                sanitized_text()
            ),
        )

    def reencode(self, docs: DataFrame) -> DataFrame:
        """Incrementally update ``token_ids`` after ``text`` has been appended to or edited.

        Only the pieces from the first change to the last are re-encoded, and the result matches
        ``encode``. Existing IDs must come from this tokenizer; rows with null IDs are fully encoded.
        """
        text_and_ids = struct(
            sanitized_text().alias("text"),
            col("token_ids").cast("array<int>").alias("token_ids"),
        )
        return docs.withColumn(
            "token_ids", self._function(Codec.reencode, "array<int>")(text_and_ids)
        )

    def _function(
        self, method: Callable, return_type: str
    ) -> Callable[[Column], Column]:
        """Wrap a ``Codec`` method as an Arrow UDF. Each worker builds its codec once."""
        rank_file = self._rank_file
        pattern = self._pattern
        return make_arrow_udf(
            self._spark,
            lambda batch: method(_get_codec(rank_file.value, pattern), batch),
            return_type,
        )


class Codec:
    """Worker-side tokenizer implementation that operates on Arrow arrays."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self._vocabulary = Vocabulary(rank_file)
        self._split = regex.compile(pattern).findall
        self._packed_ids = _PackedIdCache(self._vocabulary).__getitem__
        self._tokens = pa.array(list(self._vocabulary.spellings), pa.int32())
        self._bytes = pa.array(
            [
                token_str.encode("latin-1")
                for token_str in self._vocabulary.spellings.values()
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids_of(self._split(text)) for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        token_bytes = self._bytes.take(pc.index_in(token_ids.flatten(), self._tokens))
        offsets = np.append(
            0, np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=token_ids.is_null()),
            b"",
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        token_ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, self.decode(token_ids)], ["token_ids", "decoded"]
        )

    def reencode(self, batch: pa.StructArray) -> pa.ListArray:
        texts = batch.field("text")
        token_ids = batch.field("token_ids")
        edits = zip(
            texts.to_pylist(), self.decode(token_ids).to_pylist(), token_ids.to_pylist()
        )
        return pa.array(
            [self._edited_ids(*edit) for edit in edits], pa.list_(pa.int32())
        )

    def _ids_of(self, pieces: Sequence[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._packed_ids, pieces)), np.int32)

    def _edited_ids(
        self, text: str, old_bytes: bytes | None, old_ids: list[int]
    ) -> list[int]:
        new_pieces = self._split(text)
        if old_bytes is None:
            return self._ids_of(new_pieces).tolist()
        old_pieces = self._split(old_bytes.decode(errors="surrogateescape"))
        prefix = commonprefix([old_pieces, new_pieces])
        reversed_suffix = commonprefix(
            [old_pieces[len(prefix) :][::-1], new_pieces[len(prefix) :][::-1]]
        )
        byte_offsets = list(
            accumulate(
                (len(self._vocabulary.spellings[token_id]) for token_id in old_ids),
                initial=0,
            )
        )
        edit_start = bisect_left(byte_offsets, len("".join(prefix).encode()))
        edit_end = bisect_left(
            byte_offsets, len(old_bytes) - len("".join(reversed_suffix).encode())
        )
        return (
            old_ids[:edit_start]
            + self._ids_of(
                new_pieces[len(prefix) : len(new_pieces) - len(reversed_suffix)]
            ).tolist()
            + old_ids[edit_end:]
        )


class _PackedIdCache(dict):
    """Lazily populated cache mapping each piece to its packed token IDs. Cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array(
            "i", PrefixTable(self._vocabulary, piece.encode()).ids()
        ).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids


@lru_cache(maxsize=2)
def _get_codec(rank_file: bytes, pattern: str) -> Codec:
    return Codec(rank_file, pattern)
