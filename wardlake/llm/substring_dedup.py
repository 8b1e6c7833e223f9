"""Hash-based deduplication of lines, paragraphs and passages across a corpus.

Each text is split into units, which are normalised (case folded, whitespace collapsed) and hashed to
128 bits. The earliest unit with each digest is kept, and the others are removed from their texts.

A passage pasted into the middle of a line changes that line's digest, so line matching would miss it.
Overlapping word n-grams are therefore also used as units. Their start positions are selected from the
content by winnowing (Schleimer, Wilkerson and Aiken, 2003), so every copy of a passage yields the
same units regardless of the surrounding text.

These n-grams may stop a few words short of a passage's boundaries. A second pass extends the outermost
n-grams and their copies one word at a time, and deduplicates the extended ranges in the same way.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wardlake.llm.corpus import (
    WHITESPACE,
    document_key,
    temp_column_name,
    sanitized_text,
)
from wardlake.llm.workers import make_arrow_udf, iter_chunks, distribute_package
from wardlake.session import defaults
from wardlake.storage.scratch import Scratch

SEPARATORS = {"line": re.compile(rb"\n"), "paragraph": re.compile(rb"\n[ \t\r]*\n")}

# Parallel arrays of start (inclusive) and stop (exclusive) word indices.
WordRanges = tuple[np.ndarray, np.ndarray]

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "words": pa.int32()})
)

# A materialized pass never rereads its shuffle files, so Spark can delete them before the next pass.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class TokenizedTexts:
    """The case-folded words of a batch of texts, indexed consecutively to allow vectorized operations.

    Text ``i`` holds the words from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(self, texts: list[str]):
        folded = [text.casefold().encode() + b" " for text in texts]
        self._folded = b"".join(folded)
        characters = np.frombuffer(self._folded, np.uint8).copy()
        keep_mask, self._starts, ends = _find_word_boundaries(characters)
        characters[ends], keep_mask[ends] = ord(" "), True
        self._joined = characters[keep_mask].tobytes()
        self._offsets = np.append(0, np.cumsum(ends - self._starts + 1))
        self.bounds = np.searchsorted(self._starts, np.cumsum([0, *map(len, folded)]))
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def __len__(self) -> int:
        return len(self._starts)

    def parts(self, separator: re.Pattern) -> WordRanges:
        """Split the texts on a whitespace pattern and return the word ranges, including empty ones."""
        split_offsets = np.fromiter(
            map(re.Match.start, separator.finditer(self._folded)), np.int64
        )
        bounds = np.sort(
            np.append(self.bounds, np.searchsorted(self._starts, split_offsets))
        )
        return bounds[:-1], bounds[1:]

    def checksums(self) -> np.ndarray:
        """Return the CRC-32 of every word, computed once per distinct word."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        vocabulary = words.dictionary.buffers()[2].to_pybytes().split()
        return np.fromiter(map(crc32, vocabulary), np.uint64)[words.indices.to_numpy()]

    def digests(self, first: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return a 128-bit digest of each word range."""
        digests = b"".join(map(xxh3_128_digest, self._spelled(first, stop)))
        return pa.Array.from_buffers(
            pa.binary(16), len(first), [None, pa.py_buffer(digests)]
        )

    def contexts(self, first: np.ndarray, stop: np.ndarray, margin: int) -> np.ndarray:
        """Return a 64-bit hash of each range plus up to ``margin`` words of the same text on either side."""
        text_indices = self.text_of[first]
        start = np.maximum(first - margin, self.bounds[text_indices])
        end = np.minimum(stop + margin, self.bounds[text_indices + 1])
        digests = map(
            xxh3_64_intdigest, self._spelled(start, end), (first - start).tolist()
        )
        return np.fromiter(digests, np.uint64).view(np.int64)

    def _spelled(self, first: np.ndarray, stop: np.ndarray) -> Iterator[bytes]:
        slices = map(
            slice, self._offsets[first].tolist(), (self._offsets[stop] - 1).tolist()
        )
        return map(self._joined.__getitem__, slices)


@dataclass(frozen=True)
class UnitConfig:
    """Configuration for splitting a text into deduplication units.

    ``kind`` is ``line`` or ``paragraph``; those with fewer than ``min_words`` words are skipped.
    Any duplicate passage of at least ``passage_words`` words is detected in full, even inside a line;
    None disables passage detection. Passages up to ``slack`` words shorter may also be detected.
    A smaller ``slack`` produces more units to shuffle.
    """

    kind: str = "line"
    min_words: int = 1
    passage_words: int | None = 50
    slack: int = 10

    def __post_init__(self):
        if self.kind not in SEPARATORS or self.min_words < 1:
            raise ValueError(
                f"a unit is one of {sorted(SEPARATORS)} and has at least one word"
            )
        if (
            self.passage_words is not None
            and not 0 <= self.slack <= self.passage_words - 3
        ):
            raise ValueError("slack must leave at least three words of a passage")

    def of(self, words: TokenizedTexts) -> WordRanges:
        """Return the word ranges of all units, sorted by start index."""
        first, stop = words.parts(SEPARATORS[self.kind])
        has_min_words = stop - first >= self.min_words
        first = first[has_min_words]
        stop = stop[has_min_words]
        if self.passage_words is None or len(words) < self.passage_words:
            return first, stop
        ngram_starts = self._winnow(words)
        return _sort_unique_ranges(
            np.append(first, ngram_starts),
            np.append(stop, ngram_starts + self.passage_words - self.slack),
        )

    def contexts(
        self, words: TokenizedTexts, first: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Hash each unit with the words it could be extended by; return zero for units that are never extended."""
        contexts = np.zeros(len(first), np.int64)
        if self.passage_words is not None and self.slack:
            is_ngram = stop - first == self.passage_words - self.slack
            contexts[is_ngram] = words.contexts(
                first[is_ngram], stop[is_ngram], self.slack
            )
        return contexts

    def _winnow(self, words: TokenizedTexts) -> np.ndarray:
        hashes = words.checksums()
        indices = np.arange(len(words))
        trigram_hashes = (
            (hashes[:-2] * _HASH_MULTIPLIER + hashes[1:-1]) * _HASH_MULTIPLIER
            + hashes[2:]
        ) * _HASH_MULTIPLIER
        passage_starts = indices[
            indices + self.passage_words <= words.bounds[words.text_of + 1]
        ]
        ngram_starts = (
            passage_starts
            + sliding_window_view(trigram_hashes, self.slack + 1).argmin(axis=1)[
                passage_starts
            ]
        )
        return ngram_starts[np.diff(ngram_starts, prepend=-1) > 0]


def find_duplicate_units(
    docs: DataFrame, unit_config: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Return the ``document`` key, ``first`` word and exclusive ``stop`` of every unit that duplicates an earlier one.

    Occurrences are ordered by ``rank`` (nulls last), then id, then offset. Each extended n-gram is
    compared with its earliest occurrence in every context, because the first occurrence overall may
    contain less of the passage than a later one.
    """
    spark = docs.sparkSession
    span_cols = ("place.document", "first", "stop")
    distribute_package(spark)
    rank = lit(0) if rank is None else rank
    sort_key = struct(
        rank.isNull().alias("unranked"),
        rank.alias("rank"),
        document_key().alias("document"),
    )
    texts = docs.select(sort_key.alias("place"), sanitized_text().alias("text"))
    occurrences = _find_duplicate_occurrences(texts, unit_config, unit_config.of)
    if unit_config.passage_words is None or not unit_config.slack:
        return occurrences.filter("repeated").select(*span_cols)

    scratch = Scratch(spark)
    with defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        occurrences = scratch.save(occurrences)
        extensions = scratch.save(
            _extend_duplicate_ranges(
                occurrences.filter("repeated").select(*span_cols, "unit"), unit_config
            )
        )
        originals = (
            occurrences.filter(
                col("stop") - col("first")
                == unit_config.passage_words - unit_config.slack
            )
            .groupBy("unit", "context")
            .agg(F.min(struct("place", "first", "stop")).alias("earliest"))
            .select(
                "unit", "earliest.place.document", "earliest.first", "earliest.stop"
            )
            .join(
                scratch.save(extensions.select("unit", "before", "after").distinct()),
                "unit",
            )
        )
        extended_range = array(col("first") - col("before"), col("stop") + col("after"))
        ranges_by_doc = (
            extensions.unionByName(originals)
            .groupBy("document")
            .agg(collect_set(extended_range).alias("ranges"))
        )
        affected_texts = texts.join(
            ranges_by_doc, col("place.document") == col("document")
        ).drop("document")
        extended_duplicates = scratch.save(
            _find_duplicate_occurrences(
                affected_texts, unit_config, _select_valid_ranges
            )
            .filter("repeated")
            .select(*span_cols)
        )
    return occurrences.filter("repeated").select(*span_cols).union(extended_duplicates)


def remove_duplicate_spans(
    docs: DataFrame, unit_config: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove duplicate spans from ``text`` and list them in ``removed``, keeping every row.

    Each removed span has a ``start`` and an exclusive ``end`` in code points of the original text,
    and a ``words`` count. Deleting the spans from the original gives the new text. A text without
    duplicates, including a null or empty one, is unchanged and has no spans; an exact duplicate of
    another ends up empty or nearly empty. ``rank`` must be the same for all rows of a document.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    result_col = temp_column_name()
    duplicate_spans = (
        find_duplicate_units(docs, unit_config, rank)
        .groupBy(col("document").alias(key_col))
        .agg(sort_array(collect_list(array("first", "stop"))).alias(spans_col))
    )
    spans_type = "array<struct<start int, end int, words int>>"
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession, _remove_spans_batch, f"text string, removed {spans_type}"
    )
    text_if_affected = when(col(spans_col).isNotNull(), sanitized_text())
    return (
        docs.withColumn(key_col, document_key())
        .join(duplicate_spans, key_col, "left")
        .withColumn(
            result_col,
            remove_spans_udf(
                struct(text_if_affected.alias("text"), col(spans_col).alias("spans"))
            ),
        )
        .withColumns(
            {
                "text": coalesce(col(result_col)["text"], "text"),
                "removed": col(result_col)["removed"],
            }
        )
        .drop(key_col, spans_col, result_col)
    )


def _find_word_boundaries(
    characters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of non-whitespace bytes, and the start and exclusive end offset of each word."""
    in_word = (characters != ord(" ")) & (
        (characters < ord("\t")) | (characters > ord("\r"))
    )
    padded = np.concatenate(([False], in_word, [False]))
    starts, ends = np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).T.copy()
    return in_word, starts, ends


def _sort_unique_ranges(first: np.ndarray, stop: np.ndarray) -> WordRanges:
    """Deduplicate word ranges and sort them by start index, then stop index."""
    keys = np.sort(first << 32 | stop)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> 32, keys & 0xFFFFFFFF


def _flatten_pairs(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of integer pairs into one array, and return it with the length of each list."""
    return (
        lists.flatten().flatten().to_numpy().reshape(-1, 2),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


def _select_valid_ranges(words: TokenizedTexts, ranges: pa.ListArray) -> WordRanges:
    """Convert per-text ranges to batch word indices, dropping any that exceed their text's bounds."""
    pairs, counts = _flatten_pairs(ranges)
    start = np.repeat(words.bounds[:-1], counts)
    end = np.repeat(words.bounds[1:], counts)
    first, stop = pairs.T + start
    in_bounds = (first >= start) & (stop <= end)
    return _sort_unique_ranges(first[in_bounds], stop[in_bounds])


def _flag_duplicate_ranges(
    digests: pa.Array, first: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For sorted ranges, flag whether each duplicates an earlier one, and whether any range with its digest does."""
    group_ids = digests.dictionary_encode().indices.to_numpy()
    earliest_indices = np.unique(group_ids, return_index=True)[1]
    # In periodic text a unit may overlap its first occurrence; the two are then kept or removed together.
    is_duplicate = first >= stop[earliest_indices][group_ids]
    return is_duplicate, np.bincount(group_ids, is_duplicate)[group_ids] > 0


def _find_duplicate_occurrences(
    texts: DataFrame, unit_config: UnitConfig, get_ranges: Callable[..., WordRanges]
) -> DataFrame:
    """Return the occurrences of duplicated units, flagging all but the earliest as ``repeated``.

    ``get_ranges`` receives a chunk's words and its columns after ``text``. Each task reads its documents in
    ``place`` order and flags duplicates within a chunk locally. Those are salted to avoid skew, so a line found
    in every document adds one row per chunk to its window partition. ``unit`` is a short hash used as a join key.
    """

    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sort_keys = chunk["place"].to_pylist()
            chunk = chunk.filter(
                [
                    key != previous
                    for key, previous in zip(sort_keys, [None, *sort_keys])
                ]
            )
            words = TokenizedTexts(chunk["text"].to_pylist())
            first, stop = get_ranges(words, *chunk.columns[2:])
            if len(first):
                row_indices = words.text_of[first]
                digests = words.digests(first, stop)
                is_local_duplicate, has_local_duplicates = _flag_duplicate_ranges(
                    digests, first, stop
                )
                # Shuffle the digest as two longs, which Spark sorts and compares faster than binary.
                digest_prefix, digest_suffix = (
                    np.frombuffer(digests.buffers()[1], np.int64).reshape(-1, 2).T
                )
                yield pa.record_batch(
                    {
                        "place": chunk["place"].take(row_indices),
                        "first": pa.array(
                            first - words.bounds[row_indices], pa.int32()
                        ),
                        "stop": pa.array(stop - words.bounds[row_indices], pa.int32()),
                        "unit": digest_prefix,
                        "rest": digest_suffix,
                        "context": unit_config.contexts(words, first, stop),
                        "settled": is_local_duplicate,
                        "copied": has_local_duplicates,
                    }
                )

    sort_key_type = texts.schema["place"].dataType.simpleString()
    occurrences = texts.sortWithinPartitions("place").mapInArrow(
        extract_units,
        f"place {sort_key_type}, first int, stop int, unit long, rest long, context long, settled boolean, copied boolean",
    )
    digest_window = Window.partitionBy("unit", "rest", "salt").orderBy("place")
    duplicate_flags = {
        "repeated": col("salt").isNotNull() | (F.rank().over(digest_window) > 1),
        "copied": col("copied") | lead("first").over(digest_window).isNotNull(),
    }
    return (
        occurrences.withColumn("salt", when(col("settled"), F.hash("place", "first")))
        .withColumns(duplicate_flags)
        .filter(col("repeated") | col("copied"))
        .select("place", "first", "stop", "unit", "context", "repeated")
    )


def _extend_duplicate_ranges(
    duplicates: DataFrame, unit_config: UnitConfig
) -> DataFrame:
    """Generate the n-gram extensions, in words ``before`` or ``after``, that reach a word not yet removed.

    Every window of ``passage_words`` words contains a winnowed n-gram, so ``slack`` extra words are enough.
    """
    first = col("first")
    stop = col("stop")
    extra_words = col("more")
    doc_window = Window.partitionBy("document").orderBy(first, stop)
    previous_max_stop = F.max(stop).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_ngrams = (
        duplicates.withColumn(
            "opening", when(first > coalesce(previous_max_stop, lit(-1)), first)
        )
        .withColumn("gone_from", F.max("opening").over(doc_window))
        .withColumn(
            "gone_until", F.max(stop).over(Window.partitionBy("document", "gone_from"))
        )
        .filter(stop - first == unit_config.passage_words - unit_config.slack)
        .filter(
            (first - unit_config.slack < col("gone_from"))
            | (stop + unit_config.slack > col("gone_until"))
        )
        .withColumn("more", explode(sequence(lit(1), lit(unit_config.slack))))
    )

    def build_extension(condition: Column, before: Column, after: Column) -> Column:
        return when(condition, struct(before.alias("before"), after.alias("after")))

    left_extension = build_extension(
        (first - extra_words).between(0, col("gone_from") - 1), extra_words, lit(0)
    )
    right_extension = build_extension(
        stop + extra_words > col("gone_until"), lit(0), extra_words
    )
    return boundary_ngrams.select(
        *duplicates.columns, inline(array(left_extension, right_extension))
    ).dropna(subset="before")


def _remove_spans_batch(rows: pa.StructArray) -> pa.StructArray:
    spans, counts = _flatten_pairs(rows.field("spans"))
    texts_with_spans = zip(
        rows.field("text").to_pylist(), np.split(spans, np.cumsum(counts))
    )
    results = [
        _remove_spans(text, *text_spans.T) if len(text_spans) else (None, [])
        for text, text_spans in texts_with_spans
    ]
    return pa.array(results, pa.struct({"text": pa.string(), "removed": _SPANS_TYPE}))


def _remove_spans(
    text: str, first: np.ndarray, stop: np.ndarray
) -> tuple[str, list[tuple[int, int, int]]]:
    """Merge overlapping or adjacent word spans, and delete each with the adjoining whitespace that has fewer newlines."""
    _, starts, ends = _find_word_boundaries(
        np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    )
    running_max_stop = np.maximum.accumulate(stop)
    is_boundary = np.concatenate(([True], first[1:] > running_max_stop[:-1], [True]))
    merged_spans = list(
        zip(
            starts[first[is_boundary[:-1]]].tolist(),
            ends[running_max_stop[is_boundary[1:]] - 1].tolist(),
        )
    )

    output_parts, removed_spans, position = [], [], 0
    for (start, end), (next_start, _) in zip(
        merged_spans, [*merged_spans[1:], (len(text), None)]
    ):
        before = text[position:start]
        after = text[end:next_start]
        gap_before = before[len(before.rstrip(WHITESPACE)) :]
        gap_after = after[: len(after) - len(after.lstrip(WHITESPACE))]
        at_text_start = len(gap_before) == start
        at_text_end = end + len(gap_after) == len(text)
        if not at_text_start and (
            at_text_end or gap_before.count("\n") < gap_after.count("\n")
        ):
            start -= len(gap_before)
        else:
            end += len(gap_after)
        output_parts.append(text[position:start])
        removed_spans.append((start, end, len(text[start:end].encode().split())))
        position = end
    return "".join([*output_parts, text[position:]]), removed_spans
