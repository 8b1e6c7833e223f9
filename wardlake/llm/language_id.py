"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, HeLI, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its longest known character n-grams,
backing off as far as unigrams. The predicted language is the one with the highest mean word score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    log10,
    pmod,
    struct,
    when,
)

from wardlake.llm.corpus import (
    bounded_sample,
    deterministic_uniform,
    sanitized_text,
    with_struct_fields,
)
from wardlake.llm.counting import count_items, flatten_string_lists, is_short_item
from wardlake.llm.workers import make_arrow_udf
from wardlake.storage.scratch import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# A feature missing from a language is scored as if its relative frequency were 10 ** -PENALTY.
PENALTY = 7.0

# The lowest three bits of an n-gram's hash encode its length.
_LENGTHS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """The languages, most common first, and each word's or n-gram's per-language gain over the penalty score."""

    languages: list[str]
    words: pa.Table
    grams: pa.Table
    longest_gram: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 20_000,
        max_features: int = 100_000,
        max_ngram_length: int = 5,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns of a sample of the labelled rows.

        The sample has up to ``max_documents`` documents, balanced across languages where the data
        allows. Each language retains the words, and the n-grams of each length, whose relative
        frequency exceeds ``1 / max_features``. This bounds the size of the model, which is broadcast;
        other words back off to n-grams.
        """
        if not 0 < max_ngram_length < _LENGTHS:
            raise ValueError(f"longest_gram must lie between 1 and {_LENGTHS - 1}")
        labelled_df = docs.select("doc_id", "text", col("lang").cast("string")).filter(
            col("lang").isNotNull()
        )
        lang_counts = (
            labelled_df.groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = [lang for lang, _ in lang_counts]
        total = sum(count for _, count in lang_counts)
        lang_fraction = coalesce(
            *(when(col("lang") == lang, count / total) for lang, count in lang_counts),
            lit(1.0),
        )
        sample_df = bounded_sample(
            labelled_df,
            max_documents,
            deterministic_uniform(seed, "doc_id") * lang_fraction,
        )

        with Scratch(docs.sparkSession) as scratch:
            word_counts_df = scratch.save(
                count_items(sample_df, _split_words, "string", ["lang"])
            )
            word_texts_df = word_counts_df.withColumnRenamed("item", "text")
            splitter = partial(_hash_ngrams, lengths=range(1, max_ngram_length + 1))
            ngram_counts_df = scratch.save(
                count_items(word_texts_df, splitter, "bigint", ["lang"], col("count"))
            )
            return cls(
                languages,
                _compute_feature_gains(
                    word_counts_df.filter(is_short_item()),
                    lit(0),
                    languages,
                    max_features,
                ),
                _compute_feature_gains(
                    ngram_counts_df,
                    pmod("item", lit(_LENGTHS)),
                    languages,
                    max_features,
                ),
                max_ngram_length,
            )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        words, text_indices = _split_words(texts)
        encoded_words = words.dictionary_encode()
        scores = self._word_scores(encoded_words.dictionary)
        word_ids = encoded_words.indices.to_numpy()
        totals = np.stack(
            [
                np.bincount(text_indices, lang_scores[word_ids], len(texts))
                for lang_scores in scores.T
            ],
            axis=1,
        )
        # Words within a text are strongly correlated, so divide by the square root of the word count.
        scaled_scores = (
            totals
            / np.sqrt(np.maximum(np.bincount(text_indices, minlength=len(texts)), 1))[
                :, None
            ]
        )
        confidence = 1 / (
            10.0 ** (scaled_scores - scaled_scores.max(axis=1, keepdims=True))
        ).sum(axis=1)

        is_classifiable = pc.and_(
            pc.match_substring_regex(texts, r"\pL"), bool(self.languages)
        )
        predictions = pa.array(self.languages or [UNDETERMINED]).take(
            scaled_scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [
                pc.if_else(is_classifiable, predictions, UNDETERMINED),
                pc.if_else(is_classifiable, confidence, 0.0),
            ],
            ["lang_pred", "score"],
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores, found = self._mean_gains(
            self.words, words, np.arange(len(words)), len(words)
        )
        oov_indices = np.flatnonzero(~found)
        for length in range(self.longest_gram, 0, -1):
            ngrams, word_indices = _hash_ngrams(words.take(oov_indices), [length])
            scores[oov_indices], found = self._mean_gains(
                self.grams, ngrams, word_indices, len(oov_indices)
            )
            oov_indices = oov_indices[~found]
        return scores

    def _mean_gains(
        self,
        table: pa.Table,
        features: pa.Array,
        word_indices: np.ndarray,
        num_words: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gain per language over its known features, and a mask of words that have any."""
        feature_indices = pc.index_in(features, table["item"])
        num_languages = max(len(self.languages), 1)
        word_indices = word_indices[
            feature_indices.is_valid().to_numpy(zero_copy_only=False)
        ]
        entries = table["gains"].take(feature_indices.drop_null()).combine_chunks()
        lang_indices, gains = (
            field.to_numpy() for field in entries.flatten().flatten()
        )
        flat_indices = (
            word_indices[pc.list_parent_indices(entries).to_numpy()] * num_languages
            + lang_indices
        )
        match_counts = np.bincount(word_indices, minlength=num_words)
        return (
            np.bincount(flat_indices, gains, num_words * num_languages).reshape(
                num_words, num_languages
            )
            / np.maximum(match_counts, 1)[:, None],
            match_counts > 0,
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1 to each row, based only on its text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties, such as for an unknown script, go to the language with the most training rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, predict_udf(sanitized_text()))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return flatten_string_lists(
        pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    )


def _hash_ngrams(
    words: pa.Array, lengths: Sequence[int]
) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-gram hashes of space-padded words and the source word index of each."""
    code_points = np.frombuffer(
        "".join(f" {word} " for word in words.to_pylist()).encode("utf-32-le"),
        np.uint32,
    )
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
    )
    hashes, ngram_word_indices = [], []
    for length in lengths:
        within_word = (
            word_indices[: max(len(word_indices) - length + 1, 0)]
            == word_indices[length - 1 :]
        )
        starts = np.flatnonzero(within_word if length > 1 else code_points != ord(" "))
        hash_state = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hash_state = (hash_state + code_points[starts + offset]) * _HASH_MULTIPLIER
        hashes.append((hash_state.view(np.int64) & -_LENGTHS) | length)
        ngram_word_indices.append(word_indices[starts])
    return pa.array(np.concatenate(hashes)), np.concatenate(ngram_word_indices)


def _compute_feature_gains(
    counts_df: DataFrame, feature_type: Column, languages: list[str], max_features: int
) -> pa.Table:
    """Return the ``gains`` of each frequent ``item``, normalising counts per language and ``feature_type``."""
    counts_df = counts_df.withColumn("kind", feature_type)
    totals_df = counts_df.groupBy("lang", "kind").agg(F.sum("count").alias("total"))
    lang_index = (
        array_position(array(*map(lit, languages)).cast("array<string>"), col("lang"))
        - 1
    )
    gain = greatest(log10(col("count") / col("total")) + PENALTY, lit(0.0))
    return (
        counts_df.join(broadcast(totals_df), ["lang", "kind"])
        .filter(col("count") > col("total") / max_features)
        .groupBy("item")
        .agg(
            collect_list(
                struct(lang_index.alias("language"), gain.alias("gain"))
            ).alias("gains")
        )
        .toArrow()
        .combine_chunks()
    )
