"""Text metrics as column expressions. Each is computed per row, without a shuffle."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    flatten,
    length,
    lit,
    octet_length,
    rlike,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardlake.llm.corpus import WHITESPACE, remove_characters, words

SYMBOLS = "#*$%&|<>"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it at each reference in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def symbol_count(text: Column) -> Column:
    return octet_length(text) - octet_length(remove_characters(text, SYMBOLS))


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain a non-whitespace character, without trimming them."""
    return F.filter(
        split(text, "\n"), lambda line: rlike(line, lit(f"[^{WHITESPACE}]"))
    )


def duplicate_count(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def total_length(strings: Column) -> Column:
    return length(array_join(strings, ""))


def repeated_word_count(tokens: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once, including its first occurrence.

    Sorting makes equal n-grams adjacent, which takes O(n log n) time and avoids hash collisions.
    """
    num_ngrams = size(tokens) - ngram_size + 1
    word_fields = [f"word_{offset}" for offset in range(ngram_size)]
    shifted = [
        F.slice(tokens, offset + 1, num_ngrams).alias(name)
        for offset, name in enumerate(word_fields)
    ]

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            return reduce(
                Column.__and__,
                (
                    sorted_ngrams[index][name] == sorted_ngrams[index - 1][name]
                    for name in word_fields
                ),
            )

        def get_pair_positions(index: Column) -> Column:
            return array(
                *(
                    sorted_ngrams[i]["start"] + offset
                    for i in (index - 1, index)
                    for offset in range(ngram_size)
                )
            )

        duplicate_indices = F.filter(
            sequence(lit(1), size(sorted_ngrams) - 1), equals_previous
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_pair_positions)))
        )

    starts = sequence(lit(0), num_ngrams - 1).alias("start")
    return when(
        num_ngrams >= 2,
        evaluate_once(sort_array(arrays_zip(*shifted, starts)), count_covered_words),
    ).otherwise(0)


def text_metrics(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""

    def build_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": total_length(tokens),
            "n_symbols": symbol_count(text),
            "n_dup_lines": evaluate_once(non_blank_lines(text), duplicate_count),
            "n_repeat_words": repeated_word_count(tokens),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return evaluate_once(words(text), build_metrics)
