"""A unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10

from wardlake.llm.counting import (
    MAX_BROADCAST_ITEMS,
    count_items,
    flatten_string_lists,
    sum_per_document,
    with_item_values,
)
from wardlake.storage.scratch import Scratch


class UnigramModel:
    """Exact counts of all training tokens: ASCII-lowercased words, plus one end-of-text token per text."""

    def __init__(self, word_counts: DataFrame, texts: int):
        self.word_counts, self.texts = word_counts, texts
        total_words, vocabulary_size = word_counts.agg(
            F.sum("count"), F.count("*")
        ).first()
        self.tokens = (total_words or 0) + texts
        self.distinct_tokens = vocabulary_size + (texts > 0)

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count the tokens in every row, including duplicate rows. Empty input gives an empty vocabulary."""
        return cls(
            Scratch(docs.sparkSession).save(count_items(docs, _tokenize, "string")),
            docs.count(),
        )

    def score(
        self, docs: DataFrame, broadcast_items: int = MAX_BROADCAST_ITEMS
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``log10_probability`` and the ``document`` key for each row."""
        denominator = float(self.tokens + self.distinct_tokens + 1)
        count = coalesce("count", lit(0))
        score_cols = {
            "known": (count > 0).cast("double"),
            "log10": log10((count + 1) / denominator),
        }

        def join_token_scores(df: DataFrame) -> DataFrame:
            return with_item_values(df, self.word_counts).withColumns(score_cols)

        return sum_per_document(
            docs,
            _tokenize,
            self.word_counts.withColumns(score_cols),
            join_token_scores,
            broadcast_items,
        ).select(
            "document.doc_id",
            (col("items") + 1).alias("n_tokens"),
            (col("known").cast("bigint") + int(self.texts > 0)).alias("n_known"),
            (col("log10") + log10(lit((self.texts + 1) / denominator))).alias(
                "log10_probability"
            ),
            "document",
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return flatten_string_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
