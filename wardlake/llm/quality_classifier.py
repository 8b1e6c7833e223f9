"""Document quality classifier using a factorisation machine over hashed word, structure and metadata features."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from wardlake.llm.corpus import bounded_sample, deterministic_uniform, sanitized_text
from wardlake.llm.factorisation import FactorisationMachine
from wardlake.llm.text_measures import SYMBOLS
from wardlake.llm.workers import make_arrow_udf
from wardlake.operators.ranking import latest_per_key
from wardlake.storage.scratch import Scratch

# Feature vector layout: bias term and structure features, then hashed metadata, then hashed words.
STRUCTURE_SLOTS = 32
METADATA_SLOTS = 2**10
WORD_SLOTS = 2**15

# The fraction of a text in each of these character classes is a structure feature.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    SYMBOLS,
    "!?",
    ".,",
    string.punctuation,
    " ",
    "\n",
)
_CHAR_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES], np.float64
)

# Structure features are language-independent and need few labels, so scale them up relative to the unit-norm word vector.
_STRUCTURE_SCALE = 3.0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityClassifier:
    machine: FactorisationMachine
    metadata: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = 20_000,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on a seeded sample of at most ``max_examples`` ids from ``labels`` (``doc_id``, ``quality``).

        ``metadata`` lists extra feature columns. Numeric columns are bucketed by order of magnitude;
        all other values, including null, are categorical. Labels other than 0 and 1 are ignored, and each id
        yields one example with its mean label. With no labels, every text scores 0.5 and is kept.
        """
        targets = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .join(docs.select("doc_id"), "doc_id", "semi")
        )
        features_udf = make_arrow_udf(
            docs.sparkSession,
            _feature_arrays,
            "indices array<int>, values array<float>",
        )
        with Scratch(docs.sparkSession) as scratch:
            sample = broadcast(
                bounded_sample(
                    scratch.save(targets),
                    max_examples,
                    deterministic_uniform(seed, "doc_id"),
                )
            )
            labelled = docs.select(
                "doc_id", _build_input_struct(docs, metadata).alias("inputs")
            ).join(sample, "doc_id")
            encoded = scratch.save(
                labelled.select(
                    "doc_id", features_udf("inputs").alias("features"), "label"
                )
            )
            deduplicated = latest_per_key(encoded, ["doc_id"], [xxhash64("features")])
            examples = scratch.save(deduplicated.select("features.*", "label"))
            model = FactorisationMachine.fit(
                examples, STRUCTURE_SLOTS + METADATA_SLOTS + WORD_SLOTS, seed=seed
            )
        return cls(model, tuple(metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of good quality. Null text is scored as empty."""
        return docs.withColumn("score", self._probability(docs))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows scoring at least ``threshold``, unchanged. Does not shuffle."""
        return docs.filter(self._probability(docs) >= threshold)

    def _probability(self, docs: DataFrame) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)

        def predict_batch(inputs: pa.StructArray) -> pa.Array:
            return pa.array(
                [
                    broadcast_model.value.probability(*vector)
                    for vector in _iter_features(inputs)
                ],
                pa.float64(),
            )

        return make_arrow_udf(docs.sparkSession, predict_batch, "double")(
            _build_input_struct(docs, self.metadata)
        )


def features(text: bytes, tags: Sequence[str] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature vector (unique indices, values) for a UTF-8 text and its metadata tags."""
    words = text.lower().split()
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    word_slots, counts = np.unique(
        (hashes % WORD_SLOTS).astype(np.int32), return_counts=True
    )
    tag_slots = np.array(
        sorted({crc32(tag.encode()) % METADATA_SLOTS for tag in tags}), np.int32
    )
    structure = _STRUCTURE_SCALE * _extract_structure_features(text, hashes, counts)

    indices = (
        np.arange(1 + len(structure)),
        STRUCTURE_SLOTS + tag_slots,
        STRUCTURE_SLOTS + METADATA_SLOTS + word_slots,
    )
    values = (
        [1.0],
        structure,
        np.full(len(tag_slots), 0.5),
        np.sqrt(counts / max(len(words), 1)),
    )
    return np.concatenate(indices, dtype=np.int32), np.concatenate(
        values, dtype=np.float32
    )


def _extract_structure_features(
    text: bytes, hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return structure ratios in [0, 1], square-rooted to spread out the small values that distinguish texts."""
    n_words = max(len(hashes), 1)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    trigram_hashes = np.sort(
        (hashes[:-2] * _HASH_MULTIPLIER + hashes[1:-1]) * _HASH_MULTIPLIER + hashes[2:]
    )
    ratios = [
        *(
            _CHAR_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / max(len(text), 1)
        ),
        1 / n_words,
        (word_counts.max(initial=1) - 1) / n_words,
        (len(hashes) - len(word_counts)) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        sum(not line.endswith((b".", b"!", b"?", b'"')) for line in lines)
        / max(len(lines), 1),
    ]
    return np.sqrt(ratios)


def _build_input_struct(docs: DataFrame, metadata: Sequence[str]) -> Column:
    def build_tag(col_name: str) -> Column:
        value = docs[col_name]
        if isinstance(docs.schema[col_name].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        return concat_ws("=", lit(col_name), value.cast("string"))

    return struct(
        sanitized_text().alias("text"),
        array(*map(build_tag, metadata)).cast("array<string>").alias("tags"),
    )


def _iter_features(inputs: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return map(
        features,
        inputs.field("text").cast(pa.binary()).to_pylist(),
        inputs.field("tags").to_pylist(),
    )


def _feature_arrays(inputs: pa.StructArray) -> pa.Array:
    sparse_vector_type = pa.struct(
        {"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
    )
    return pa.array(_iter_features(inputs), sparse_vector_type)
