"""Training corpus pipeline: filter, deduplicate, mix and tokenise raw documents.

Each stage takes the session, the previous stage's output and the dataset directory. All stages but
the last preserve the input schema, including any extra columns. Null text is treated as empty, texts
are never truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from wardlake.llm.mixing import MixPlan
from wardlake.llm.queries import (
    MAX_DIFFERING_BITS,
    SHINGLE_WORDS,
    read_documents,
    fit_standard_classifier,
    build_standard_mixture,
    tokenize_documents,
)
from wardlake.llm.simhash import drop_near_duplicates
from wardlake.storage.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fitted on the dataset's labels. Duplicate rows get the same result."""
    return fit_standard_classifier(docs, sf_dir).keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest id."""
    return drop_exact_duplicates(docs, DigestIndex.temporary(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times so that every source, including null, approximates its target size."""
    return MixPlan(docs, build_standard_mixture()).mixed()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids for every row, including duplicates, with digests to verify the round trip."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, saving each output to the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    scratch = Scratch(spark)
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name)
    return docs
