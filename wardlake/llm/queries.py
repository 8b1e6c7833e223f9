"""Queries that run each corpus operator with standard settings on a directory's full ``documents`` dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from wardlake.llm.bpe import Tokenizer
from wardlake.llm.corpus import sanitized_text, with_struct_fields
from wardlake.llm.exact_dedup import DigestIndex, mark_exact_duplicates
from wardlake.llm.language_id import LanguageModel, identify_languages
from wardlake.llm.mixing import MixPlan, Mixture
from wardlake.llm.ppm import PpmModel
from wardlake.llm.quality_classifier import QualityClassifier
from wardlake.llm.quality_rules import (
    STYLE_RULES,
    apply_rules,
    is_repetitive,
    is_too_short,
)
from wardlake.llm.secret_scan import GENERIC_RULES, find_secrets
from wardlake.llm.simhash import find_near_duplicates
from wardlake.llm.substring_dedup import UnitConfig, remove_duplicate_spans
from wardlake.llm.text_measures import text_metrics
from wardlake.llm.unigram import UnigramModel
from wardlake.sources.datasets import dataset_path, read_dataset
from wardlake.storage import files

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3

# Spark's minimum file split size per task.
_MIN_SPLIT_BYTES = 4 * 2**20


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, returning the cleaned text and removed spans."""
    config = UnitConfig()
    passages = F.filter(
        "removed", lambda span: span["words"] >= config.passage_words - config.slack
    )
    return remove_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), config
    ).select(
        "doc_id",
        "text",
        "removed",
        aggregate("removed.words", lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "removed_words"
        ),
        (size(passages) > 0).alias("had_repeated_passage"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return mark_exact_duplicates(
        read_documents(spark, data_dir), DigestIndex.temporary(spark)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = LanguageModel.fit(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the spans matched by generic rules."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log probability under byte-level PPM and a word unigram baseline, holding out one seventh."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    train_docs = docs.filter(~held_out)
    baseline = UnigramModel.fit(train_docs)
    unigram_scores = baseline.score(docs).withColumnRenamed(
        "log10_probability", "base_score"
    )
    ppm_scores = (
        PpmModel.fit(train_docs)
        .score(docs)
        .groupBy("document")
        .agg(
            F.max("log10_probability").alias("score"),
            F.min("bits_per_byte").alias("bits_per_byte"),
        )
    )
    return unigram_scores.join(ppm_scores, "document").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(baseline.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the standard mixture."""
    return MixPlan(
        read_documents(spark, data_dir), build_standard_mixture()
    ).decisions()


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules.

    The base rules reuse the metrics reported for every document, so the cascade runs only the style rules.
    """
    results = with_struct_fields(
        apply_rules(read_documents(spark, data_dir), STYLE_RULES),
        text_metrics(sanitized_text()),
    )
    base_failed = is_too_short(col("n_words")) | is_repetitive(
        col("n_words"), col("n_repeat_words")
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component of near duplicates."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out one third of the labels from training."""
    docs = read_documents(spark, data_dir)
    return (
        fit_standard_classifier(docs, data_dir)
        .score(docs)
        .select("doc_id", _in_fold(1, of=3).alias("held_out"), "score")
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    return tokenize_documents(read_documents(spark, data_dir)).drop("token_ids")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus. Processing is CPU-heavy, so repartition inputs that are too small to use every core."""
    docs = read_dataset(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.get_size_bytes(spark, dataset_path(data_dir, "documents"))
        < n_cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(n_cores) if is_small else docs


def fit_standard_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train on the ``labels`` dataset, excluding the held-out third, with ``n_chars`` as metadata if present."""
    labels = read_dataset(docs.sparkSession, data_dir, "labels").filter(
        ~_in_fold(1, of=3)
    )
    return QualityClassifier.fit(
        docs, labels, metadata=["n_chars"] if "n_chars" in docs.columns else []
    )


def build_standard_mixture() -> Mixture:
    """Build a mixture with a 1.5x corpus budget, up to two epochs per source, and weights cycling 3, 1, 2 in name order."""
    return Mixture(lit([3, 1, 2])[col("place") % 3], budget=1.5, max_epochs=2)


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``."""
    encoded = Tokenizer(docs.sparkSession).round_trip(docs.select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
