"""Builders for small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "document",
    "digest",
    "item",
    "count",
    "row",
    "size",
    "draw",
    "plan",
    "place",
    "_salt",
    "a.b",
)


def generate_text(seed: int, num_words: int, alphabet: str = "aeinorst") -> str:
    rng = Random(seed)
    return (
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 7)))
            for _ in range(num_words)
        )
        + "."
    )


LONG_TEXT = "\n".join(generate_text(1000 + line, 100) for line in range(600))

EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\n\x0b\x0c\r ", "en", ""),
    (4, generate_text(4, 80), "en", "web"),
    (4, generate_text(4, 80), "en", "web"),
    (5, generate_text(4, 80), "de", "books"),
    (None, generate_text(6, 70), "de", None),
    (None, None, None, None),
    (7, LONG_TEXT, "en", "books"),
    (8, "Ünï İ 𐐀 \x00 no\xa0break wide 日本語 ß", "de", "web"),
    (8, "the same id with another text", "en", "web"),
    (-9, "one", "en", "web"),
]


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).coalesce(2)


def make_corpus_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_corpus(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def read_stored_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
