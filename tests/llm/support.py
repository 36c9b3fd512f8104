"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [None, "", " \t\n\v\f\r", "x", "Été ÉTÉ 🏕 \0", "...", "y" * 70_000]


def table(spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus some with collision-prone or dotted names. Each column's value is its own name."""
    return df.withColumns(
        {
            name: lit(name)
            for name in (*names, "_key", "_Result", "_row", "_rank", "a.b")
        }
    )


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random words deleted or replaced by one or two new words."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + 1] = random_words(rng, rng.randrange(3))
    return words


def split_ascii_words(text: str | None, lower: bool = False) -> list[bytes]:
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()
