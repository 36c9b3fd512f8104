"""Helpers for reading corpus tables, building row keys, assigning folds and sampling documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, struct, xxhash64

# Number of hash buckets for sampling. Only one bucket's worth of extra rows reaches the final limit.
_SAMPLING_BUCKETS = 2**40


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def row_key() -> Column:
    """Return a key of id and text hash. Unlike `doc_id`, it is never null and distinguishes texts that share an id."""
    # Cast to the type read back from Parquet, so joins on this key need no cast and can reuse an existing shuffle.
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Join `docs` to their `label_col` for a hash-based sample of at most `max_examples` labelled ids.

    Null ids and labels are dropped, and an id with several labels gets the largest. The limit keeps the labels
    small enough to broadcast, so the texts are never shuffled.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col(label_col).isNotNull())
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max(label_col).alias(label_col))
    hash_bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    candidates = labels_by_id.where(
        hash_bucket
        <= _SAMPLING_BUCKETS * min(1.0, max_examples / max(labels_by_id.count(), 1))
    )
    return docs.drop(label_col).join(
        broadcast(candidates.orderBy(hash_bucket, "doc_id").limit(max_examples)),
        "doc_id",
    )
