"""Jobs that run each operator with its default settings on the full tables of a corpus directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text), each stored as `<name>.parquet`. Jobs that train a model exclude one fold of the
documents and flag it as `held_out`, so that the results can be evaluated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    sha2,
    trim,
    when,
)

from starloom.llm.corpus import in_fold, sample_labelled_docs, read_table
from starloom.llm.decontamination import find_contamination
from starloom.llm.jaccard import find_near_duplicate_groups
from starloom.llm.language import identify_language, train_language_profiles
from starloom.llm.mixing import (
    DomainClassifier,
    Mixture,
    plan_mixture,
    train_domain_classifier,
    with_sampling_rates,
)
from starloom.llm.repeats import remove_repeated_spans
from starloom.llm.scoring import score_texts, train_language_model
from starloom.llm.sharding import ShardTable, write_shards
from starloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from starloom.runtime.scratch import allocate_scratch_folder

NUM_SHARDS = 64
MAX_DOMAIN_EXAMPLES = 20_000

# Target token proportions. Relative to a raw crawl, they downweight low-quality text and upweight smaller languages.
LOW_QUALITY = "low_quality"
TARGET_WEIGHTS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.11, LOW_QUALITY: 0.05}


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the ids of those items."""
    contamination = find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
        "longest_match",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on three quarters of the documents."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_language(
        docs, train_language_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(
    spark: SparkSession, corpus_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards, by default to a temporary directory, and return their shard assignments."""
    docs = read_table(spark, corpus_dir, "documents")
    output_path = out_dir or allocate_scratch_folder(spark, "shards")
    return write_shards(docs, output_path, ShardTable.fill(NUM_SHARDS)).select(
        "doc_id", "shard", "slot"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in 50-grams shared with an earlier document, and hash the retained words."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeated_spans(read_table(spark, corpus_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups, using a Jaccard threshold of 0.8 over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, using a lexicon trained on the labels of two thirds of the documents."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(3, 1)
    model = train_toxicity_model(
        docs, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def mixing_rates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's most likely domain, with its sampling rate and copy count for the target weights."""
    docs = read_table(spark, corpus_dir, "documents")
    classifier = train_language_and_quality_classifier(
        docs, read_table(spark, corpus_dir, "labels")
    )
    docs_with_rates = with_sampling_rates(
        docs, plan_mixture(docs, classifier, Mixture(TARGET_WEIGHTS))
    )
    top_domain = expr(
        "array_max(transform(map_entries(posteriors), p -> (p.value as posterior, p.key as domain)))"
    )
    return docs_with_rates.withColumn("top", top_domain).select(
        "doc_id", "n_tokens", "top.domain", "top.posterior", "rate", "copies"
    )


def train_language_and_quality_classifier(
    docs: DataFrame, labels: DataFrame
) -> DomainClassifier:
    """Train a classifier for the `TARGET_WEIGHTS` domains: `LOW_QUALITY` if so labelled, otherwise the language."""
    examples = sample_labelled_docs(docs, labels, "quality", MAX_DOMAIN_EXAMPLES)
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    return train_domain_classifier(examples.select("text", domain.alias("domain")))


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log probability under HMM and unigram models trained on six sevenths of the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.where(~held_out))
    train_tokens = lit(model.total_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
