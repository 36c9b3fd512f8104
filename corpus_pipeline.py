"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, then mix and shard.

Each stage takes the previous stage's output and the corpus directory, from which it reads any other tables. All but
the last stage only filter rows and preserve the input schema. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.corpus import read_table
from starloom.llm.decontamination import decontaminate
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.mixing import Mixture, apply_mixture, plan_mixture
from starloom.llm.queries import (
    NUM_SHARDS,
    TARGET_WEIGHTS,
    train_language_and_quality_classifier,
)
from starloom.llm.sharding import ShardTable, repartition_by_shard
from starloom.llm.toxicity import drop_toxic, train_toxicity_model
from starloom.runtime.scratch import ScratchScope, release
from starloom.runtime.session import build_session

# Upsampling would reintroduce duplicates, so reach the target weights by downsampling as little as possible.
MIXTURE = Mixture(TARGET_WEIGHTS, budget=None, max_rate=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on `labels`. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Texts with no words aren't clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item, or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token share of each language and of low-quality text."""
    classifier = train_language_and_quality_classifier(
        docs, read_table(spark, sf_dir, "labels")
    )
    return apply_mixture(docs, plan_mixture(docs, classifier, MIXTURE))


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the `slot` and `shard` columns, and repartition by shard."""
    return repartition_by_shard(docs, ShardTable.fill(NUM_SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        with ScratchScope() as scope:
            docs = scope.keep(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "corpus",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="a new folder for the shards")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.partitionBy("shard").parquet(options.out)


if __name__ == "__main__":
    main()
