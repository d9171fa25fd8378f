"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage reads the full output of the previous stage, materialized as Parquet, so
losing an executor only reruns tasks of the current stage. Every stage except the last
preserves its input schema. Empty input produces empty output.

Text is always sent to Python workers in small batches, because executors retain much of
the memory a stage allocates. Calling a stage directly leaves that batch size set, since
its result is evaluated lazily when the caller writes it; :func:`run` restores the setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirhouse.llm import queries
from weirhouse.llm.language_id import drop_unidentified
from weirhouse.llm.rows import small_batches, use_small_batches
from weirhouse.llm.simhash import drop_near_duplicates
from weirhouse.llm.toxicity import drop_toxic, fit_toxicity
from weirhouse.storage import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. No-op without labels."""
    use_small_batches(spark)
    labels = queries.load_training_labels(spark, sf_dir)
    return drop_toxic(docs, labels, fit_toxicity(docs, labels))


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language."""
    use_small_batches(spark)
    return drop_unidentified(docs, queries.train_language_model(docs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and deduplicate identical rows."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources that exceed their target weight. Null is treated as its own source."""
    return queries.mix_documents(
        docs, queries.single_pass_mixture_config(), epoch_column=None
    )


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs and digests for each document. Null text produces no tokens."""
    use_small_batches(spark)
    return queries.encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("language_id", in_known_language),
    ("simhash_near_dedup", without_near_duplicates),
    ("source_mixing", mixed),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory."""
    docs = queries.load_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
