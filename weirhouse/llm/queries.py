"""Queries that apply each operator to a corpus directory using production settings.

The directory contains the tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.bpe import BpeCodec, encode_and_decode
from weirhouse.llm.embedding_dedup import group_similar_embeddings
from weirhouse.llm.language_id import LanguageModel, fit_languages, predict_language
from weirhouse.llm.main_text import extract_main_text
from weirhouse.llm.mixing import MixtureLevel, MixtureConfig, mix_sources
from weirhouse.llm.rows import small_batches
from weirhouse.llm.sharding import assign_shards, links_within_groups
from weirhouse.llm.simhash import group_by_simhash
from weirhouse.llm.token_files import read_token_files, write_token_files
from weirhouse.llm.tokenizer_files import read_tokenizer, token_count
from weirhouse.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, rate_toxicity
from weirhouse.storage import materialize, create_scratch_dir

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 8

# Target mixture. Unlisted sources count as web text; sources within a language have equal weight.
SOURCES_OF_DOMAIN = {
    "papers": ("src10", "src11", "src12", "src13", "src14"),
    "books": ("src15", "src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "papers": 0.30, "books": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}
OTHER_LANGUAGE_WEIGHT = 0.05


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def _in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _toxicity_holdout() -> Column:
    return _in_fold(4, 2)


def _language_holdout() -> Column:
    return _in_fold(5, 0)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the toxicity labels, excluding the 25% held out for evaluation."""
    return load_table(spark, data_dir, "labels").filter(~_toxicity_holdout())


def train_language_model(docs: DataFrame) -> LanguageModel | None:
    """Train a language identification model, excluding the 20% held out for evaluation."""
    return fit_languages(docs.filter(~_language_holdout()))


def training_mixture_config() -> MixtureConfig:
    """Configure a corpus-sized mixture by domain, language and source, with up to three epochs."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in SOURCES_OF_DOMAIN.items()
    ]
    levels = [
        MixtureLevel(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return MixtureConfig(levels, share=1.0, max_epochs=3)


def single_pass_mixture_config() -> MixtureConfig:
    """Return the training mixture config, limited to one epoch and 80% of the corpus tokens."""
    return replace(training_mixture_config(), share=0.8, max_epochs=1)


def mix_documents(
    docs: DataFrame, config: MixtureConfig, epoch_column: str | None = "epoch"
) -> DataFrame:
    """Mix documents using the tokenizer's token counts, including the end-of-document token."""
    tokens = token_count("text", read_tokenizer(TOKENIZER)) + 1
    with small_batches(docs.sparkSession):
        return mix_sources(docs, config, tokens=tokens, epoch_column=epoch_column)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and hashes of the ids and decoded text."""
    encoded = encode_and_decode(
        docs.select("doc_id", "text"), BpeCodec.from_json(read_tokenizer(TOKENIZER))
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95."""
    return group_similar_embeddings(
        load_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHash over three-word shingles differs in at most three bits."""
    groups = group_by_simhash(
        load_table(spark, data_dir, "documents"), 3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity.

    ``predicted`` uses a global threshold, while ``rejected`` uses a per-language threshold.
    """
    docs = load_table(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir)
    return rate_toxicity(docs, labels, fit_toxicity(docs, labels)).select(
        "doc_id",
        _toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text."""
    docs = load_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", predict_language(train_language_model(docs), "text").alias("found")
    ).select(
        "doc_id",
        _language_holdout().alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        "found.score",
        "found.ambiguous",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = materialize(
        load_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(content).cast("bigint") + 1).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.unhex(F.sha2(content, 256)).alias("digest"),
        )
    )
    return assign_shards(
        docs.drop("digest"), links_within_groups(docs, "digest"), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and repeat documents to meet the target domain and language weights."""
    return mix_documents(
        load_table(spark, data_dir, "documents"), training_mixture_config()
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every page."""
    pages = extract_main_text(
        load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    docs = load_table(spark, data_dir, "documents")
    path = f"{create_scratch_dir(spark)}/tokens"
    write_token_files(docs, path, read_tokenizer(TOKENIZER), END_OF_DOCUMENT)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning hashes of the token ids and decoded text."""
    return encode_documents(load_table(spark, data_dir, "documents")).drop("token_ids")
