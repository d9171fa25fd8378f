"""Batch and streaming word counts. Tokenization preserves case and punctuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import words
from weirhouse.sources.feeds import CONVERSATIONS
from weirhouse.sources.lines import read_lines, stream_lines
from weirhouse.storage import create_scratch_dir
from weirhouse.streaming.runner import CATCH_UP, Pace
from weirhouse.streaming.state import run_aggregation


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Return the ``word_count`` per ``word`` in ``text_col`` of a batch or streaming DataFrame."""
    tokens = df.select(F.explode(words(text_col)).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("word_count"))


def report_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words in a directory of text files, read line by line."""
    return count_words(read_lines(spark, input_dir), "line")


def run_file_word_counts(
    spark: SparkSession, input_dir: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Write updated word counts as text files arrive, and return all counts."""
    counts = count_words(stream_lines(spark, input_dir, pace), "line")
    return run_aggregation(counts, output, pace, ["word"])


def run_word_counts(
    spark: SparkSession, input_path: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Write updated word counts for the ``text`` column as rows arrive, and return all counts."""
    counts = count_words(CONVERSATIONS.stream(spark, input_path, pace), "text")
    return run_aggregation(counts, output, pace, ["word"])


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts after processing the entire conversations stream."""
    return run_word_counts(
        spark, CONVERSATIONS.path(data_dir), create_scratch_dir(spark)
    )
