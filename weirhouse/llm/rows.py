"""Helpers for applying Arrow UDFs to text columns and for keying and ordering corpus rows."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.llm.arrays import chunk_by_weight
from weirhouse.operators.sizing import SortedLiteral, sample_rows, task_count

# Caps the number of id range boundaries, and so the size of any table with one row per range.
MAX_RANGES = 32_768

_SAMPLES_PER_RANGE = 64
_BUCKETS_PER_TASK = 4
_CHUNK_BYTES = 1 << 18
_BATCH_SIZE = "4MB"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_of(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def in_portions(
    *columns: pa.Array, limit: int = _CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Split non-null text columns at row boundaries into chunks of at most ``limit`` bytes."""
    row_sizes = sum(pc.binary_length(column).to_numpy() for column in columns)
    for row_slice in chunk_by_weight(row_sizes, limit):
        yield [column[row_slice] for column in columns]


def use_small_batches(spark: SparkSession, size: str = _BATCH_SIZE) -> None:
    """Limit the Arrow batches that this session sends to Python workers to ``size``.

    A task holds several off-heap copies of each batch. Spark reads the setting at
    execution time, so it also applies to DataFrames that have not been evaluated yet.
    """
    spark.conf.set(_BATCH_BYTES_CONF, size)


@contextmanager
def small_batches(spark: SparkSession, size: str = _BATCH_SIZE) -> Iterator[None]:
    """Apply :func:`use_small_batches` only to jobs that run inside the ``with`` block."""
    previous_size = spark.conf.get(_BATCH_BYTES_CONF)
    use_small_batches(spark, size)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_size)


def release_memory() -> None:
    """Return memory freed by a task to the operating system.

    Spark reuses Python workers across tasks, and their allocators would otherwise retain it.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_texts(
    func: Callable[..., pa.Array], return_type: str, *texts: Column | str
) -> Column:
    """Apply a vectorized function that maps Arrow text arrays to one result per row.

    The function receives non-null input in chunks of a few hundred kilobytes,
    so its memory usage does not depend on the session's batch size.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(*chunk) for chunk in in_portions(*columns)])

    # Marked nondeterministic so the optimizer does not re-evaluate it in a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(*map(text_of, texts))


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key of ``id`` and a content hash, to handle null or duplicate ids.

    Unlike plain columns, two struct keys with a null id can compare equal.
    """
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("content")
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns``, avoiding name collisions."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct created by :func:`pack_rows`, also keeping ``extra_columns``."""
    row = F.col("row")
    for name in extra_columns:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def running_sum_by_hash(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``end``, the running sum of ``value`` per key, ordered by ``order_by`` and ``draw``.

    Key and ordering columns must be non-null, and ``draw`` must be a 64-bit hash. Its
    leading bits split even heavily skewed keys into equal buckets without sampling, so
    only a key's bucket totals are summed in a single partition. The input is read twice.
    """
    bucket_bits = (_BUCKETS_PER_TASK * task_count(df.sparkSession) - 1).bit_length()
    bucketed = df.withColumn("piece", F.shiftright("draw", 64 - bucket_bits))
    bucket_keys = [*keys, *order_by, "piece"]
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum(value).alias("total"))
    cumulative_total = F.sum("total").over(
        Window.partitionBy(*keys).orderBy(*order_by, "piece")
    )
    offsets = bucket_totals.select(
        *bucket_keys, (cumulative_total - F.col("total")).alias("start")
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = F.col("start") + F.sum(value).over(running_window)
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns, running_sum.alias("end")
    )


def compute_id_boundaries(
    df: DataFrame, id_column: str, num_ranges: int
) -> SortedLiteral:
    """Compute id boundaries for about ``num_ranges`` equal-sized ranges, reading only the ids."""
    ids = df.select(F.col(id_column).alias("id")).dropna()
    sample, _ = sample_rows(ids, min(num_ranges, MAX_RANGES) * _SAMPLES_PER_RANGE)
    return SortedLiteral(sample, every=_SAMPLES_PER_RANGE)
