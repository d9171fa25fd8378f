"""Equi-joins that salt hot keys, and the lookup, time and as-of joins built on them.

Null keys never match. Apart from the join keys, the two sides must have distinct
column names. Large inputs are sampled, so pass materialized or cached DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from weirhouse.functions.times import floor_div, floor_to
from weirhouse.operators.ordered import OrderedRows
from weirhouse.operators.sizing import (
    SortedLiteral,
    fits_broadcast,
    is_small,
    sample_rows,
    task_count,
)
from weirhouse.operators.totals import max_of
from weirhouse.storage import materialize

_SALT = "_salt"
_SAMPLES_PER_TASK = 64
_SALTS_PER_TASK = 32
_MAX_EMBEDDED_VERSIONS = 10_000
# A Bloom filter has at most 2^21 words of 64 bits.
_BLOOM_WORD_INDEX_BITS = 21


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left many-to-many join, salting hot keys to avoid skew.

    Rows with a hot key on one side are distributed across tasks, and the other
    side's matching rows are replicated to each. Hot key detection skips small
    inputs, which Spark broadcasts, and streams, which cannot be sampled.
    """
    if fits_broadcast(right):
        return _salted_join(left, F.broadcast(right), on, how, None, None)
    return _salted_join(
        left,
        right,
        on,
        how,
        _hot_key_salt_counts(left, on),
        _hot_key_salt_counts(right, on),
    )


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a dimension with one row per key. ``inner`` drops unmatched facts, ``left`` keeps them.

    The dimension is broadcast if its size is known to be small. Otherwise the
    facts' hot keys are salted as in :func:`skew_join`.
    """
    if not (can_broadcast := fits_broadcast(dimension)) and is_small(dimension):
        # The inputs are small, but transformations may multiply rows, so measure the actual size.
        can_broadcast = fits_broadcast(dimension := materialize(dimension))
    if can_broadcast:
        return facts.join(F.broadcast(dimension), list(on), how)
    return _salted_join(
        facts, dimension, on, how, _hot_key_salt_counts(facts, on), None
    )


def enrich(facts: DataFrame, *lookups: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Left join ``(dimension, keys)`` lookups in order; join keys may come from earlier lookups.

    Unmatched rows are kept, with nulls in the dimension's columns.
    """
    for dimension, keys in lookups:
        facts = lookup_join(facts, dimension, keys, "left")
    return facts


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``, treating nulls as equal."""
    return _filter_by_keys(left, right, on, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` that :func:`null_safe_semi_join` excludes."""
    return _filter_by_keys(left, right, on, "left_anti")


def split_by_bloom_filter(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``left`` into rows whose key may be in ``right`` and rows whose key definitely is not.

    Neither result is shuffled, so a subsequent join shuffles only the first. The keys are
    broadcast as a bounded-size Bloom filter. Its false positive rate is about 2.5% at ten
    million keys, and most rows pass at hundreds of millions. Nulls are treated as equal.
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(left.schema[key].dataType.simpleString()) for key in on)
    )
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_INDEX_BITS).alias(
        "_word"
    )
    one = F.lit(1).cast("bigint")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.hash(key_hash, F.lit(seed)))
        for seed in (0, 1)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = right.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed_df = left.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_match).select(*left.columns), probed_df.filter(
        ~might_match
    ).select(*left.columns)


def _filter_by_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*(F.col(key).alias(f"_other_{key}") for key in on))
    return left.join(
        right_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in on], how
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_cols: tuple[str, str],
    bounds: tuple[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join rows by key where right time minus left time is within ``bounds``, inclusive.

    Time is split into bins as wide as the interval, and the bin becomes part of
    the join key. Each right row is assigned to the one or two bins that can match
    it, so rows far apart in time are never compared.
    """
    left_time, right_time = map(F.col, time_cols)
    lower, upper = bounds
    if lower > upper:
        raise ValueError(f"the interval {bounds} is empty")
    bin_width = upper - lower + 1
    candidate_bins = [
        floor_div(F.try_subtract(right_time, F.lit(bound)), bin_width)
        for bound in bounds
    ]
    left_binned = left.withColumn("_cell", floor_div(left_time, bin_width))
    right_binned = right.withColumn(
        "_cell", F.explode(F.array_distinct(F.array(*candidate_bins)))
    )
    join_keys = [*on, "_cell"]
    within_bounds = F.try_subtract(right_time, left_time).between(lower, upper)
    right_salt_count = (
        None if fits_broadcast(right) else _hot_key_salt_counts(right_binned, join_keys)
    )
    salt_counts = _hot_key_salt_counts(left_binned, join_keys), right_salt_count
    if how != "left" or right_salt_count is None:
        return _salted_join(
            left_binned, right_binned, join_keys, how, *salt_counts, within_bounds
        ).drop("_cell")

    # Salting the right side replicates left rows, and a row may match under only some salts.
    # Find the unmatched rows separately, using each side's distinct times.
    distinct_times = [
        side.select(*on, time_col).distinct()
        for side, time_col in zip((left, right), time_cols)
    ]
    matched_times = (
        interval_join(*distinct_times, on, time_cols, bounds)
        .select(*on, left_time)
        .distinct()
    )
    flagged_df = lookup_join(
        left, matched_times.withColumn("_met", F.lit(True)), [*on, time_cols[0]], "left"
    )
    matched_df = _salted_join(
        left_binned, right_binned, join_keys, "inner", *salt_counts, within_bounds
    ).drop("_cell")
    return matched_df.unionByName(
        flagged_df.filter("_met IS NULL").drop("_met"), allowMissingColumns=True
    )


def window_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_cols: tuple[str, str],
    size: int,
) -> DataFrame:
    """Join rows with the same key and tumbling window, adding ``window_start``."""
    left_time, right_time = time_cols
    return skew_join(
        left.withColumn("window_start", floor_to(left_time, size)),
        right.withColumn("window_start", floor_to(right_time, size)),
        [*on, "window_start"],
    )


def as_of_join(
    facts: DataFrame, versions: DataFrame, on: Sequence[str], time: str, fact_id: str
) -> DataFrame:
    """Join each fact to the latest version of its key at or before its ``time``.

    Both sides need the ``on`` and ``time`` columns, which must uniquely identify a
    version. ``fact_id`` must be unique among the facts. Unmatched facts get nulls.
    The sides are merged into one ordered sequence, avoiding a many-to-many join.
    """
    value_cols = [column for column in versions.columns if column not in (*on, time)]
    versions = versions.dropna(subset=[*on, time])
    if not on and is_small(versions) and versions.count() <= _MAX_EMBEDDED_VERSIONS:
        # Embed a short history in the query plan as a literal to avoid shuffling the facts.
        history = SortedLiteral(versions.select(time, *value_cols))
        indexed_df = history.locate(facts, "_passed", F.col(time), field=time)
        joined_df = indexed_df.withColumn(
            "_version", F.get(history.array, F.col("_passed") - 1)
        )
    else:
        # Versions have a null _fact, so they sort before facts with the same timestamp.
        merged_df = facts.withColumn("_fact", F.struct(fact_id)).unionByName(
            versions.select(*on, time, F.struct(time, *value_cols).alias("_update")),
            allowMissingColumns=True,
        )
        forward_filled = OrderedRows.of(merged_df, on, [time, "_fact"]).running(
            _version=max_of("_update")
        )
        joined_df = forward_filled.rows.filter("_fact IS NOT NULL")
    return joined_df.select(
        *facts.columns, *(F.col("_version")[c].alias(c) for c in value_cols)
    )


def _hot_key_salt_counts(df: DataFrame, on: Sequence[str]) -> Column | None:
    """Return a column with the salt count for hot keys, else null; ``None`` if no key is hot.

    A key is hot if it has over half a task's share of the rows, so there are at most
    two hot keys per task. The salt count is proportional to the key's row count.
    """
    if df.isStreaming or fits_broadcast(df):
        return None
    num_tasks = task_count(df.sparkSession)
    sample_df, sample_size = sample_rows(df.select(*on), num_tasks * _SAMPLES_PER_TASK)
    task_shares = F.count("*") * num_tasks / max(sample_size, 1)
    hot_keys = SortedLiteral(
        sample_df.groupBy(F.struct(*on).alias("key"))
        .agg(F.ceil(task_shares * _SALTS_PER_TASK).alias("salts"))
        .filter(F.col("salts") > _SALTS_PER_TASK / 2)
    )
    if hot_keys.size == 0:
        return None
    position = F.array_position(hot_keys.array["key"], F.struct(*on)).cast("int")
    return F.get(hot_keys.array["salts"], position - 1)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    left_salt_count: Column | None,
    right_salt_count: Column | None,
    condition: Column | None = None,
) -> DataFrame:
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if left_salt_count is None and right_salt_count is None:
        return _join(left, right, on, how, condition)

    left_salt_count, right_salt_count = (
        F.lit(count).cast("bigint") for count in (left_salt_count, right_salt_count)
    )
    has_key = reduce(and_, map(F.isnotnull, on))
    # If a key is hot on both sides, salting one side is enough.
    right_salt_count = F.when(left_salt_count.isNull() & has_key, right_salt_count)
    joined_df = _join(
        _add_salt(left, dealt_over=left_salt_count, copied_to=right_salt_count),
        _add_salt(
            right.filter(has_key),
            dealt_over=right_salt_count,
            copied_to=left_salt_count,
        ).withColumn("_matched", F.lit(True)),
        [*on, _SALT],
        how,
        condition,
    )
    # Drop unmatched replicas: a key that is hot on the right matches, but maybe not for every salt.
    return joined_df.filter(F.col("_matched") | right_salt_count.isNull()).drop(
        _SALT, "_matched"
    )


def _add_salt(df: DataFrame, dealt_over: Column, copied_to: Column) -> DataFrame:
    # Hash the row instead of using a random number so that task retries are deterministic.
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    row_salt = F.coalesce(F.pmod(F.xxhash64(*atomic_cols), dealt_over), F.lit(0))
    salts = F.coalesce(F.sequence(F.lit(0), copied_to - 1), F.array(row_salt))
    return df.withColumn(_SALT, F.explode(salts))


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, list(on), how)
    key_aliases = {key: f"_right{key}" for key in on}
    for key, right_key in key_aliases.items():
        condition &= F.col(key) == F.col(right_key)
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
