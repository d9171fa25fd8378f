"""Per-key counters with a time to live (TTL) that resets on every write."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from weirhouse.operators.joins import null_safe_semi_join, null_safe_anti_join
from weirhouse.operators.ordered import CHUNK_COLUMN, OrderedRows
from weirhouse.operators.routing import union_all
from weirhouse.operators.totals import max_of, sum_of
from weirhouse.storage import materialize


def expiring_histogram(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    time_col: str,
    ttl: int,
    stands_for: Column | None = None,
) -> DataFrame:
    """Count each key's values in entries that expire ``ttl`` after their last write.

    Each row updates the entry for its value. Adds ``entry_count``, that entry's
    count after the update, and ``live_entries``, the number of unexpired entries
    for the key at the row's time. ``time_col`` is an integer column and need not
    be monotonic. ``stands_for`` is the row's weight and defaults to 1.
    """
    weight = F.lit(1) if stands_for is None else stands_for
    writes = (
        OrderedRows.of(df, [*keys, value_col], order_by)
        .previous("_last_write", time_col)
        .following("_next_write", time_col)
        .running(_written=sum_of(weight))
    )
    is_expired = F.col(time_col) - F.col("_last_write")[time_col] >= ttl
    expires_before_next = F.col("_next_write")[time_col] - F.col(time_col) >= ttl
    counts_df = (
        writes.running(
            _forgotten=max_of(
                F.when(is_expired, F.col("_written") - weight).otherwise(0)
            )
        )
        .rows.withColumn("entry_count", F.col("_written") - F.col("_forgotten"))
        .withColumn("_opens", F.coalesce(is_expired, F.lit(True)))
        .withColumn("_closes", F.coalesce(expires_before_next, F.lit(True)))
        .drop("_last_write", "_next_write", "_written", "_forgotten")
    )
    counts_df = materialize(counts_df)

    lagged_df = (
        OrderedRows.of(counts_df, keys, [*order_by, time_col])
        .previous("_before", time_col)
        .rows
    )
    out_of_order_keys = lagged_df.filter(F.col("_before")[time_col] > F.col(time_col))
    out_of_order_keys = materialize(
        out_of_order_keys.select(*keys, F.lit(True).alias("_unsteady")).distinct()
    )
    if out_of_order_keys.isEmpty():
        return _count_live_entries_by_events(counts_df, keys, order_by, time_col, ttl)
    out_of_order_df = null_safe_semi_join(counts_df, out_of_order_keys, keys).drop(
        "_opens", "_closes"
    )
    return union_all(
        _count_live_entries_by_events(
            null_safe_anti_join(counts_df, out_of_order_keys, keys),
            keys,
            order_by,
            time_col,
            ttl,
        ),
        _count_live_entries_by_scan(
            out_of_order_df, keys, order_by, value_col, time_col, ttl
        ),
    )


def _count_live_entries_by_events(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], time_col: str, ttl: int
) -> DataFrame:
    """Count live entries as a running sum of inserts minus expirations. Time must not decrease."""
    expires_at = F.try_add(time_col, F.lit(ttl)).alias(time_col)
    expirations = (
        df.filter("_closes")
        .groupBy(*keys, expires_at)
        .agg((-F.count("*")).alias("_change"))
    )
    writes = df.withColumns(
        {"_change": F.col("_opens").cast("bigint"), "_own": F.lit(True)}
    )
    events = writes.unionByName(
        expirations.dropna(subset=time_col), allowMissingColumns=True
    )
    ordered_events = OrderedRows.of(events, keys, [time_col, "_own", *order_by])
    counts_df = ordered_events.running(live_entries=sum_of("_change")).rows
    return counts_df.filter("_own").drop("_opens", "_closes", "_change", "_own")


def _count_live_entries_by_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    time_col: str,
    ttl: int,
) -> DataFrame:
    """Count live entries row by row, since out-of-order times can make expired ones live again."""

    def make_row_fn(_: int | None) -> Callable[[Any, int], int]:
        last_write_times: dict[Any, int] = {}
        sorted_times: list[int] = []

        def record_write(entry: Any, now: int) -> int:
            if entry in last_write_times:
                del sorted_times[bisect_left(sorted_times, last_write_times[entry])]
            last_write_times[entry] = now
            insort(sorted_times, now)
            return len(sorted_times) - bisect_right(sorted_times, now - ttl)

        return record_write

    ordered = OrderedRows.of(df.withColumn("_own", F.lit(True)), keys, order_by)
    if ordered.is_cut:
        # Carried-over entries have null ordering columns, so they sort before the chunk's rows.
        carryover_df = _carried_over_entries(ordered, value_col, time_col, ttl)
        seeded_df = ordered.frame.unionByName(carryover_df, allowMissingColumns=True)
        ordered = replace(ordered, frame=seeded_df)
    scanned = ordered.scan(
        StructField("live_entries", LongType()), [value_col, time_col], make_row_fn
    )
    return scanned.rows.filter("_own").drop("_own")


def _carried_over_entries(
    ordered: OrderedRows, value_col: str, time_col: str, ttl: int
) -> DataFrame:
    """Return, for each chunk, the entries from earlier chunks that may still be live in it."""
    keys = ordered.keys
    last_writes = materialize(
        ordered.cut_rows.groupBy(*keys, value_col, CHUNK_COLUMN).agg(
            F.max_by(time_col, F.struct(*ordered.order)).alias(time_col),
            F.min(time_col).alias("_earliest"),
        )
    )
    descending_window = Window.partitionBy(*keys).orderBy(F.desc(CHUNK_COLUMN))
    later_chunks_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per chunk, so the number of range bounds limits the size of both broadcasts.
    chunk_starts = last_writes.groupBy(*keys, CHUNK_COLUMN).agg(
        F.min("_earliest").alias("_starts_at")
    )
    lookahead_df = chunk_starts.select(
        CHUNK_COLUMN,
        F.min("_starts_at").over(later_chunks_window).alias("_soonest"),
        F.max(CHUNK_COLUMN).over(later_chunks_window).alias("_last_piece"),
    )
    next_write_chunk = F.lead(CHUNK_COLUMN).over(
        Window.partitionBy(*keys, value_col).orderBy(CHUNK_COLUMN)
    )
    target_chunks = F.sequence(
        F.col(CHUNK_COLUMN) + 1, F.coalesce("_rewritten_in", "_last_piece")
    )
    return (
        last_writes.withColumn("_rewritten_in", next_write_chunk)
        .join(F.broadcast(lookahead_df), CHUNK_COLUMN)
        .filter(F.col("_soonest") - F.col(time_col) < ttl)
        .withColumn(CHUNK_COLUMN, F.explode(target_chunks))
        .join(
            F.broadcast(chunk_starts.select(CHUNK_COLUMN, "_starts_at")), CHUNK_COLUMN
        )
        .filter(F.col("_starts_at") - F.col(time_col) < ttl)
        .select(*keys, CHUNK_COLUMN, value_col, time_col)
    )
