"""Tumbling, sliding, gapped and session windows over integer timestamps, with top-N ranking.

These operators include every row, however late. For watermarked windows,
see :mod:`weirhouse.streaming.watermarks`.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.times import floor_to
from weirhouse.operators.ordered import OrderedRows
from weirhouse.operators.totals import (
    MergeableAggregate,
    max_of,
    to_merge_aggregates,
    row_count,
    sum_of,
    aggregate_by_key,
)
from weirhouse.storage import materialize


def assign_windows(
    rows: DataFrame, time: Column | str, size: int, slide: int | None = None
) -> DataFrame:
    """Emit each row once per window containing it, adding ``window_start`` and ``window_end``.

    Windows start at every multiple of ``slide`` and are end-exclusive. They
    tumble by default and overlap if ``slide < size``. If ``slide > size``, rows
    in the gaps between windows are dropped.
    """
    slide = size if slide is None else slide
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be positive")
    latest_start = floor_to(time, slide)
    offset = F.pmod(time, F.lit(slide))
    if slide >= size:
        windowed = rows.filter(offset < size).withColumn("window_start", latest_start)
    else:
        windowed = (
            rows.withColumn("_back", F.explode(F.lit(list(range(0, size, slide)))))
            .filter(offset + F.col("_back") < size)
            .withColumn("window_start", F.try_subtract(latest_start, "_back"))
            .drop("_back")
        )
    return windowed.withColumn("window_end", F.try_add("window_start", F.lit(size)))


def aggregate_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time: Column | str,
    size: int,
    slide: int | None = None,
    **totals: MergeableAggregate,
) -> DataFrame:
    """Aggregate by key and window. Empty windows are omitted."""
    windowed = assign_windows(rows, time, size, slide)
    return aggregate_by_key(windowed, [*keys, "window_start", "window_end"], **totals)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per key with a 1-based ``rank``.

    ``order_by`` must define a total order. Spark applies the limit in every task
    before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def pane_counts(
    rows: DataFrame, item_col: str, time: str, size: int, slide: int
) -> DataFrame:
    """Count items per pane, a ``gcd(size, slide)`` interval that crosses no window boundary."""
    pane = floor_to(time, gcd(size, slide)).alias("pane")
    return aggregate_by_key(rows, [pane, item_col], item_count=row_count())


def window_top_n(
    panes: DataFrame, item_col: str, size: int, slide: int, n: int
) -> DataFrame:
    """Return the ``n`` most frequent items per sliding window, given :func:`pane_counts` output.

    Only pre-aggregated counts are replicated across overlapping windows. Ties are
    broken by ascending item.
    """
    windowed = assign_windows(panes, "pane", size, slide)
    counts = aggregate_by_key(
        windowed, ["window_end", item_col], item_count=sum_of("item_count")
    )
    ranked = top_n_per_key(counts, ["window_end"], n, F.desc("item_count"), item_col)
    return ranked.select("window_end", "rank", item_col, "item_count")


def aggregate_sessions(
    rows: DataFrame,
    keys: Sequence[str],
    time: Column | str,
    gap: Column | int,
    **totals: MergeableAggregate,
) -> DataFrame:
    """Aggregate by key and session, bounded by ``session_start`` and ``session_end``.

    Each row spans ``time`` to ``time + gap``, where ``gap`` may vary per row.
    Overlapping or adjacent spans with the same key form a session. Rows without
    a timestamp or a positive gap are dropped.
    """
    spans = rows.withColumn(
        "session_start", F.col(time) if isinstance(time, str) else time
    )
    spans = spans.withColumn("session_end", F.try_add("session_start", F.lit(gap)))
    return merge_sessions(spans.filter("session_end > session_start"), keys, **totals)


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], **totals: MergeableAggregate
) -> DataFrame:
    """Merge overlapping or adjacent spans, including previously computed sessions.

    Unlike ``session_window``, this neither sorts all of a key's rows in one task nor
    requires a grouping key, and a single session may be arbitrarily long.
    """
    bounds = {"session_end": max_of("session_end")}
    spans_by_start = materialize(
        aggregate_by_key(spans, [*keys, "session_start"], **bounds, **totals)
    )
    continues_session = F.col("session_start") <= F.col("_reach")
    new_session_start = F.when(continues_session, None).otherwise(
        F.col("session_start")
    )
    sessionized = (
        OrderedRows.of(spans_by_start, keys, ["session_start"])
        .running_before(_reach=max_of("session_end"))
        .running(_opened=max_of(new_session_start))
        .rows
    )
    merge_aggs = to_merge_aggregates(totals)
    return aggregate_by_key(
        sessionized,
        [*keys, F.col("_opened").alias("session_start")],
        **bounds,
        **merge_aggs,
    )
