"""Streaming time window and session aggregations that accept arbitrarily late data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from weirhouse.operators.totals import MergeableAggregate, to_merge_aggregates
from weirhouse.operators.windows import (
    assign_windows,
    merge_sessions,
    aggregate_sessions,
)
from weirhouse.streaming.runner import MicroBatch, Pace, run_batches
from weirhouse.streaming.tables import MergeTable, TotalsTable


def maintain_windows(
    stream: DataFrame,
    output: str,
    pace: Pace,
    keys: Sequence[str],
    time: Column | str,
    size: int,
    slide: int | None = None,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Incrementally compute ``operators.windows.aggregate_windows`` and return the result table."""
    windows_table = TotalsTable(
        stream.sparkSession,
        f"{output}/windows",
        [*keys, "window_start", "window_end"],
        aggregates,
    )

    def process_batch(batch: MicroBatch) -> None:
        windows_table.add(assign_windows(batch.rows, time, size, slide), batch.id)

    run_batches(stream, output, process_batch, pace)
    return windows_table.read()


def maintain_sessions(
    stream: DataFrame,
    output: str,
    pace: Pace,
    keys: Sequence[str],
    time: Column | str,
    gap: Column | int,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Incrementally compute ``operators.windows.aggregate_sessions`` and return the result table.

    Each batch stores its own sessions. Overlapping or adjacent sessions are merged
    on read, so a late row can bridge two existing sessions.
    """
    merge = partial(merge_sessions, keys=keys, **to_merge_aggregates(aggregates))
    sessions_table = MergeTable(stream.sparkSession, f"{output}/sessions", merge)

    def process_batch(batch: MicroBatch) -> None:
        sessions_table.write(
            aggregate_sessions(batch.rows, keys, time, gap, **aggregates), batch.id
        )

    run_batches(stream, output, process_batch, pace)
    return sessions_table.read()
