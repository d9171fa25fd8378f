"""Window aggregations and joins that use a watermark to finalize results and evict state.

Use these when each result must be final and emitted promptly, exactly once, and
state must stay small. Spark's built-in watermark advances once per micro-batch and
silently drops late rows. This one advances after every record, so results do not
depend on micro-batch boundaries, and late rows are written to a side table.

Run these operators with ``run_in_arrival_order``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.joins import interval_join
from weirhouse.operators.lateness import with_max_event_time
from weirhouse.operators.routing import union_all
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.operators.totals import (
    MergeableAggregate,
    max_of,
    to_merge_aggregates,
    aggregate_by_key,
)
from weirhouse.operators.windows import assign_windows
from weirhouse.storage import run_in_parallel
from weirhouse.streaming.runner import MicroBatch
from weirhouse.streaming.tables import AppendTable, TotalsTable

# The maximum event time of all records that arrived before a given row.
MAX_EVENT_TIME_COLUMN = "high_time"


def has_passed(max_event_time: Column, time_column: str, delay: int) -> Column:
    """Return whether ``max_event_time`` is at least ``delay`` past ``time_column``. Never null."""
    return F.coalesce(
        max_event_time.cast("decimal(20,0)") - F.col(time_column) >= delay, F.lit(False)
    )


class EventTimeTracker:
    """Tracks a stream's maximum event time across batches and restarts."""

    def __init__(self, spark: SparkSession, output: str, time: str) -> None:
        self.time = time
        self._progress = TotalsTable(
            spark, f"{output}/progress", [], {time: max_of(time)}
        )

    def advance(self, rows: DataFrame, batch: MicroBatch) -> tuple[DataFrame, Column]:
        """Update the maximum event time from a batch.

        Return the rows with ``MAX_EVENT_TIME_COLUMN`` as of each row's arrival, and the
        maximum event time after the batch.
        """
        self._progress.add(rows, batch.id)
        previous_max = self._reached(batch.id) if batch.id else None
        annotated_df = with_max_event_time(rows, self.time, ["seq"], previous_max)
        max_event_time = F.lit(self._reached(batch.id + 1))
        return (
            batch.cache(
                annotated_df.withColumnRenamed(
                    f"high_{self.time}", MAX_EVENT_TIME_COLUMN
                )
            ),
            max_event_time,
        )

    def _reached(self, batch_id: int) -> int | None:
        return self._progress.before(batch_id).first()[self.time]


class WatermarkedWindowAggregator:
    """Aggregates by key and window, emitting each window once the watermark closes it.

    A window is appended to ``closed`` when event time is ``delay`` past its end. Windows
    can be tumbling, sliding or have gaps, as in ``operators.windows.assign_windows``.
    A row is written to ``late`` once for each of its windows that closed before it arrived.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        keys: Sequence[str],
        time: str,
        delay: int,
        size: int,
        slide: int | None = None,
        **aggregates: MergeableAggregate,
    ) -> None:
        self.keys = [*keys, "window_start", "window_end"]
        self.delay = delay
        self.shape = time, size, slide
        self.totals = aggregates
        self.closed = AppendTable(spark, f"{output}/closed")
        self.late = AppendTable(spark, f"{output}/late")
        self.open = AppendTable(spark, f"{output}/open")
        self._clock = EventTimeTracker(spark, output, time)

    def advance(self, batch: MicroBatch) -> DataFrame:
        """Process a batch and return the windows it closes."""
        annotated_df, max_event_time = self._clock.advance(batch.rows, batch)
        windowed_df = assign_windows(annotated_df, *self.shape)
        is_late = has_passed(F.col(MAX_EVENT_TIME_COLUMN), "window_end", self.delay)
        partials_df = aggregate_by_key(
            windowed_df.filter(~is_late), self.keys, **self.totals
        )
        combined_df = union_all(
            partials_df, self.open.batch(batch.id - 1) if batch.id else None
        )
        aggregated_df = batch.share(
            aggregate_by_key(combined_df, self.keys, **to_merge_aggregates(self.totals))
        )
        is_closed = has_passed(max_event_time, "window_end", self.delay)
        closed_df, *_ = run_in_parallel(
            self.closed.spark,
            lambda: self.closed.write(aggregated_df.filter(is_closed), batch.id),
            lambda: self.open.write(aggregated_df.filter(~is_closed), batch.id),
            lambda: self.late.write(windowed_df.filter(is_late), batch.id),
        )
        return closed_df


class ExpiringAntiJoin:
    """A streaming anti join that appends left rows to ``unmatched`` if they expire without a match.

    A right row matches if it has the same join keys and an event time within
    ``tolerance``. A left row expires when event time is ``tolerance + delay`` past its
    own, and matches that arrive later are ignored. Expired state is evicted on both
    sides. Event time is tracked over the whole stream, so rows expire even while one
    side is idle.

    ``late_left`` receives left rows that had already expired on arrival, which are
    excluded from the join. ``late_right`` receives right rows that arrived too late to
    match a left row with the same event time. These can still match pending left rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        on: Sequence[str],
        time: str,
        tolerance: int,
        delay: int,
    ) -> None:
        self.on = on
        self.reach = tolerance
        self.patience = tolerance + delay
        self.clock = EventTimeTracker(spark, output, time)
        self.unmatched = AppendTable(spark, f"{output}/unmatched")
        self.late_left = AppendTable(spark, f"{output}/late_left")
        self.late_right = AppendTable(spark, f"{output}/late_right")
        self._waiting = AppendTable(spark, f"{output}/waiting")
        self._partners = AppendTable(spark, f"{output}/partners")

    def advance(
        self, left: DataFrame, right: DataFrame, max_event_time: Column, batch_id: int
    ) -> None:
        """Process both sides of a batch, which must already be annotated by ``clock``."""
        time_column = self.clock.time
        is_late = has_passed(F.col(MAX_EVENT_TIME_COLUMN), time_column, self.patience)
        pending_df, candidates_df = left.filter(~is_late).drop(
            MAX_EVENT_TIME_COLUMN
        ), right.select(*self.on, time_column, MAX_EVENT_TIME_COLUMN)
        if batch_id:
            pending_df = union_all(pending_df, self._waiting.batch(batch_id - 1))
            candidates_df = union_all(candidates_df, self._partners.batch(batch_id - 1))
        # Deduplicate right rows by join key and event time; only the first arrival matters.
        first_arrival = F.min(F.struct(MAX_EVENT_TIME_COLUMN))[
            MAX_EVENT_TIME_COLUMN
        ].alias(MAX_EVENT_TIME_COLUMN)
        non_null_df = candidates_df.dropna(subset=[*self.on, time_column])
        candidates_df = materialize_if_large(
            non_null_df.groupBy(*self.on, time_column).agg(first_arrival)
        )
        unmatched_df = materialize_if_large(
            pending_df.join(
                self._met(pending_df, candidates_df),
                [*self.on, time_column],
                "left_anti",
            )
        )
        unmatched_df = unmatched_df.select(*pending_df.columns)

        is_left_expired = has_passed(max_event_time, time_column, self.patience)
        is_right_expired = has_passed(
            max_event_time, time_column, self.reach + self.patience
        )
        run_in_parallel(
            self.unmatched.spark,
            lambda: self.unmatched.write(
                unmatched_df.filter(is_left_expired), batch_id
            ),
            lambda: self._waiting.write(
                unmatched_df.filter(~is_left_expired), batch_id
            ),
            lambda: self._partners.write(
                candidates_df.filter(~is_right_expired), batch_id
            ),
            lambda: self.late_left.write(left.filter(is_late), batch_id),
            lambda: self.late_right.write(right.filter(is_late), batch_id),
        )

    def _met(self, pending_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Return the join keys and event times of pending left rows that matched before expiring."""
        time_column = self.clock.time
        joined_df = interval_join(
            pending_df.select(*self.on, time_column).distinct(),
            candidates_df.withColumnRenamed(time_column, "_partner_time"),
            self.on,
            (time_column, "_partner_time"),
            (-self.reach, self.reach),
        )
        is_on_time = ~has_passed(
            F.col(MAX_EVENT_TIME_COLUMN), time_column, self.patience
        )
        return joined_df.filter(is_on_time).select(*self.on, time_column).distinct()
