"""Event-time jobs: late readings, grace periods and timers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.lateness import with_window_status
from weirhouse.operators.routing import union_all
from weirhouse.operators.totals import earliest_per_key, max_of, row_count, sum_of
from weirhouse.plans.sensors.model import ARRIVAL_ORDER, SENSOR_KEY, stream_readings
from weirhouse.plans.sensors.windows import WINDOW_SECONDS
from weirhouse.sources.feeds import SENSOR_READINGS
from weirhouse.storage import run_in_parallel, create_scratch_dir
from weirhouse.streaming.arrival import run_in_arrival_order
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace, run_batches
from weirhouse.streaming.tables import AppendTable, FirstSeenTable, TotalsTable
from weirhouse.streaming.watermarks import WatermarkedWindowAggregator

WATERMARK_DELAY_SECONDS = 3
GRACE_SECONDS = 2
TIMER_SECONDS = 5


def _run_with_lateness_status(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    pace: Pace,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Pass each batch with its ``status`` to ``write_batch``; append late readings to ``late``."""
    late_table = AppendTable(spark, f"{output_path}/late")
    progress_table = TotalsTable(
        spark, f"{output_path}/progress", [], {"ts": max_of("ts")}
    )

    def process_batch(batch: MicroBatch) -> None:
        rows = batch.rows
        previous_max_ts = (
            progress_table.before(batch.id).first()["ts"] if batch.id else None
        )
        classified = batch.share(
            with_window_status(
                rows,
                "ts",
                ARRIVAL_ORDER,
                WINDOW_SECONDS,
                WATERMARK_DELAY_SECONDS,
                GRACE_SECONDS,
                previous_max_ts,
            )
        )
        run_in_parallel(
            spark,
            lambda: write_batch(classified, batch.id),
            lambda: late_table.write(
                classified.filter("status = 'late'").select(*rows.columns), batch.id
            ),
            lambda: progress_table.add(rows, batch.id),
        )

    stream = stream_readings(spark, readings_path, pace.whole_backlog)
    run_in_arrival_order(stream, output_path, process_batch, pace)


def run_late_split(
    spark: SparkSession, readings_path: str, output_path: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Record and return each reading's status, writing late readings to a side output."""
    status_table = AppendTable(spark, f"{output_path}/status")

    def write_statuses(classified: DataFrame, batch_id: int) -> None:
        columns = "seq", "sensor_id", "ts", "window_end", "high_ts", "status"
        status_table.write(classified.select(*columns), batch_id)

    _run_with_lateness_status(spark, readings_path, output_path, pace, write_statuses)
    return status_table.read()


def late_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading as on time for its window, within the grace period, or late."""
    return run_late_split(
        spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark)
    )


def run_graceful_windows(
    spark: SparkSession, readings_path: str, output_path: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain and return window counts, including readings that arrive in the grace period."""
    windows_table = TotalsTable(
        spark,
        f"{output_path}/windows",
        [*SENSOR_KEY, "window_start", "window_end"],
        {
            "reading_count": row_count(),
            "grace_count": sum_of(F.expr("int(status = 'grace')")),
        },
    )

    def update_window_counts(classified: DataFrame, batch_id: int) -> None:
        windows_table.add(classified.filter("status != 'late'"), batch_id)

    _run_with_lateness_status(
        spark, readings_path, output_path, pace, update_window_counts
    )
    return windows_table.read()


def windows_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted readings per sensor and window, and how many arrived in the grace period."""
    return run_graceful_windows(
        spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark)
    )


def run_closing_windows(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    size: int = WINDOW_SECONDS,
    slide: int | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append each sensor's windows once, as the watermark closes them, and return them.

    Readings that arrive after their window has closed are written to the ``late`` table.
    """
    stream = stream_readings(spark, readings_path, pace.whole_backlog)
    aggregates = {"reading_count": row_count(), "vc_sum": sum_of("vc")}
    aggregator = WatermarkedWindowAggregator(
        spark,
        output_path,
        SENSOR_KEY,
        "ts",
        WATERMARK_DELAY_SECONDS,
        size,
        slide,
        **aggregates,
    )
    run_in_arrival_order(stream, output_path, aggregator.advance, pace)
    return aggregator.closed.read()


def closed_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-second windows closed by a 3-second watermark by the end of the input."""
    return run_closing_windows(
        spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark)
    )


def run_timers(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    delay: int = TIMER_SECONDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Set a timer ``delay`` seconds after each reading; append and return the fired timers.

    A timer fires when the watermark passes its deadline.
    """
    timer_keys = ["deadline", *SENSOR_KEY]
    fired_table = FirstSeenTable(spark, f"{output_path}/fired", timer_keys)
    pending_table = AppendTable(spark, f"{output_path}/pending")

    def process_batch(batch: MicroBatch) -> None:
        previous_pending = pending_table.batch(batch.id - 1) if batch.id else None
        timers = union_all(batch.rows, previous_pending)
        # The latest reading's timer is always pending, so max event time persists across batches.
        max_event_time = F.lit(timers.agg(F.max("ts")).first()[0])
        is_due = F.col("deadline") < F.try_subtract(
            max_event_time, F.lit(WATERMARK_DELAY_SECONDS)
        )
        pending_timers = earliest_per_key(
            timers.filter(~is_due.eqNullSafe(True)), timer_keys, "seq"
        )
        run_in_parallel(
            spark,
            lambda: fired_table.admit(timers.filter(is_due), batch.id),
            lambda: pending_table.write(pending_timers, batch.id),
        )

    deadline = F.try_add("ts", F.lit(delay)).alias("deadline")
    stream = stream_readings(spark, readings_path, pace).select(
        "seq", *SENSOR_KEY, "ts", deadline
    )
    run_batches(stream, output_path, process_batch, pace)
    return fired_table.read().select(*SENSOR_KEY, "deadline")


def timer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's 5-second timers that have fired by the end of the input."""
    return run_timers(spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark))
