"""Time, session and count window aggregations over the sensor feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import floor_div
from weirhouse.operators import running
from weirhouse.operators.routing import union_all
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.operators.totals import (
    MergeableAggregate,
    max_of,
    min_of,
    row_count,
    sum_of,
)
from weirhouse.operators.windows import (
    pane_counts,
    aggregate_sessions,
    window_top_n,
    aggregate_windows,
)
from weirhouse.plans.sensors.model import (
    ARRIVAL_ORDER,
    SENSOR_KEY,
    load_readings,
    stream_readings,
)
from weirhouse.sources.feeds import SENSOR_LINES, SENSOR_READINGS
from weirhouse.storage import create_scratch_dir
from weirhouse.streaming.arrival import run_in_arrival_order
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace, run_batches
from weirhouse.streaming.state import RowNumberAssigner
from weirhouse.streaming.tables import TotalsTable
from weirhouse.streaming.windows import maintain_sessions, maintain_windows

WINDOW_SECONDS = 10
SLIDE_SECONDS = 5
SESSION_GAP_SECONDS = 5
FEED_GAP_MS = 10_000
TOP_VALUES = 2

# A reading's session gap is one second per this many level units, capped at the maximum.
_LEVEL_UNITS_PER_GAP_SECOND = 5
_MAX_GAP_SECONDS = 60


def _count_and_sum_aggregates() -> dict[str, MergeableAggregate]:
    return {"reading_count": row_count(), "vc_sum": sum_of("vc")}


def _stream_levels(spark: SparkSession, readings: str, pace: Pace) -> DataFrame:
    return stream_readings(spark, readings, pace).select(*SENSOR_KEY, "ts", "vc")


def run_time_windows(
    spark: SparkSession,
    readings: str,
    output: str,
    size: int = WINDOW_SECONDS,
    slide: int | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return event-time window aggregates per sensor, with no lateness limit."""
    stream = _stream_levels(spark, readings, pace)
    aggregates = {**_count_and_sum_aggregates(), "vc_max": max_of("vc")}
    return maintain_windows(
        stream, output, pace, SENSOR_KEY, "ts", size, slide, **aggregates
    )


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings in ten-second tumbling event-time windows."""
    return run_time_windows(
        spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark)
    )


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings in ten-second windows that slide every five seconds."""
    readings = load_readings(spark, data_dir)
    return aggregate_windows(
        readings,
        SENSOR_KEY,
        "ts",
        WINDOW_SECONDS,
        SLIDE_SECONDS,
        **_count_and_sum_aggregates(),
    )


def gapped_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the first ten seconds of every minute across all sensors."""
    readings = load_readings(spark, data_dir)
    return aggregate_windows(
        readings, [], "ts", WINDOW_SECONDS, slide=60, **_count_and_sum_aggregates()
    )


def run_top_values(
    spark: SparkSession,
    readings: str,
    output: str,
    n: int = TOP_VALUES,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain level counts per pane, and return each sliding window's most frequent levels."""
    size_and_slide = WINDOW_SECONDS, SLIDE_SECONDS
    panes = TotalsTable(
        spark, f"{output}/panes", ["pane", "vc"], {"item_count": row_count()}
    )

    def process_batch(batch: MicroBatch) -> None:
        panes.write(pane_counts(batch.rows, "vc", "ts", *size_and_slide), batch.id)

    run_batches(
        stream_readings(spark, readings, pace).select("ts", "vc"),
        output,
        process_batch,
        pace,
    )
    return window_top_n(panes.read(), "vc", *size_and_slide, n).withColumnRenamed(
        "item_count", "vc_count"
    )


def window_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most frequent levels across sensors per 10s window, sliding every 5s."""
    return run_top_values(
        spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark)
    )


def run_sessions(
    spark: SparkSession,
    readings: str,
    output: str,
    gap: int = SESSION_GAP_SECONDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return session windows per sensor. A late reading may merge two sessions."""
    stream = _stream_levels(spark, readings, pace)
    return maintain_sessions(
        stream, output, pace, SENSOR_KEY, "ts", gap, **_count_and_sum_aggregates()
    )


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings in session windows with a five-second inactivity gap."""
    return run_sessions(
        spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark)
    )


def _dynamic_session_gap() -> Column:
    return F.least(
        floor_div("vc", _LEVEL_UNITS_PER_GAP_SECOND), F.lit(_MAX_GAP_SECONDS)
    )


def run_level_sessions(
    spark: SparkSession, readings: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain and return session windows with a dynamic gap based on each reading's level."""
    stream = _stream_levels(spark, readings, pace)
    gap = _dynamic_session_gap()
    return maintain_sessions(
        stream, output, pace, SENSOR_KEY, "ts", gap, reading_count=row_count()
    )


def dynamic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's readings in session windows whose gap grows with the level."""
    readings = load_readings(spark, data_dir)
    return aggregate_sessions(
        readings, SENSOR_KEY, "ts", _dynamic_session_gap(), reading_count=row_count()
    )


def _count_and_first_aggregates() -> dict[str, MergeableAggregate]:
    record = F.expr("struct(seq AS first_seq, line AS first_line)")
    return {"record_count": row_count(), "first": min_of(record)}


def run_arrival_windows(
    spark: SparkSession,
    lines: str,
    output: str,
    size: int = WINDOW_SECONDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return the raw line count and first line per arrival-time window."""
    stream = SENSOR_LINES.stream(spark, lines, pace)
    arrival_time = F.unix_seconds("arrived_at")
    windows = maintain_windows(
        stream, output, pace, [], arrival_time, size, **_count_and_first_aggregates()
    )
    return windows.select("*", "first.*").drop("first")


def arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw line count and first line per ten-second arrival-time window."""
    lines = SENSOR_LINES.load(spark, data_dir)
    arrival_time = F.unix_seconds("arrived_at")
    windows = aggregate_windows(
        lines, [], arrival_time, WINDOW_SECONDS, **_count_and_first_aggregates()
    )
    return windows.select("*", "first.*").drop("first")


def arrival_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines in arrival-time session windows with a ten-second inactivity gap."""
    lines = SENSOR_LINES.load(spark, data_dir)
    arrival_time = F.unix_millis("arrived_at")
    sessions = aggregate_sessions(
        lines, [], arrival_time, FEED_GAP_MS, record_count=row_count()
    )
    return sessions.withColumnsRenamed(
        {"session_start": "start_ms", "session_end": "end_ms"}
    )


def _count_window_aggregates() -> dict[str, MergeableAggregate]:
    return {
        "first_seq": min_of("seq"),
        "last_seq": max_of("seq"),
        **_count_and_sum_aggregates(),
    }


def _filter_closed_windows(windows: DataFrame) -> DataFrame:
    return windows.filter("is_closed").drop("is_closed")


def sensor_count_windows(readings: DataFrame, size: int, step: int) -> DataFrame:
    """Aggregate each sensor's last ``size`` readings after every ``step`` readings."""
    numbered = running.running_count(readings, SENSOR_KEY, ARRIVAL_ORDER, "n")
    windows = running.count_windows(
        numbered, SENSOR_KEY, "n", size, step, **_count_window_aggregates()
    )
    return _filter_closed_windows(windows)


def run_count_windows(
    spark: SparkSession,
    readings: str,
    output: str,
    size: int,
    step: int,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain :func:`sensor_count_windows` on a stream, and return the closed windows."""
    aggregates = _count_window_aggregates()
    row_number_assigner = RowNumberAssigner(spark, output, SENSOR_KEY, "n")
    windows = TotalsTable(
        spark,
        f"{output}/windows",
        [*SENSOR_KEY, "window_no"],
        {**aggregates, "is_closed": max_of("is_closed")},
    )

    def process_batch(batch: MicroBatch) -> None:
        numbered = row_number_assigner.advance(batch.rows, batch.id)
        windows.write(
            running.count_windows(numbered, SENSOR_KEY, "n", size, step, **aggregates),
            batch.id,
        )

    stream = stream_readings(spark, readings, pace.whole_backlog)
    run_in_arrival_order(stream, output, process_batch, pace)
    return _filter_closed_windows(windows.read())


def count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings in complete tumbling count windows of size five."""
    return sensor_count_windows(load_readings(spark, data_dir), 5, 5).drop(
        "reading_count"
    )


def sliding_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's last four readings after every second reading."""
    return sensor_count_windows(load_readings(spark, data_dir), 4, 2).drop("window_no")


def global_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the last five readings across all sensors, with step sizes of five and two."""
    readings = load_readings(spark, data_dir).select("seq", "vc")
    numbered = materialize_if_large(
        running.running_count(readings, [], ARRIVAL_ORDER, "n")
    )

    def aggregate_with_step(step: int) -> DataFrame:
        windows = running.count_windows(
            numbered, [], "n", 5, step, **_count_window_aggregates()
        )
        return (
            _filter_closed_windows(windows)
            .select(F.lit(step).alias("step_size"), "*")
            .drop("first_seq")
        )

    return union_all(aggregate_with_step(5), aggregate_with_step(2))
