"""Running aggregates per sensor, computed in arrival order regardless of event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators import expiry, folds, running, totals
from weirhouse.plans.sensors.model import (
    ARRIVAL_ORDER,
    SENSOR_KEY,
    load_readings,
    stream_readings,
)
from weirhouse.sources.feeds import SENSOR_READINGS
from weirhouse.storage import materialize, create_scratch_dir
from weirhouse.streaming.arrival import run_in_arrival_order
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace
from weirhouse.streaming.state import run_aggregation, run_keyed_scan
from weirhouse.streaming.tables import AppendTable, KeyedTable, matching

JUMP_TOLERANCE = 10
TOP_LEVELS = 3
ENTRY_TTL_MICROS = 5_000_000


def _stream_levels(spark: SparkSession, readings: str, pace: Pace) -> DataFrame:
    """Stream levels as ``bigint`` so that a state row can hold a sum in the same column."""
    stream = stream_readings(spark, readings, pace.whole_backlog)
    return stream.selectExpr("seq", "sensor_id", "bigint(vc) AS vc")


def run_level_sums(
    spark: SparkSession, readings: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append the running sum of levels for each reading and return all results."""
    return run_keyed_scan(
        _stream_levels(spark, readings, pace),
        output,
        pace,
        SENSOR_KEY,
        scan=lambda df: running.running_sum(
            df, SENSOR_KEY, ARRIVAL_ORDER, "vc", "vc_sum"
        ).drop("vc"),
        resume=lambda state: state.selectExpr("sensor_id", "vc_sum AS vc"),
    )


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running sum of levels after every reading."""
    return run_level_sums(
        spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark)
    )


def _select_average_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "seq", "sensor_id", "running_count AS reading_count", "running_avg AS vc_avg"
    )


def run_level_means(
    spark: SparkSession, readings: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append the running average level for each reading and return all results."""
    averages = run_keyed_scan(
        _stream_levels(spark, readings, pace).selectExpr("*", "1L AS n"),
        output,
        pace,
        SENSOR_KEY,
        scan=lambda df: running.running_avg(
            df, SENSOR_KEY, ARRIVAL_ORDER, "vc", stands_for=F.col("n")
        ),
        resume=lambda state: state.selectExpr(
            "sensor_id", "running_sum AS vc", "running_count AS n"
        ),
    )
    return _select_average_columns(averages)


def running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running average level after every reading."""
    return _select_average_columns(
        running.running_avg(
            load_readings(spark, data_dir), SENSOR_KEY, ARRIVAL_ORDER, "vc"
        )
    )


def _to_peak_candidates(readings: DataFrame) -> DataFrame:
    return readings.selectExpr(
        "seq", "sensor_id", "vc", "struct(seq, ts, vc) AS reading"
    )


def _with_running_peak(candidates: DataFrame) -> DataFrame:
    return running.running_max_by(
        candidates, SENSOR_KEY, ARRIVAL_ORDER, "vc", "reading", "peak"
    )


def _select_peak_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "seq",
        "sensor_id",
        "peak.seq AS max_seq",
        "peak.ts AS max_ts",
        "peak.vc AS max_vc",
    )


def run_level_peaks(
    spark: SparkSession, readings: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append the sensor's running peak for each reading and return all results."""
    peaks = run_keyed_scan(
        _to_peak_candidates(stream_readings(spark, readings, pace.whole_backlog)),
        output,
        pace,
        SENSOR_KEY,
        scan=_with_running_peak,
        resume=lambda state: state.selectExpr(
            "sensor_id", "peak.vc", "peak AS reading"
        ),
    )
    return _select_peak_columns(peaks)


def running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running peak after every reading; ties keep the earliest arrival."""
    return _select_peak_columns(
        _with_running_peak(_to_peak_candidates(load_readings(spark, data_dir)))
    )


def _compute_top_levels(readings: DataFrame) -> DataFrame:
    ranked = running.running_top_k(
        readings, SENSOR_KEY, ARRIVAL_ORDER, "vc", TOP_LEVELS, "top_values"
    )
    return ranked.select("seq", "sensor_id", "top_values")


def run_top_levels(
    spark: SparkSession, readings: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append the running top three levels for each reading and return all results."""
    return run_keyed_scan(
        stream_readings(spark, readings, pace.whole_backlog).select(
            "seq", "sensor_id", "vc"
        ),
        output,
        pace,
        SENSOR_KEY,
        scan=_compute_top_levels,
        resume=lambda state: state.selectExpr("sensor_id", "explode(top_values) AS vc"),
    )


def running_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running top three levels after every reading."""
    return _compute_top_levels(load_readings(spark, data_dir))


def halfway(previous: int, level: int) -> int:
    """Return the average of the previous value and the new level, rounded down."""
    return (previous + level) // 2


def smoothed_levels(readings: DataFrame, rule: folds.Reducer = halfway) -> DataFrame:
    """Cumulatively reduce each sensor's levels with ``rule``, seeded with its first level."""
    levels = readings.selectExpr("seq", "sensor_id", "bigint(vc) AS vc")
    return folds.keyed_reduce(
        levels, SENSOR_KEY, ARRIVAL_ORDER, "vc", rule, "smoothed"
    ).drop("vc")


def run_level_smoothing(
    spark: SparkSession, readings: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append the smoothed level for each reading and return all results."""
    return run_keyed_scan(
        _stream_levels(spark, readings, pace),
        output,
        pace,
        SENSOR_KEY,
        scan=smoothed_levels,
        resume=lambda state: state.selectExpr("sensor_id", "smoothed AS vc"),
    )


def keyed_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's smoothed level after every reading."""
    return smoothed_levels(load_readings(spark, data_dir))


def run_jump_alerts(
    spark: SparkSession,
    readings: str,
    output: str,
    tolerance: int = JUMP_TOLERANCE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append readings more than ``tolerance`` from the sensor's previous level (initially 0)."""
    return run_keyed_scan(
        stream_readings(spark, readings, pace.whole_backlog).drop("arrived_at"),
        output,
        pace,
        SENSOR_KEY,
        scan=lambda df: running.with_previous(
            df, SENSOR_KEY, ARRIVAL_ORDER, "vc", first=0
        ),
        resume=lambda state: state.select("sensor_id", "vc"),
        keep=F.abs(F.col("vc").cast("bigint") - F.col("previous_vc")) > tolerance,
    )


def jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that differ from the sensor's previous level by more than ten."""
    return run_jump_alerts(
        spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark)
    )


def run_level_histogram(
    spark: SparkSession, readings: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain and return reading counts per sensor and level."""
    stream = stream_readings(spark, readings, pace)
    counts = totals.value_histogram(stream, SENSOR_KEY, "vc", "vc_count")
    return run_aggregation(counts, output, pace, [*SENSOR_KEY, "vc"])


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per sensor and level."""
    return run_level_histogram(
        spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark)
    )


def run_expiring_histogram(
    spark: SparkSession,
    readings: str,
    output: str,
    ttl_micros: int = ENTRY_TTL_MICROS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append and return each reading's level count and its sensor's unexpired entry count."""
    results = AppendTable(spark, f"{output}/results")
    entries = KeyedTable(spark, f"{output}/entries", [*SENSOR_KEY, "vc"])

    def build_ttl_filter(updates: DataFrame) -> Column:
        return (
            F.col("clock") > F.lit(updates.agg(F.min("clock")).first()[0]) - ttl_micros
        )

    def process_batch(batch: MicroBatch) -> None:
        updates = batch.rows
        state = entries.before(batch.id, matching(updates, SENSOR_KEY))
        if state is not None:
            unexpired = state.filter(build_ttl_filter(updates)).selectExpr(
                "sensor_id", "vc", "clock", "entry_count AS n"
            )
            updates = updates.unionByName(
                materialize(unexpired), allowMissingColumns=True
            )
        counts = expiry.expiring_histogram(
            updates,
            SENSOR_KEY,
            ARRIVAL_ORDER,
            "vc",
            "clock",
            ttl_micros,
            stands_for=F.col("n"),
        )
        written = results.write(counts.filter("seq IS NOT NULL").drop("n"), batch.id)
        entries.upsert(totals.latest_per_key(written, entries.keys, "seq"), batch.id)

    stream = stream_readings(spark, readings, pace.whole_backlog).selectExpr(
        "seq", "sensor_id", "vc", "unix_micros(arrived_at) AS clock", "1L AS n"
    )
    run_in_arrival_order(stream, output, process_batch, pace)
    return results.read().selectExpr(
        "seq",
        "sensor_id",
        "vc",
        "entry_count AS vc_count",
        "live_entries AS live_values",
    )


def expiring_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return level counts with a five-second TTL from the arrival of each entry's last update."""
    return run_expiring_histogram(
        spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark)
    )
