"""Join sensor readings with checks (control measurements) and alert thresholds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import parse_strict_integer
from weirhouse.functions.times import floor_div
from weirhouse.operators.joins import as_of_join, interval_join, window_join
from weirhouse.operators.lateness import with_multi_feed_lateness
from weirhouse.operators.routing import union_feeds, union_all
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.operators.totals import latest_per_key, max_of
from weirhouse.plans.sensors.intake import stream_readings_and_checks
from weirhouse.plans.sensors.model import SENSOR_KEY, stream_readings
from weirhouse.sources.feeds import SENSOR_CHECKS, SENSOR_READINGS, SENSOR_THRESHOLDS
from weirhouse.storage import run_in_parallel, create_scratch_dir
from weirhouse.streaming.joins import StreamJoin, Vicinity
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace, run_batches
from weirhouse.streaming.tables import AppendTable, KeyedTable, TotalsTable

JOIN_TOLERANCE_SECONDS = 2
JOIN_WINDOW_SECONDS = 5

_FEEDS = ("reading", "check")


def _stream_measurements(
    spark: SparkSession, readings: str, checks: str, pace: Pace
) -> DataFrame:
    return stream_readings_and_checks(spark, readings, checks, pace).dropna(
        subset=["sensor_id", "ts"]
    )


def _prepare_join_inputs(
    readings: DataFrame, checks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        readings.selectExpr(
            "seq AS reading_seq", "sensor_id", "ts AS reading_ts", "vc"
        ),
        checks.selectExpr(
            "seq AS check_seq", "sensor_id", "ts AS check_ts", "vc AS check_vc"
        ),
    )


def pairs_in_interval(readings: DataFrame, checks: DataFrame) -> DataFrame:
    """Join each reading to the same sensor's checks up to two seconds before or after it."""
    bounds = -JOIN_TOLERANCE_SECONDS, JOIN_TOLERANCE_SECONDS
    pairs = interval_join(
        *_prepare_join_inputs(readings, checks),
        SENSOR_KEY,
        ("reading_ts", "check_ts"),
        bounds,
    )
    return pairs.select(
        "reading_seq",
        "check_seq",
        "sensor_id",
        "reading_ts",
        "check_ts",
        "vc",
        "check_vc",
    )


def pairs_in_window(readings: DataFrame, checks: DataFrame) -> DataFrame:
    """Join readings to checks by sensor and five-second tumbling window."""
    time_cols = "reading_ts", "check_ts"
    pairs = window_join(
        *_prepare_join_inputs(readings, checks),
        SENSOR_KEY,
        time_cols,
        JOIN_WINDOW_SECONDS,
    )
    return pairs.select(
        "reading_seq", "check_seq", "sensor_id", "window_start", "vc", "check_vc"
    )


def _run_join(
    stream: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    tolerance_seconds: int,
    output: str,
    pace: Pace,
) -> DataFrame:
    time_index = Vicinity(SENSOR_KEY, "ts", tolerance_seconds)
    stream_join = StreamJoin(
        stream.sparkSession, output, _FEEDS, join_fn, time_index.around, ["day"]
    )

    def process_batch(batch: MicroBatch) -> None:
        stream_join.advance(time_index.index(batch.rows), batch.id)

    run_batches(stream.drop("arrived_at"), output, process_batch, pace)
    return stream_join.pairs.read()


def run_interval_join(
    spark: SparkSession, readings: str, checks: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append :func:`pairs_in_interval` matches, with no lateness limit, and return them."""
    stream = _stream_measurements(spark, readings, checks, pace)
    return _run_join(stream, pairs_in_interval, JOIN_TOLERANCE_SECONDS, output, pace)


def run_window_join(
    spark: SparkSession, readings: str, checks: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append :func:`pairs_in_window` matches, with no lateness limit, and return them."""
    stream = _stream_measurements(spark, readings, checks, pace)
    return _run_join(stream, pairs_in_window, JOIN_WINDOW_SECONDS, output, pace)


class OnTimeIntervalJoin:
    """An interval join that routes rows behind both feeds' watermarks to side outputs.

    The feeds are read independently, so a batch may contain rows from one feed that
    arrived before stored rows from the other, making those retroactively late.
    Stored rows are therefore re-evaluated from the batch's earliest arrival minute
    onward, and the matches of any that become late are retracted.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.pairs = KeyedTable(spark, f"{output}/pairs", ["reading_seq", "check_seq"])
        self.late = {
            feed: AppendTable(spark, f"{output}/late_{feed}") for feed in _FEEDS
        }
        self._vicinity = Vicinity(SENSOR_KEY, "ts", JOIN_TOLERANCE_SECONDS)
        # (feed, seq) uniquely identifies a row. The other keys enable time-based data skipping.
        self._punctual = KeyedTable(
            spark,
            f"{output}/punctual",
            ["feed", "seq", "minute", "day", "hour", *SENSOR_KEY, "ts"],
        )
        self._progress = TotalsTable(
            spark, f"{output}/progress", ["feed", "minute"], {"ts": max_of("ts")}
        )

    def advance(self, batch: MicroBatch) -> None:
        """Flag late rows in a batch of both feeds, then update the matches and side outputs."""
        arrival_minute = floor_div(F.unix_seconds("arrived_at"), 60)
        new_rows = self._vicinity.index(batch.rows).withColumn("minute", arrival_minute)
        flagged = batch.cache(self._judge(new_rows, batch.id))
        late = flagged.filter("is_late").select(*new_rows.columns)
        on_time = flagged.filter("is_new AND NOT is_late").select(*new_rows.columns)
        run_in_parallel(
            self.spark,
            lambda: self._pair(on_time, late, batch.id),
            lambda: self._set_aside("reading", late, batch),
            lambda: self._set_aside("check", late, batch),
            lambda: self._progress.add(new_rows, batch.id),
            lambda: self._punctual.upsert(
                on_time, batch.id, delete=late if batch.id else None
            ),
        )

    def _judge(self, new_rows: DataFrame, batch_id: int) -> DataFrame:
        rows = new_rows.withColumn("is_new", F.lit(True))
        watermarks = dict.fromkeys(_FEEDS)
        if batch_id > 0:
            needs_recheck = F.col("minute") >= F.lit(
                new_rows.agg(F.min("minute")).first()[0]
            )
            stored = self._punctual.before(
                batch_id, lambda df: df.filter(needs_recheck)
            )
            rows = union_all(
                rows, materialize_if_large(stored.withColumn("is_new", F.lit(False)))
            )
            prior_progress = self._progress.before(batch_id).filter(~needs_recheck)
            max_ts_exprs = [
                F.max(F.when(F.col("feed") == feed, F.col("ts"))) for feed in _FEEDS
            ]
            watermarks = dict(zip(_FEEDS, prior_progress.agg(*max_ts_exprs).first()))
        return with_multi_feed_lateness(
            rows, "feed", "ts", "arrived_at", "seq", watermarks
        )

    def _pair(self, on_time: DataFrame, late: DataFrame, batch_id: int) -> None:
        def join_feeds(df: DataFrame) -> DataFrame:
            return pairs_in_interval(
                *(df.filter(F.col("feed") == feed) for feed in _FEEDS)
            )

        candidates = self._punctual.before(
            batch_id, self._vicinity.around(union_all(on_time, late))
        )
        if candidates is None:
            self.pairs.upsert(join_feeds(on_time), batch_id)
            return
        candidates = materialize_if_large(candidates)
        still_on_time = materialize_if_large(
            candidates.join(late, ["feed", "seq"], "left_anti")
        )
        current_pairs = join_feeds(union_all(on_time, still_on_time))
        self.pairs.upsert(current_pairs, batch_id, delete=join_feeds(candidates))

    def _set_aside(self, feed: str, late: DataFrame, batch: MicroBatch) -> None:
        feed_rows = (
            late.filter(F.col("feed") == feed).select(*batch.rows.columns).drop("feed")
        )
        self.late[feed].write(feed_rows, batch.id)

    def outcomes(self) -> DataFrame:
        """Return the union of the matches and both feeds' late rows, tagged by ``kind``."""
        result = union_feeds(
            {"match": self.pairs.read().drop("vc", "check_vc")}, "kind"
        )
        for feed, table in self.late.items():
            late = table.read().selectExpr(
                f"'late_{feed}' AS kind",
                f"seq AS {feed}_seq",
                "sensor_id",
                f"ts AS {feed}_ts",
            )
            result = result.unionByName(late, allowMissingColumns=True)
        return result


def run_on_time_interval_join(
    spark: SparkSession, readings: str, checks: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain an interval join of on-time rows and a side output of late rows per feed."""
    join = OnTimeIntervalJoin(spark, output)
    run_batches(
        _stream_measurements(spark, readings, checks, pace), output, join.advance, pace
    )
    return join.outcomes()


def _get_io_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    return (
        SENSOR_READINGS.path(data_dir),
        SENSOR_CHECKS.path(data_dir),
        create_scratch_dir(spark),
    )


def sensor_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to the same sensor's checks within two seconds."""
    return run_interval_join(spark, *_get_io_paths(spark, data_dir))


def sensor_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to checks by sensor and five-second tumbling window."""
    return run_window_join(spark, *_get_io_paths(spark, data_dir))


def interval_join_with_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches within two seconds between on-time rows, plus each feed's late rows."""
    return run_on_time_interval_join(spark, *_get_io_paths(spark, data_dir))


def filter_above_threshold(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return readings above the threshold as of their arrival time (initially 0)."""
    parsed = thresholds.withColumn(
        "threshold", parse_strict_integer(F.col("line"), "int")
    )
    threshold_updates = latest_per_key(
        parsed.filter("threshold IS NOT NULL"), ["arrived_at"], "seq"
    )
    return (
        as_of_join(
            readings,
            threshold_updates.select("arrived_at", "threshold"),
            [],
            "arrived_at",
            "seq",
        )
        .fillna({"threshold": 0})
        .filter("vc > threshold")
        .drop("arrived_at")
    )


def run_threshold_alerts(
    spark: SparkSession,
    readings: str,
    thresholds: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append threshold alerts and return them. Thresholds are reloaded for every batch."""
    alerts = AppendTable(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        threshold_updates = SENSOR_THRESHOLDS.read(spark, thresholds)
        alerts.write(filter_above_threshold(batch.rows, threshold_updates), batch.id)

    run_batches(stream_readings(spark, readings, pace), output, process_batch, pace)
    return alerts.read()


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings above the threshold as of their arrival time."""
    input_paths = SENSOR_READINGS.path(data_dir), SENSOR_THRESHOLDS.path(data_dir)
    return run_threshold_alerts(spark, *input_paths, create_scratch_dir(spark))
