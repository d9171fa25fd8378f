"""Test sensor jobs for batch/streaming parity and streaming-specific behavior."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.plans.feeds import ONE_FILE_PER_TRIGGER
from tests.support import (
    ARRIVAL_TIME,
    IncrementalFileWriter,
    make_input_writer,
    assert_rows_equal,
    delivered,
    frame,
)
from weirhouse.plans.sensors import event_time, intake, joins, levels, windows
from weirhouse.sources.feeds import (
    SENSOR_CHECKS,
    SENSOR_LINES,
    SENSOR_READINGS,
    SENSOR_THRESHOLDS,
)


def at(seconds: int):
    return ARRIVAL_TIME + timedelta(seconds=seconds)


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (levels.run_level_means, levels.running_avg),
        (levels.run_level_peaks, levels.running_max_by),
        (levels.run_top_levels, levels.running_top_k),
        (levels.run_level_smoothing, levels.keyed_reduce),
        (windows.run_level_sessions, windows.dynamic_sessions),
        (windows.run_arrival_windows, windows.arrival_windows),
        (partial(windows.run_time_windows, slide=5), windows.sliding_windows),
        (
            partial(windows.run_count_windows, size=4, step=2),
            windows.sliding_count_windows,
        ),
    ],
)
def test_streaming_job_matches_batch_query(spark, data_dir, tmp_path, job, query):
    feed = SENSOR_LINES if query is windows.arrival_windows else SENSOR_READINGS
    writer = IncrementalFileWriter(
        pq.read_table(feed.path(data_dir)), tmp_path / "in", files=3
    )
    writer.deliver(3)
    expected_df = query(spark, data_dir)
    actual_df = job(spark, writer.path, f"{tmp_path}/out", pace=ONE_FILE_PER_TRIGGER)
    assert_rows_equal(actual_df.select(*expected_df.columns), expected_df)


def test_rejected_lines_are_stored_unchanged(spark, tmp_path):
    lines = [
        (1, ARRIVAL_TIME, "s,1,2"),
        (2, ARRIVAL_TIME, " s,1, 2"),
        (3, ARRIVAL_TIME, None),
    ]
    intake.run_line_parsing(
        spark, delivered(SENSOR_LINES, lines, tmp_path), f"{tmp_path}/out"
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejects").select("line", "status")
    assert_rows_equal(
        rejected_df, [(" s,1, 2", "bad_number"), (None, "bad_field_count")]
    )


def test_allowed_lateness_updates_count_and_later_rows_go_to_late_output(
    spark, tmp_path
):
    rows = [
        (seq, ARRIVAL_TIME, "s", ts, seq) for seq, ts in enumerate([1, 2, 13, 3, 15, 4])
    ]
    writer = make_input_writer(SENSOR_READINGS, rows, tmp_path, files=2)
    output = f"{tmp_path}/out"
    for expected in ([("s", 0, 10, 2, 0)], [("s", 0, 10, 3, 1)]):
        writer.deliver()
        counts_df = event_time.run_graceful_windows(spark, writer.path, output)
        assert_rows_equal(counts_df.filter("window_start = 0"), expected)
    late_df = spark.read.parquet(f"{output}/late").drop("batch")
    assert_rows_equal(
        late_df, SENSOR_READINGS.read(spark, writer.path).filter("seq = 5")
    )


@pytest.mark.parametrize(
    ("slide", "closed"),
    [
        (10, [(120, 2), (130, 1)]),
        (5, [(115, 1), (120, 2), (125, 2), (130, 1)]),
        (60, [(120, 2)]),
    ],
)
def test_watermark_emits_each_window_once_and_drops_late_rows(
    spark, tmp_path, slide, closed
):
    event_times = [121, 129, 133, 144, 122, 123, 124]
    rows = [(seq, ARRIVAL_TIME, "s", ts, 1) for seq, ts in enumerate(event_times)]
    writer = make_input_writer(SENSOR_READINGS, rows, tmp_path, files=2)
    output = f"{tmp_path}/out"
    for _ in range(2):
        writer.deliver()
        emitted_df = event_time.run_closing_windows(
            spark, writer.path, output, 10, slide
        )
        assert_rows_equal(emitted_df.select("window_start", "reading_count"), closed)


def test_threshold_update_applies_from_its_arrival_time(spark, tmp_path):
    reading_rows = [(seq, at(seq * 10), "s", 0, 5) for seq in range(4)]
    threshold_rows = [
        (1, at(10), "1"),
        (2, at(10), "5"),
        (3, at(20), " 1"),
        (4, at(30), "4"),
    ]
    readings = make_input_writer(SENSOR_READINGS, reading_rows, tmp_path, files=2)
    thresholds = make_input_writer(SENSOR_THRESHOLDS, threshold_rows, tmp_path, files=2)
    for _ in range(2):
        readings.deliver()
        thresholds.deliver()
        alerts_df = joins.run_threshold_alerts(
            spark, readings.path, thresholds.path, f"{tmp_path}/out"
        )
    assert_rows_equal(alerts_df.select("seq", "threshold"), [(0, 0), (3, 4)])


def test_row_is_reclassified_as_late_when_other_stream_advances(spark, tmp_path):
    readings = [(1, at(0), "s", 500, 0), (2, at(300), "s", 100, 0)]
    checks = [(1, at(0), "s", 100, 0), (2, at(120), "s", 501, 0)]
    inputs = (
        delivered(SENSOR_READINGS, readings, tmp_path),
        delivered(SENSOR_CHECKS, checks, tmp_path, files=2),
    )
    result_df = joins.run_on_time_interval_join(
        spark, *inputs, f"{tmp_path}/out", ONE_FILE_PER_TRIGGER
    )
    initial_pairs_df = joins.OnTimeIntervalJoin(spark, f"{tmp_path}/out").pairs.before(
        1
    )
    assert_rows_equal(initial_pairs_df.select("reading_seq", "check_seq"), [(2, 1)])
    assert_rows_equal(
        result_df.select("kind", "reading_seq", "check_seq"),
        [("match", 1, 2), ("late_reading", 2, None)],
    )


def test_every_reading_is_windowed_or_written_to_late_output(spark, tmp_path):
    rows = [
        (seq, ARRIVAL_TIME, "s", ts, 1)
        for seq, ts in enumerate([-5, 1, 12, 2, 13, 3, 25])
    ]
    source = delivered(SENSOR_READINGS, rows, tmp_path)
    output = f"{tmp_path}/out"
    closed_df = event_time.run_closing_windows(spark, source, output)
    assert_rows_equal(
        closed_df.select("window_start", "reading_count"), [(-10, 1), (0, 2), (10, 2)]
    )
    assert_rows_equal(spark.read.parquet(f"{output}/late").select("ts"), [(3,)])
    assert_rows_equal(
        spark.read.parquet(f"{output}/open").select("reading_count"), [(1,)]
    )


def test_flow_is_interpolated_and_extrapolated_from_rating_curve(spark):
    ratings_df = frame(
        spark, "level bigint, flow int", [(20, 30), (10, 10), (15, None), (40, 50)]
    )
    flows = {None: None, -7: 0.0, 8: 6.0, 15: 20.0, 20: 30.0, 2**31 - 1: 2.0**31 + 9}
    assert_rows_equal(
        intake.with_flow(frame(spark, "vc int", zip(flows)), ratings_df), flows.items()
    )
