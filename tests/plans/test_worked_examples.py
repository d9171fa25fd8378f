"""Test sensor queries on small inputs with hand-computed expected results."""

from __future__ import annotations

import pytest

from tests.support import ARRIVAL_TIME, assert_rows_equal, delivered
from weirhouse.plans.sensors import event_time, intake, joins, levels, windows
from weirhouse.sources.feeds import SENSOR_CHECKS, SENSOR_READINGS

# (sensor ID, event time, level) in arrival order. Event time jumps to 22, then older events arrive.
OUT_OF_ORDER_READINGS = [
    ("s1", 1, 1),
    *(("s2", ts, 2) for ts in (2, 2, 1, 2, 22, 22, 12, 2, 2)),
    ("s1", 3, 3),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, readings, checks=()):
        for feed, rows in ((SENSOR_READINGS, readings), (SENSOR_CHECKS, checks)):
            delivered(
                feed,
                [(seq, ARRIVAL_TIME, *row) for seq, row in enumerate(rows)],
                tmp_path,
            )
        return query(spark, str(tmp_path))

    return run_query


def test_tumbling_windows_include_late_readings(run):
    counts_df = run(windows.tumbling_windows, OUT_OF_ORDER_READINGS)
    assert_rows_equal(
        counts_df.select("sensor_id", "window_start", "reading_count"),
        [("s1", 0, 2), ("s2", 0, 6), ("s2", 10, 1), ("s2", 20, 2)],
    )


def test_returns_two_most_frequent_levels_per_window(run):
    early_rows = [
        (end, *ranked_level)
        for end in (5, 10)
        for ranked_level in [(1, 2, 6), (2, 1, 1)]
    ]
    later_rows = [(15, 1, 2, 1), (20, 1, 2, 1), (25, 1, 2, 2), (30, 1, 2, 2)]
    assert_rows_equal(
        run(windows.window_top_values, OUT_OF_ORDER_READINGS), early_rows + later_rows
    )


def test_out_of_order_reading_is_late_only_if_its_window_is_closed(run):
    late_df = run(event_time.late_row_split, OUT_OF_ORDER_READINGS).filter(
        "status != 'on_time'"
    )
    assert_rows_equal(
        late_df.select("seq", "status"), [(8, "late"), (9, "late"), (10, "late")]
    )


def test_duplicate_timers_fire_once_and_latest_timers_stay_pending(run):
    assert_rows_equal(
        run(event_time.timer_alerts, OUT_OF_ORDER_READINGS),
        [("s1", 6), ("s1", 8), ("s2", 6), ("s2", 7), ("s2", 17)],
    )


@pytest.mark.parametrize(
    ("query", "pairs"),
    [
        (joins.sensor_interval_join, [(0, 0), (1, 0), (3, 3)]),
        (joins.sensor_window_join, [(0, 0), (1, 0), (2, 2)]),
    ],
)
def test_interval_and_window_joins_use_different_time_bounds(run, query, pairs):
    readings = [("a", 1, 0), ("a", 2, 0), ("b", 3, 0), ("c", 4, 0)]
    checks = [("a", 1, 0), ("a", 11, 0), ("b", 0, 0), ("c", 5, 0)]
    assert_rows_equal(
        run(query, readings, checks).select("reading_seq", "check_seq"), pairs
    )


def test_jump_of_exactly_ten_does_not_trigger_alert(run):
    alerts_df = run(levels.jump_alerts, [("s1", 0, level) for level in (11, 21, 32)])
    assert_rows_equal(alerts_df.select("previous_vc", "vc"), [(0, 11), (21, 32)])


def test_smoothing_rounds_towards_negative_infinity(run):
    smoothed_df = run(levels.keyed_reduce, [("s1", 0, level) for level in (4, 7, -10)])
    assert_rows_equal(smoothed_df.select("seq", "smoothed"), enumerate([4, 5, -3]))


def test_flat_map_emits_sensor_specific_fields(run):
    emitted_df = run(
        intake.sensor_flat_map, [("s1", 1, 5), ("s2", 2, None), ("s3", 3, 7)]
    )
    assert_rows_equal(emitted_df, [(0, 0, "5"), (1, 0, "2"), (1, 1, None)])
