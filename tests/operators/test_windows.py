from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame
from weirhouse.operators.lateness import with_multi_feed_lateness, with_window_status
from weirhouse.operators.totals import row_count
from weirhouse.operators.windows import (
    assign_windows,
    pane_counts,
    aggregate_sessions,
    window_top_n,
)


@pytest.mark.parametrize(("size", "slide"), [(10, 10), (10, 5), (10, 4), (10, 60)])
def test_assigns_row_to_every_window_containing_its_timestamp(spark, size, slide):
    times = range(-70, 70)
    windowed_df = assign_windows(
        frame(spark, "t bigint", zip([*times, None])), "t", size, slide
    )
    starts = range(-120, 120, slide)
    assert_rows_equal(
        windowed_df,
        [(t, s, s + size) for t in times for s in starts if s <= t < s + size],
    )


def test_window_top_n_breaks_ties_by_lowest_item(spark):
    events_df = frame(
        spark, "t bigint, item int", [(1, 9), (2, 9), (3, 4), (6, 5), (7, 4), (22, 1)]
    )
    ranked_df = window_top_n(
        pane_counts(events_df, "item", "t", 10, 5), "item", 10, 5, 2
    )
    assert_rows_equal(
        ranked_df,
        [
            (5, 1, 9, 2),
            (5, 2, 4, 1),
            (10, 1, 4, 2),
            (10, 2, 9, 2),
            (15, 1, 4, 1),
            (15, 2, 5, 1),
        ]
        + [(25, 1, 1, 1), (30, 1, 1, 1)],
    )


def test_sessions_merge_adjacent_and_overlapping_intervals(spark):
    rng = random.Random(6)
    rows = [
        (
            rng.choice("hhhab"),
            rng.randrange(-500, 2_500),
            rng.choice([-1, 0, 1, 2, 5, 5, 60]),
        )
        for _ in range(600)
    ]
    expected = []
    for key, start, gap in sorted(row for row in rows if row[2] > 0):
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            _, session_start, session_end, count = expected.pop()
            expected.append(
                (key, session_start, max(session_end, start + gap), count + 1)
            )
        else:
            expected.append((key, start, start + gap, 1))
    events_df = frame(
        spark, "key string, t bigint, gap int", [*rows, ("h", None, 5), ("h", 1, None)]
    )
    assert_rows_equal(
        aggregate_sessions(events_df, ["key"], "t", F.col("gap"), n=row_count()),
        expected,
    )


def test_session_can_span_all_chunks(spark):
    events_df = frame(spark, "t bigint", zip(range(0, 5_000, 5)))
    assert_rows_equal(
        aggregate_sessions(events_df, [], "t", 5, n=row_count()), [(0, 5_000, 1_000)]
    )


def test_window_status_classifies_on_time_grace_and_late_rows(spark):
    arrivals = [
        (1, "on_time"),
        (12, "on_time"),
        (2, "on_time"),
        (13, "on_time"),
        (3, "grace"),
    ]
    arrivals += [
        (14, "on_time"),
        (9, "grace"),
        (15, "on_time"),
        (9, "late"),
        (10, "on_time"),
    ]
    events_df = frame(
        spark, "seq int, t bigint", [(seq, t) for seq, (t, _) in enumerate(arrivals)]
    )
    result_df = with_window_status(
        events_df, "t", ["seq"], size=10, disorder=3, grace=2
    )
    assert_rows_equal(
        result_df.select("seq", "status"), enumerate(status for _, status in arrivals)
    )


def test_multi_feed_lateness_uses_min_watermark_of_strictly_earlier_arrivals(spark):
    rows = [
        ("a", 1, 50, False),
        ("a", 2, 10, False),
        ("b", 3, 40, False),
        ("a", 3, 10, False),
        ("a", 4, 39, True),
        ("b", 4, 40, False),
        ("a", 5, 45, False),
        ("b", 6, 5, True),
    ]
    schema = "id int, feed string, arrival int, t bigint, expected boolean"
    events_df = frame(spark, schema, [(n, *row) for n, row in enumerate(rows)])
    result_df = with_multi_feed_lateness(
        events_df, "feed", "t", "arrival", "id", {"a": None, "b": None}
    )
    assert_rows_equal(
        result_df.select("id", "is_late"), events_df.select("id", "expected")
    )
