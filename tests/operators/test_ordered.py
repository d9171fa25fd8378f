"""Test order-dependent operators against sequential Python, for both chunked and unchunked keys."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame
from weirhouse.operators import running
from weirhouse.operators.expiry import expiring_histogram
from weirhouse.operators.folds import keyed_reduce
from weirhouse.operators.ordered import CHUNK_COLUMN, OrderedRows
from weirhouse.operators.totals import max_of, min_of, row_count, sum_of
from weirhouse.storage import materialize

SCHEMA = "key string, seq bigint, value bigint"
KEY, ORDER = ["key"], ["seq"]


def make_skewed_rows(count: int = 900) -> list[tuple]:
    """Generate rows where nearly half share one key and the null key is also frequent enough to be chunked."""
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 5 + ["", "Hot", "a", "b", "c", "d", "é"]
    values = [-5, 0, 1, 1, 2, 3, 7, 40, 2**31 - 1]
    rows = [
        (rng.choice(keys), seq**2 - 500, rng.choice(values)) for seq in range(count)
    ]
    return [*rows, ("lone", 2**62, 4)]


def with_history(rows):
    """Yield each row with its key's values up to and including that row."""
    history_by_key = defaultdict(list)
    for row in rows:
        history_by_key[row[0]].append(row[2])
        yield row, list(history_by_key[row[0]])


@pytest.fixture
def rows():
    return make_skewed_rows()


@pytest.fixture
def table(spark, rows):
    return frame(spark, SCHEMA, random.Random(2).sample(rows, len(rows)))


@pytest.mark.parametrize("keys", [KEY, []])
def test_hot_key_is_split_into_small_chunks(spark, keys):
    rows = make_skewed_rows(20_000)
    materialized_df = materialize(frame(spark, SCHEMA, rows))
    chunk_sizes_df = (
        OrderedRows.of(materialized_df, keys, ORDER)
        .frame.groupBy(*keys, CHUNK_COLUMN)
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < len(rows) / 12


def test_running_aggregates(table, rows):
    result = (
        OrderedRows.of(table, KEY, ORDER)
        .running(total=sum_of("value"), n=row_count())
        .running_before(high=max_of("value"), low=min_of("value"))
    )
    assert_rows_equal(
        result.rows,
        [
            (
                *row,
                sum(history),
                len(history),
                max(history[:-1], default=None),
                min(history[:-1], default=None),
            )
            for row, history in with_history(rows)
        ],
    )


def test_running_sum_skips_nulls_and_is_null_until_first_value(spark):
    rows = [("k", seq, 1 if seq in (70, 150) else None) for seq in range(200)]
    result_df = running.running_sum(
        frame(spark, SCHEMA, rows), KEY, ORDER, "value", "total"
    )
    expected = [
        (seq, None if seq < 70 else 1 if seq < 150 else 2) for seq in range(200)
    ]
    assert_rows_equal(result_df.select("seq", "total"), expected)


def test_running_count_without_partition_keys(table, rows):
    numbered_df = running.running_count(table, [], ORDER, "n")
    assert_rows_equal(numbered_df, [(*row, n) for n, row in enumerate(rows, 1)])


def test_previous_and_following_return_adjacent_rows(table, rows):
    result_df = (
        OrderedRows.of(table, KEY, ORDER)
        .previous("before", "seq")
        .following("after", "seq")
        .rows
    )
    expected = []
    for key in {row[0] for row in rows}:
        seqs = [None, *(seq for row_key, seq, _ in rows if row_key == key), None]
        expected += zip(seqs, seqs[1:], seqs[2:])
    assert_rows_equal(result_df.select("before.seq", "seq", "after.seq"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        running.running_count(frame(spark, SCHEMA, []), KEY, ORDER, "n"), []
    )


@pytest.mark.parametrize("k", [1, 4])
def test_running_top_k_keeps_duplicate_values(spark, k):
    rng = random.Random(3)
    rows = [
        (key, seq, n // 40 + rng.randrange(9))
        for n, (key, seq, _) in enumerate(make_skewed_rows())
    ]
    result_df = running.running_top_k(
        frame(spark, SCHEMA, rows), KEY, ORDER, "value", k, "top"
    )
    assert_rows_equal(
        result_df,
        [(*row, sorted(history)[::-1][:k]) for row, history in with_history(rows)],
    )


def test_running_max_by_breaks_ties_by_earliest_row(table, rows):
    max_by_key, expected = {}, []
    for key, seq, value in rows:
        if key not in max_by_key or value > max_by_key[key][0]:
            max_by_key[key] = value, seq
        expected.append((key, seq, value, max_by_key[key][1]))
    assert_rows_equal(
        running.running_max_by(table, KEY, ORDER, "value", "seq", "at"), expected
    )


@pytest.mark.parametrize(("size", "step"), [(5, 5), (4, 2), (2, 3)])
def test_count_windows(spark, size, step):
    numbered_df = frame(spark, "n bigint", [(n,) for n in range(1, 12)])
    windows_df = running.count_windows(
        numbered_df, [], "n", size, step, total=sum_of("n")
    )
    expected = [
        (end // step, sum(range(max(end - size, 0) + 1, end + 1)), True)
        for end in range(step, 12, step)
    ]
    assert_rows_equal(windows_df.filter("is_closed"), expected)


def test_keyed_reduce_with_exponential_smoothing(table, rows):
    def smooth(state, value):
        return (state + value) // 2

    result_df = keyed_reduce(table, KEY, ORDER, "value", smooth, "state")
    assert_rows_equal(
        result_df,
        [(*row, reduce(smooth, history)) for row, history in with_history(rows)],
    )


def test_keyed_reduce_is_exact_when_state_depends_on_full_history(spark):
    def update_hash(state, value):
        return (31 * state + value) % 1_000_003

    rows = make_skewed_rows(150)
    result_df = keyed_reduce(
        frame(spark, SCHEMA, rows), KEY, ORDER, "value", update_hash, "state"
    )
    assert_rows_equal(
        result_df,
        [(*row, reduce(update_hash, history)) for row, history in with_history(rows)],
    )


def test_keyed_reduce_is_exact_at_fixed_point_below_constant_input(spark):
    rows = [("k", seq, 9 if seq else 8) for seq in range(400)]
    df = frame(spark, SCHEMA, rows)
    result_df = keyed_reduce(
        df, KEY, ORDER, "value", lambda acc, x: (acc + x) // 2, "state"
    )
    assert_rows_equal(result_df, [(*row, 8) for row in rows])


def test_expiring_histogram_handles_non_monotonic_clock(spark, rows):
    rng = random.Random(4)
    clock = 0
    timestamped_rows = []
    for row in rows:
        clock += rng.choice([0, 1, 1, 2, 5, -4])
        timestamped_rows.append((*row, clock))
    entries, expected = defaultdict(dict), []
    for key, seq, value, now in timestamped_rows:
        count, updated_at = entries[key].get(value, (0, now))
        entries[key][value] = (count + 1 if now - updated_at < 10 else 1, now)
        unexpired_count = sum(
            now - updated_at < 10 for _, updated_at in entries[key].values()
        )
        expected.append((key, seq, value, now, entries[key][value][0], unexpired_count))
    df = frame(spark, f"{SCHEMA}, clock bigint", timestamped_rows)
    assert_rows_equal(
        expiring_histogram(df, KEY, ORDER, "value", "clock", 10), expected
    )
