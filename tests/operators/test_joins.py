"""Test join operators against a nested-loop reference, with key skew on either or both sides."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, configured, frame, get_query_plan
from weirhouse.operators.joins import (
    as_of_join,
    enrich,
    interval_join,
    lookup_join,
    skew_join,
    window_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from weirhouse.operators.sizing import fits_broadcast

_rng = random.Random(5)
_COLD_KEYS = [f"k{n}" for n in range(20)]
LEFT = [
    (key, n, _rng.choice([7, 7, _rng.randrange(-20, 20)]))
    for n, key in enumerate(
        ["left"] * 60
        + ["both"] * 30
        + [None] * 30
        + ["right", "alone"] * 2
        + _COLD_KEYS
    )
]
RIGHT = [
    (key, n, _rng.choice([8, 8, _rng.randrange(-20, 20)]))
    for n, key in enumerate(
        ["right"] * 12 + ["both"] * 30 + [None] * 30 + ["left"] + _COLD_KEYS[5:]
    )
]


@pytest.fixture
def sides(spark, either_size):
    return (
        frame(spark, "key string, l int, l_time bigint", LEFT),
        frame(spark, "key string, r int, r_time bigint", RIGHT),
    )


def nested_loop_join(how, time_predicate=lambda left_time, right_time: True):
    for left in LEFT:
        matches = [
            right[1:]
            for right in RIGHT
            if left[0] is not None
            and left[0] == right[0]
            and time_predicate(left[2], right[2])
        ]
        for right_values in matches or ([(None, None)] if how == "left" else []):
            yield *left, *right_values


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_skew_join_matches_reference(sides, how):
    assert_rows_equal(skew_join(*sides, ["key"], how), nested_loop_join(how))


@pytest.mark.parametrize(("how", "bounds"), [("inner", (-2, 2)), ("left", (1, 6))])
def test_interval_join_matches_reference(sides, how, bounds):
    joined_df = interval_join(*sides, ["key"], ("l_time", "r_time"), bounds, how)
    assert_rows_equal(
        joined_df, nested_loop_join(how, lambda a, b: bounds[0] <= b - a <= bounds[1])
    )


def test_window_join_matches_reference(sides):
    joined_df = window_join(*sides, ["key"], ("l_time", "r_time"), 5).drop(
        "window_start"
    )
    assert_rows_equal(
        joined_df, nested_loop_join("inner", lambda a, b: a // 5 == b // 5)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(9_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    dimension_df = spark.range(9_000).selectExpr("id AS key", "-id AS name")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, shuffle_join_conf):
        joined_df = lookup_join(facts_df, dimension_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            row["count"] for row in joined_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 9_000
    assert max(partition_sizes) < 1.25 * 9_000 / 8


def test_enrich_chains_lookups_and_keeps_unmatched_rows(spark, either_size):
    facts_df = frame(
        spark, "id int, sku string", [(1, "a"), (2, "a"), (3, "b"), (4, "?"), (5, None)]
    )
    skus_df = frame(
        spark, "sku string, brand string", [("a", "x"), ("b", "gone"), (None, "x")]
    )
    brands_df = frame(spark, "brand string, name string", [("x", "X")])
    assert_rows_equal(
        enrich(facts_df, (skus_df, ["sku"]), (brands_df, ["brand"])).select(
            "id", "brand", "name"
        ),
        [
            (1, "x", "X"),
            (2, "x", "X"),
            (3, "gone", None),
            (4, None, None),
            (5, None, None),
        ],
    )


@pytest.mark.parametrize("on", [["key"], []])
def test_as_of_join_uses_latest_version_at_or_before_event_time(spark, sides, on):
    versions = [
        ("left", -3, "old"),
        ("left", 7, None),
        ("both", 0, "only"),
        (None, 12, "no key"),
    ]
    history_df = frame(spark, "key string, l_time bigint, label string", versions)
    joined_df = as_of_join(
        sides[0], history_df.select(*on, "l_time", "label"), on, "l_time", "l"
    )

    def get_expected_label(key, time):
        candidates = [
            v for v in versions if not on or (key is not None and v[0] == key)
        ]
        return max((v[1:] for v in candidates if v[1] <= time), default=(None, None))[1]

    assert_rows_equal(
        joined_df,
        [(key, n, time, get_expected_label(key, time)) for key, n, time in LEFT],
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = frame(spark, "key string", [("a",), ("a",), ("",), (None,)])
    right_df = frame(spark, "key string", [("a",), ("a",), (None,)])
    assert_rows_equal(
        null_safe_semi_join(left_df, right_df, ["key"]), [("a",), ("a",), (None,)]
    )
    assert_rows_equal(null_safe_anti_join(left_df, right_df, ["key"]), [("",)])


@pytest.mark.parametrize("versions", [10_000, 10_001])
def test_as_of_join_keeps_fact_with_null_id_for_any_history_size(spark, versions):
    prices_df = frame(
        spark, "time bigint, price bigint", [(n, n) for n in range(versions)]
    )
    facts_df = frame(spark, "fact bigint, time bigint", [(None, 5), (1, 5)])
    assert_rows_equal(
        as_of_join(facts_df, prices_df, [], "time", "fact"), [(None, 5, 5), (1, 5, 5)]
    )


def test_left_interval_join_salts_skewed_right_side(spark, as_if_large):
    left_df = frame(
        spark, "key bigint, t bigint", [(n, 0) for n in range(2_000)] + [(0, 2), (0, 2)]
    )
    right_df = frame(
        spark, "key bigint, u bigint, n bigint", [(0, -1, n) for n in range(600)]
    )
    joined_df = interval_join(left_df, right_df, ["key"], ("t", "u"), (-2, 2), "left")
    assert "_salt" in get_query_plan(joined_df)
    unmatched = [(n, 0, None, None) for n in range(1, 2_000)] + [(0, 2, None, None)] * 2
    assert_rows_equal(joined_df, unmatched + [(0, 0, -1, n) for n in range(600)])


def test_broadcast_check_measures_size_after_explode(spark):
    exploded_df = spark.range(10).select(
        F.explode(F.sequence(F.lit(1), F.lit(5_000))), "id"
    )
    dimension_df = exploded_df.select(F.xxhash64("id", "col").alias("id"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        assert fits_broadcast(spark.range(10).filter("id > 3").distinct())
        assert not fits_broadcast(dimension_df)
        assert "Broadcast" not in get_query_plan(
            lookup_join(spark.range(100_000), dimension_df, ["id"])
        )
