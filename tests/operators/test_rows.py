"""Test row-level operators."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, configured, frame
from weirhouse.operators.resources import map_with_resource
from weirhouse.operators.routing import first_match, flat_map, key_bucket, assign_routes
from weirhouse.operators.totals import earliest_per_key, latest_per_key


def test_assign_routes_uses_first_match_of_each_rule_set(spark):
    n = F.col("n")
    routed_df = assign_routes(
        frame(spark, "n int", [(20,), (5,), (None,)]),
        first_match({"large": n > 10, "positive": n > 0}, default="rest"),
        first_match({"odd": n % 2 == 1}),
    )
    assert_rows_equal(
        routed_df, [("large", 20), ("positive", 5), ("odd", 5), ("rest", None)]
    )


def test_flat_map_emits_zero_or_more_rows(spark):
    n = F.col("n")
    cases = [(n == 1, [n]), (n < 3, [-n, F.lit(None)])]
    result_df = flat_map(frame(spark, "n int", zip([1, 2, 3, None])), cases)
    assert_rows_equal(result_df, [(1, 0, 1), (2, 0, -2), (2, 1, None)])


def test_key_bucket_is_non_negative_for_negative_keys(spark):
    keys_df = frame(spark, "key bigint", zip([-1, -16, 33, -(2**63)]))
    assert_rows_equal(keys_df.select(key_bucket("key", 16)), [(15,), (0,), (1,), (0,)])


def test_earliest_and_latest_per_key_preserve_null_keys_and_values(spark):
    rows = [("a", 1, None), ("a", 2, "x"), (None, None, "y"), (None, 4, None)]
    df = frame(spark, "key string, seq int, value string", rows)
    assert_rows_equal(earliest_per_key(df, ["key"], "seq"), [rows[0], rows[2]])
    assert_rows_equal(latest_per_key(df, ["key"], "seq"), [rows[1], rows[3]])


@pytest.fixture
def logged_resource(tmp_path):
    @contextmanager
    def open_resource():
        (tmp_path / f"opened-{uuid.uuid4()}").touch()
        try:
            yield "resource"
        finally:
            (tmp_path / f"closed-{uuid.uuid4()}").touch()

    return open_resource


def count_opens_and_closes(marker_dir):
    return len(list(marker_dir.glob("opened-*"))), len(
        list(marker_dir.glob("closed-*"))
    )


def test_resource_is_opened_once_per_non_empty_partition(
    spark, tmp_path, logged_resource
):
    df = spark.range(0, 90, numPartitions=3).filter("id < 60")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        mapped_df = map_with_resource(
            df, logged_resource, lambda _, batch: batch, df.schema
        )
        assert_rows_equal(mapped_df, zip(range(60)))
    assert count_opens_and_closes(tmp_path) == (2, 2)


def test_resource_is_closed_on_error(spark, tmp_path, logged_resource):
    df = spark.range(0, 5, numPartitions=1)
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        map_with_resource(df, logged_resource, lambda *_: 1 / 0, df.schema).collect()
    assert count_opens_and_closes(tmp_path) == (1, 1)
