"""Check physical plans for partitioning, predicate pushdown and column pruning."""

import re

import pytest

from tests.support import get_query_plan
from weirhouse.plans.sensors import intake, levels, windows
from weirhouse.plans.trade import dimensions
from weirhouse.plans.traffic import estimates


@pytest.mark.parametrize(
    "query",
    [levels.running_top_k, windows.arrival_sessions, dimensions.order_line_sku_as_of],
)
def test_ordered_queries_are_hash_partitioned_by_chunk(
    spark, data_dir, as_if_large, query
):
    plan = get_query_plan(query(spark, data_dir))
    assert re.search(r"hashpartitioning\([^)]*_piece", plan)
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(intake.sensor_filter_map(spark, data_dir))
    assert "EqualTo(sensor_id,s1)" in plan
    assert "arrived_at" not in plan


def test_log_json_is_parsed_once_with_pruned_schema(spark, data_dir):
    plan = get_query_plan(estimates.approx_dwell_quantiles(spark, data_dir))
    assert plan.count("from_json(StructField(all") == 1
    assert "during_time" in plan and "displays" not in plan and "item_type" not in plan
