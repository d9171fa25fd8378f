"""Queries whose results can be checked against a plain SQL reference."""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import LARGE_INPUT_CONF
from weirhouse.plans.behavior import actions
from weirhouse.plans.sensors import event_time, intake, joins, levels, windows
from weirhouse.plans.text import words
from weirhouse.plans.trade import (
    backfill,
    capture,
    dimension_sync,
    dimensions,
    engagement,
    order_reports,
    orders,
    payments,
    refunds,
    sales,
)
from weirhouse.plans.traffic import funnel, identity, retention, warehouse
from weirhouse.plans.transport import messaging, records, transactions

Query = Callable[[SparkSession, str], DataFrame]

STATEFUL_STREAMS: list[Query] = [
    warehouse.traffic_warehouse_daily,
    capture.change_feed_mirror,
    dimension_sync.dim_sync,
    orders.order_wide_fact,
    orders.order_detail_fact,
    orders.order_cancel_fact,
    payments.payment_success_fact,
    payments.order_payment_timeout,
    payments.unpaid_order_alerts,
    order_reports.order_lifecycle,
    refunds.order_refund_fact,
    refunds.refund_success_fact,
    refunds.refund_window,
    levels.running_sum,
    levels.jump_alerts,
    levels.value_histogram,
    levels.expiring_histogram,
    windows.tumbling_windows,
    windows.session_windows,
    windows.window_top_values,
    event_time.late_row_split,
    event_time.windows_with_lateness,
    event_time.timer_alerts,
    event_time.closed_sensor_windows,
    joins.sensor_interval_join,
    joins.sensor_window_join,
    joins.interval_join_with_late,
    actions.cart_buy_stream_join,
    words.word_count_stream,
]

STATELESS_STREAMS: list[Query] = [
    capture.db_change_decode,
    capture.change_feed_decode,
    engagement.cart_add_fact,
    engagement.comment_fact,
    engagement.coupon_get_fact,
    engagement.coupon_order_fact,
    engagement.coupon_pay_fact,
    engagement.favorite_add_fact,
    engagement.user_register_fact,
    intake.sensor_line_parse,
    intake.sensor_split_routes,
    intake.sensor_feed_union,
    joins.threshold_alerts,
    messaging.keyed_record_publish,
    messaging.upsert_topic_publish,
    records.dated_file_archive,
]

SKEW_HANDLING_BATCHES: list[Query] = [
    identity.visitor_identity_groups,
    dimensions.order_line_enrich,
    dimensions.order_line_sku_as_of,
    order_reports.split_order_roots,
    backfill.trade_warehouse_backfill,
    levels.running_avg,
    levels.running_max_by,
    levels.running_top_k,
    levels.keyed_reduce,
    windows.dynamic_sessions,
    windows.arrival_sessions,
    windows.count_windows,
    windows.sliding_count_windows,
    windows.global_count_windows,
    records.shard_replay,
    funnel.visit_funnel,
    transactions.committed_group_backlog,
]

OTHER_BATCHES: list[Query] = [
    order_reports.province_order_amount,
    intake.sensor_filter_map,
    intake.sensor_flat_map,
    intake.rated_flows,
    windows.sliding_windows,
    windows.gapped_windows,
    windows.arrival_windows,
    actions.key_bucket_layout,
    retention.user_retention,
    sales.paid_sales_report,
]


def get_reference_sql(query: Query) -> str:
    """Return the SQL constant named after the query from its sibling ``sql`` module."""
    package = query.__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), query.__name__.upper())


def run_cases(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    check: Callable[[SparkSession, Query, str], None],
) -> Iterator[dict[tuple[Query, str], Future]]:
    """Run a module's selected ``(query, size)`` cases in a thread pool, since each is mostly idle."""
    sessions = {"small": spark, "large": spark.newSession()}
    for name, value in LARGE_INPUT_CONF.items():
        sessions["large"].conf.set(name, value)
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["size"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, size): pool.submit(check, sessions[size], query, size)
        for query, size in cases
    }
    pool.shutdown(cancel_futures=True)
