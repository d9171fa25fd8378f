"""Batch backfill of all business fact tables from the archived change feed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import clock_date_id
from weirhouse.operators.routing import union_feeds
from weirhouse.plans.trade import engagement, orders, payments, refunds
from weirhouse.plans.trade.model import read_changes
from weirhouse.sources.feeds import BASE_DIC, DB_CHANGES
from weirhouse.storage import (
    SnapshotTable,
    rebalance_for_write,
    run_in_parallel,
    create_scratch_dir,
)

_ENGAGEMENT_SOURCE_TABLES = (
    "cart_info",
    "coupon_use",
    "favor_info",
    "comment_info",
    "user_info",
)

# Per fact: the time column to derive date_id from if it has none, and the amount column to sum.
_FACT_TIME_COLUMNS = {
    "order_detail": "create_time",
    "order_cancel": "cancel_time",
    "payment_success": "callback_time",
}
_FACT_AMOUNT_COLUMNS = {
    "order_detail": "split_total_amount",
    "order_cancel": "split_total_amount",
    "payment_success": "split_payment_amount",
    "order_refund": "refund_amount",
    "refund_success": "refund_amount",
}

# Builds a fact from the decoded changes and the code dictionary.
FactBuilder = Callable[[DataFrame, DataFrame], DataFrame]

SINGLE_CHANGE_FACTS: dict[str, FactBuilder] = {
    "cart_add": engagement.cart_adds,
    "coupon_get": lambda changes, _: engagement.coupon_claims(changes),
    "coupon_order": lambda changes, _: engagement.coupon_orders(changes),
    "coupon_pay": lambda changes, _: engagement.coupon_payments(changes),
    "favorite_add": lambda changes, _: engagement.favorite_adds(changes),
    "comment": engagement.comments,
    "user_register": lambda changes, _: engagement.registrations(changes),
}
_FACTS: dict[str, FactBuilder] = {
    **SINGLE_CHANGE_FACTS,
    "order_detail": orders.placed_lines,
    "order_cancel": orders.cancelled_lines,
    "payment_success": payments.paid_lines,
    "order_refund": refunds.refund_requests,
    "refund_success": refunds.paid_refunds,
}


def _with_date_id(fact_name: str, df: DataFrame) -> DataFrame:
    if "date_id" in df.columns:
        return df
    return df.withColumn("date_id", clock_date_id(F.col(_FACT_TIME_COLUMNS[fact_name])))


def compute_control_totals(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and total ``amount`` per ``fact`` and ``date_id``."""
    amounts = {
        name: _with_date_id(name, df).selectExpr(
            "date_id",
            f"CAST({_FACT_AMOUNT_COLUMNS.get(name, 'NULL')} AS decimal(16,2)) AS amount",
        )
        for name, df in facts.items()
    }
    grouped = union_feeds(amounts, "fact").groupBy("fact", "date_id")
    return grouped.agg(F.count("*").alias("row_count"), F.sum("amount").alias("amount"))


def run_trade_backfill(
    spark: SparkSession, changes_path: str, dictionary: str, output: str
) -> DataFrame:
    """Overwrite all fact tables, partitioned by day, and return their control totals.

    The feed is parsed once. Facts are built with the same functions as in the
    streaming jobs, so batch and streaming results match.
    """
    tables = sorted(
        {*_ENGAGEMENT_SOURCE_TABLES, *payments.PAYMENT_TABLES, *refunds.REFUND_TABLES}
    )
    decoded = read_changes(spark, changes_path, tables)
    codes = BASE_DIC.read(spark, dictionary)

    def rebuild_fact(name: str) -> DataFrame:
        table = SnapshotTable(spark, f"{output}/{name}", ["date_id"])
        fact_df = _with_date_id(name, _FACTS[name](decoded, codes))
        return table.replace(rebalance_for_write(fact_df, table.partition_by))

    rebuilt_facts = run_in_parallel(
        spark, *(partial(rebuild_fact, name) for name in _FACTS)
    )
    return compute_control_totals(dict(zip(_FACTS, rebuilt_facts)))


def trade_warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every fact table and return its daily row count and total amount."""
    inputs = DB_CHANGES.path(data_dir), BASE_DIC.path(data_dir)
    return run_trade_backfill(spark, *inputs, create_scratch_dir(spark))
