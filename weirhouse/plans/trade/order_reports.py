"""Order-level reports: lifecycle stages, split order hierarchy and order value by province."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import date_key
from weirhouse.operators.graphs import find_roots
from weirhouse.operators.totals import (
    MergeableAggregate,
    latest_per_key,
    max_of,
    min_of,
)
from weirhouse.plans.trade.dimensions import dimension_rows
from weirhouse.plans.trade.model import (
    ORDER_CANCELLED,
    ORDER_PAID,
    ORDER_REFUND_REQUESTED,
    ORDER_REFUNDED,
    SHOP_DATABASE,
    extract_date,
    extract_fields,
    is_order_transition_to,
    read_changes,
    stream_changes,
)
from weirhouse.sources.changes import (
    DELETE,
    INSERT,
    UPSERT_TYPES,
    data,
    decode_changes,
    select_changes,
)
from weirhouse.sources.feeds import DB_CHANGES
from weirhouse.storage import create_scratch_dir
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace, run_batches
from weirhouse.streaming.tables import TotalsTable

_LIFECYCLE_STATUSES = {
    "paid_ts": ORDER_PAID,
    "cancelled_ts": ORDER_CANCELLED,
    "refund_asked_ts": ORDER_REFUND_REQUESTED,
    "refunded_ts": ORDER_REFUNDED,
}
_CURRENT_STATE_COLUMNS = ("user_id", "order_status", "total_amount", "create_time")


def _lifecycle_aggregates() -> dict[str, MergeableAggregate]:
    stage_timestamps = {
        stage: min_of(F.when(is_order_transition_to(status), F.col("ts")))
        for stage, status in _LIFECYCLE_STATUSES.items()
    }
    return {
        "latest": max_of(
            F.struct("seq", "type", *extract_fields(*_CURRENT_STATE_COLUMNS))
        ),
        **stage_timestamps,
    }


def run_order_lifecycle(
    spark: SparkSession, changes_path: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Merge changes into an accumulating snapshot per order and return the non-deleted orders."""
    orders = TotalsTable(
        spark, f"{output}/orders", ["order_id"], _lifecycle_aggregates()
    )

    def process_batch(batch: MicroBatch) -> None:
        decoded = decode_changes(batch.rows, ["order_info"])
        order_changes = select_changes(
            decoded, "order_info", *UPSERT_TYPES, DELETE, database=SHOP_DATABASE
        )
        orders.add(
            order_changes.withColumn("order_id", data("id")).filter(
                "order_id IS NOT NULL"
            ),
            batch.id,
        )

    run_batches(stream_changes(spark, changes_path, pace), output, process_batch, pace)
    existing = orders.read().filter(F.col("latest.type") != DELETE)
    return existing.select(
        "order_id",
        *(f"latest.{column}" for column in _CURRENT_STATE_COLUMNS),
        *_LIFECYCLE_STATUSES,
    )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current status and the time it first reached each stage."""
    return run_order_lifecycle(
        spark, DB_CHANGES.path(data_dir), create_scratch_dir(spark)
    )


def find_root_orders(changes: DataFrame) -> DataFrame:
    """Resolve each order's root order by traversing the latest ``parent_order_id`` links."""
    parent_links = select_changes(
        changes, "order_info", *UPSERT_TYPES, database=SHOP_DATABASE
    ).select("seq", *extract_fields("parent_order_id", order_id="id"))
    orders = latest_per_key(
        parent_links.filter("order_id IS NOT NULL"), ["order_id"], "seq"
    ).drop("seq")
    return find_roots(orders, "order_id", "parent_order_id").selectExpr(
        "order_id",
        "parent_order_id",
        "root AS root_order_id",
        "CAST(depth AS int) AS depth",
    )


def split_order_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's root order and depth, or nulls if its parent chain contains a cycle."""
    return find_root_orders(
        decode_changes(DB_CHANGES.load(spark, data_dir), ["order_info"])
    )


def order_value_by_province(changes: DataFrame) -> DataFrame:
    """Return daily order count and gross value per province, deduplicating redelivered lines."""

    def get_latest_inserts(table: str, *columns: Column) -> DataFrame:
        inserts = select_changes(changes, table, INSERT, database=SHOP_DATABASE)
        valid_rows = inserts.select("seq", *extract_fields("id"), *columns).filter(
            "id IS NOT NULL"
        )
        return latest_per_key(valid_rows, ["id"], "seq").drop("seq")

    orders = get_latest_inserts(
        "order_info", *extract_fields("province_id")
    ).withColumnRenamed("id", "order_id")
    order_lines = get_latest_inserts(
        "order_detail",
        *extract_fields("order_id", "split_total_amount"),
        extract_date("create_time"),
    )
    provinces = dimension_rows(changes, ["base_province"]).select(
        *extract_fields(province_id="id", province_name="name")
    )
    # Pre-aggregate on the join key before each join to avoid skew from hot orders or provinces.
    return (
        order_lines.filter("date_id IS NOT NULL")
        .groupBy("order_id", date_key("date_id").alias("date_key"))
        .agg(F.sum("split_total_amount").alias("amount"))
        .join(orders, "order_id")
        .groupBy("date_key", "province_id")
        .agg(
            F.count("*").alias("order_count"),
            F.expr("CAST(coalesce(sum(amount), 0) AS decimal(26,2)) AS order_amount"),
        )
        .join(provinces, "province_id", "left")
        .select(
            "date_key", "province_id", "province_name", "order_count", "order_amount"
        )
    )


def province_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross order value per day and province for the dashboard."""
    tables = ["order_info", "order_detail", "base_province"]
    return order_value_by_province(
        read_changes(spark, DB_CHANGES.path(data_dir), tables)
    )
