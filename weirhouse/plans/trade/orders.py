"""Order line fact tables: the wide change history, placed lines and cancelled lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.joins import skew_join
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.plans.trade.history import (
    DISCOUNT_TABLES,
    OrderHistory,
    maintain_order_fact,
)
from weirhouse.plans.trade.model import (
    ORDER_CANCELLED,
    SHOP_DATABASE,
    extract_date,
    extract_fields,
    is_insert,
    is_order_transition_to,
    with_code_name,
)
from weirhouse.sources.changes import INSERT, UPDATE, old, select_changes
from weirhouse.sources.feeds import BASE_DIC, DB_CHANGES
from weirhouse.storage import create_scratch_dir
from weirhouse.streaming.runner import CATCH_UP, Pace

ORDER_TABLES = ("order_info", "order_detail", *DISCOUNT_TABLES)

LINE_COLUMNS = (
    "order_id",
    "user_id",
    "sku_id",
    "sku_name",
    "province_id",
    "activity_id",
    "activity_rule_id",
    "coupon_id",
    "source_id",
    "source_type_id",
    "source_type_name",
    "sku_num",
    "order_price",
    "split_activity_amount",
    "split_coupon_amount",
)
# Sequence numbers of the four CDC records joined into a wide row. They form its composite key.
SOURCE_SEQ_COLUMNS = ("line_seq", "order_seq", "activity_seq", "coupon_seq")


class OrderChangeTables:
    """Typed DataFrames of the shop's CDC records for lines, orders, activities and coupons."""

    def __init__(
        self, changes: DataFrame, dictionary: DataFrame, order_filter: Column
    ) -> None:
        """Split ``changes`` by table, keeping only the order changes that match ``order_filter``."""

        def select_table_changes(table: str, seq_column: str) -> DataFrame:
            return select_changes(
                changes, table, database=SHOP_DATABASE
            ).withColumnRenamed("seq", seq_column)

        lines = select_table_changes("order_detail", "line_seq").select(
            "line_seq",
            F.col("ts").alias("line_ts"),
            *extract_fields(
                "id", "order_id", "sku_id", "sku_name", "sku_num", "order_price"
            ),
            *extract_fields(
                "split_activity_amount", "split_coupon_amount", "split_total_amount"
            ),
            *extract_fields("create_time", "source_id", source_type_id="source_type"),
            extract_date("create_time"),
        )
        orders = select_table_changes("order_info", "order_seq").filter(order_filter)
        self.lines = with_code_name(
            lines, dictionary, "source_type_id", "source_type_name"
        )
        self.orders = orders.select(
            "order_seq",
            *extract_fields(
                "user_id", "province_id", "order_status", "operate_time", order_id="id"
            ),
            extract_date("operate_time", "operate_date_id"),
            F.col("type").alias("change_type"),
            "old",
        )
        self.activities = select_table_changes(
            "order_detail_activity", "activity_seq"
        ).select(
            "activity_seq",
            *extract_fields("activity_id", "activity_rule_id", id="order_detail_id"),
        )
        self.coupons = select_table_changes("order_detail_coupon", "coupon_seq").select(
            "coupon_seq", *extract_fields("coupon_id", id="order_detail_id")
        )

    def joined(self) -> DataFrame:
        """Join each line change to every change of its order, with nulls for missing discounts."""
        # Orders have many changes, so join them last to avoid materializing the widest rows.
        lines = self.lines
        for discounts in (self.activities, self.coupons):
            lines = materialize_if_large(skew_join(lines, discounts, ["id"], "left"))
        return skew_join(lines, self.orders, ["order_id"])


def order_wide(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join each line change to every change of its order, activities and coupons."""
    return OrderChangeTables(changes, dictionary, F.lit(True)).joined()


def placed_lines(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return order lines as placed. Later changes to the order do not remove any rows."""
    return select_placed_lines(
        OrderChangeTables(changes, dictionary, is_insert()).joined()
    ).drop("line_ts")


def cancelled_lines(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the lines of orders whose status changed to cancelled."""
    change_tables = OrderChangeTables(
        changes, dictionary, is_order_transition_to(ORDER_CANCELLED)
    )
    return select_cancelled_lines(change_tables.joined())


def select_placed_lines(wide_df: DataFrame) -> DataFrame:
    """Select placed lines from the wide rows, including the line change timestamp ``line_ts``."""
    return wide_df.filter(F.col("change_type") == INSERT).select(
        "id",
        *LINE_COLUMNS,
        "create_time",
        "split_total_amount",
        *SOURCE_SEQ_COLUMNS,
        "line_ts",
    )


def select_cancelled_lines(wide_df: DataFrame) -> DataFrame:
    """Select cancelled lines from the wide rows."""
    is_status_change = (F.col("change_type") == UPDATE) & old(
        "order_status"
    ).isNotNull()
    return wide_df.filter(
        is_status_change & (F.col("order_status") == ORDER_CANCELLED)
    ).selectExpr(
        "id",
        *LINE_COLUMNS,
        "operate_time AS cancel_time",
        "split_total_amount",
        *SOURCE_SEQ_COLUMNS,
    )


def _run_line_fact(
    spark: SparkSession,
    build_fact: Callable[[DataFrame, DataFrame], DataFrame],
    order_filter: Column,
    changes: str,
    dictionary: str,
    output: str,
    pace: Pace,
) -> DataFrame:
    def build_fact_with_current_codes(affected_changes: DataFrame) -> DataFrame:
        return build_fact(affected_changes, BASE_DIC.read(spark, dictionary))

    history = OrderHistory(spark, output, ORDER_TABLES, order_filter)
    return maintain_order_fact(
        history, build_fact_with_current_codes, SOURCE_SEQ_COLUMNS, changes, pace
    )


def run_order_wide(
    spark: SparkSession,
    changes: str,
    dictionary: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return the wide history table, including each order change's full ``old`` map."""
    return _run_line_fact(
        spark, order_wide, F.lit(True), changes, dictionary, output, pace
    )


def run_placed_lines(
    spark: SparkSession,
    changes: str,
    dictionary: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the order line fact table and return it."""
    return _run_line_fact(
        spark, placed_lines, is_insert(), changes, dictionary, output, pace
    )


def run_cancelled_lines(
    spark: SparkSession,
    changes: str,
    dictionary: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the cancellation fact table and return it."""
    is_cancellation = is_order_transition_to(ORDER_CANCELLED)
    return _run_line_fact(
        spark, cancelled_lines, is_cancellation, changes, dictionary, output, pace
    )


def order_wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines joined with every change of their order, discounts and source names."""
    input_paths = DB_CHANGES.path(data_dir), BASE_DIC.path(data_dir)
    return run_order_wide(spark, *input_paths, create_scratch_dir(spark)).select(
        "id",
        *LINE_COLUMNS,
        "order_status",
        "date_id",
        "create_time",
        "operate_date_id",
        "operate_time",
        "split_total_amount",
        "change_type",
        old("order_status").alias("old_order_status"),
    )


def order_detail_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placed order lines with buyer, province, activity, coupon and amounts."""
    input_paths = DB_CHANGES.path(data_dir), BASE_DIC.path(data_dir)
    return run_placed_lines(spark, *input_paths, create_scratch_dir(spark)).drop(
        *SOURCE_SEQ_COLUMNS
    )


def order_cancel_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled order lines, with no time limit between placement and cancellation."""
    input_paths = DB_CHANGES.path(data_dir), BASE_DIC.path(data_dir)
    return run_cancelled_lines(spark, *input_paths, create_scratch_dir(spark)).drop(
        *SOURCE_SEQ_COLUMNS
    )
