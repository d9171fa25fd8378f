"""Run the trade warehouse as a single streaming job that parses each CDC event only once.

All layers are updated in the same micro-batch under one checkpoint, and each is built
from the stored output of its upstream layer. Each fact table has a directory named after it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.routing import union_feeds
from weirhouse.plans.summary import SummaryTable
from weirhouse.plans.trade.backfill import SINGLE_CHANGE_FACTS, compute_control_totals
from weirhouse.plans.trade.dimension_sync import DimensionStore
from weirhouse.plans.trade.dimensions import PRODUCT_TABLES, build_product_dimension
from weirhouse.plans.trade.history import OrderFactTable, OrderHistory, AffectedOrders
from weirhouse.plans.trade.orders import (
    SOURCE_SEQ_COLUMNS,
    select_cancelled_lines,
    order_wide,
    select_placed_lines,
)
from weirhouse.plans.trade.payments import (
    PAYMENT_TABLES,
    PaidLineTable,
    build_paid_lines_from_placed,
)
from weirhouse.plans.trade.refunds import (
    REFUND_TABLES,
    RefundSummary,
    paid_refunds,
    refund_requests,
)
from weirhouse.plans.trade.summaries import (
    REGISTRATIONS,
    CartUserSummary,
    registration_times,
)
from weirhouse.sources.changes import decode_changes
from weirhouse.sources.feeds import BASE_DIC
from weirhouse.storage import run_in_parallel, materialize
from weirhouse.streaming.arrival import run_in_arrival_order
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace
from weirhouse.streaming.tables import AppendTable

_LINE_FACTS = ("order_wide", "order_detail", "order_cancel")
_REFUND_FACTS = {"order_refund": refund_requests, "refund_success": paid_refunds}


class TradeWarehouse:
    """The dimension, fact and summary tables stored under one output directory."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.dimensions = DimensionStore(spark, output)
        append_only_facts = [*SINGLE_CHANGE_FACTS, *_REFUND_FACTS]
        self.facts = {
            **{
                name: AppendTable(spark, f"{output}/{name}", ["date_id"])
                for name in append_only_facts
            },
            **{
                name: OrderFactTable(spark, f"{output}/{name}", SOURCE_SEQ_COLUMNS)
                for name in _LINE_FACTS
            },
            "payment_success": PaidLineTable(spark, f"{output}/payment_success"),
        }
        self.cart_users = CartUserSummary(spark, output)
        self.registrations = SummaryTable(spark, output, REGISTRATIONS)
        self.refunds = RefundSummary(spark, output)
        order_tables = sorted({*PAYMENT_TABLES, *REFUND_TABLES})
        self._history = OrderHistory(spark, output, order_tables, F.lit(True))

    def advance(
        self, batch: MicroBatch, archive: str, routes: str, dictionary: str
    ) -> None:
        """Process a micro-batch of raw CDC events through all layers."""
        changes = batch.cache(decode_changes(batch.rows))
        code_lookup = BASE_DIC.read(self.spark, dictionary)
        run_in_parallel(
            self.spark,
            lambda: self.dimensions.upsert(batch, routes, archive, changes),
            lambda: self._advance_orders(
                self._history.record(changes, batch.id), code_lookup, batch.id
            ),
            *(
                partial(
                    self.facts[name].write, build_fact(changes, code_lookup), batch.id
                )
                for name, build_fact in SINGLE_CHANGE_FACTS.items()
            ),
        )
        self._advance_summaries(batch)

    def _advance_orders(
        self, affected_orders: AffectedOrders, code_lookup: DataFrame, batch_id: int
    ) -> None:
        def replace_fact_rows(name: str, df: DataFrame) -> DataFrame:
            return self.facts[name].replace(affected_orders, df, batch_id)

        def update_placed_and_paid_lines(wide_df: DataFrame) -> None:
            paid_lines = build_paid_lines_from_placed(
                replace_fact_rows("order_detail", select_placed_lines(wide_df)),
                affected_orders.changes,
                code_lookup,
            )
            self.facts["payment_success"].write(paid_lines, batch_id)

        def update_line_facts() -> None:
            wide_df = replace_fact_rows(
                "order_wide", order_wide(affected_orders.changes, code_lookup)
            )
            update_cancelled_lines = partial(
                replace_fact_rows, "order_cancel", select_cancelled_lines(wide_df)
            )
            run_in_parallel(
                self.spark,
                partial(update_placed_and_paid_lines, wide_df),
                update_cancelled_lines,
            )

        def update_refund_fact(name: str) -> None:
            new_refunds = affected_orders.added(
                partial(_REFUND_FACTS[name], dictionary=code_lookup)
            )
            self.facts[name].write(new_refunds, batch_id)

        refund_tasks = [partial(update_refund_fact, name) for name in _REFUND_FACTS]
        run_in_parallel(self.spark, update_line_facts, *refund_tasks)

    def _advance_summaries(self, batch: MicroBatch) -> None:
        def read_fact_batch(name: str) -> DataFrame:
            return self.facts[name].batch(batch.id)

        def update_refund_summary() -> None:
            product_dim = build_product_dimension(
                materialize(self.dimensions.rows_by_id(PRODUCT_TABLES))
            )
            self.refunds.advance(read_fact_batch("order_refund"), product_dim, batch.id)

        new_users = registration_times(read_fact_batch("user_register")).withColumn(
            "register_ct", F.lit(1)
        )
        run_in_parallel(
            self.spark,
            lambda: self.cart_users.advance(read_fact_batch("cart_add"), batch),
            lambda: self.registrations.add(new_users, batch.id),
            update_refund_summary,
        )


def run_trade_warehouse(
    spark: SparkSession,
    changes_path: str,
    routes: str,
    dictionary: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update all trade dimensions, facts and summaries, and return their control totals."""
    warehouse = TradeWarehouse(spark, output)
    stream = warehouse.dimensions.stream(changes_path, routes, pace.whole_backlog)
    process_batch = partial(
        warehouse.advance, archive=changes_path, routes=routes, dictionary=dictionary
    )
    run_in_arrival_order(stream, output, process_batch, pace)
    return report_trade_totals(spark, output)


def report_trade_totals(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Return the row count and control total of each warehouse table, by layer and day."""
    warehouse = TradeWarehouse(spark, warehouse_path)
    summaries = {
        "cart_user_window": warehouse.cart_users.table.read().select(
            "stt", "cart_add_uu_ct"
        ),
        "register_window": warehouse.registrations.read().select("stt", "register_ct"),
        "refund_window": warehouse.refunds.table.read().select("stt", "refund_count"),
    }
    window_totals = union_feeds(
        {name: df.toDF("stt", "total") for name, df in summaries.items()}, "name"
    )

    def aggregate_totals(
        df: DataFrame, table_col: str, date_expr: str, total_expr: str
    ) -> DataFrame:
        total = F.expr(f"CAST(sum({total_expr}) AS decimal(26,2))")
        return df.groupBy(table_col, F.expr(f"string({date_expr})")).agg(
            F.count("*"), total
        )

    totals_by_layer = {
        "dimension": aggregate_totals(
            warehouse.dimensions.row_keys(), "sink_table", "NULL", "NULL"
        ),
        "fact": compute_control_totals(
            {name: table.read() for name, table in warehouse.facts.items()}
        ),
        "summary": aggregate_totals(window_totals, "name", "left(stt, 10)", "total"),
    }
    columns = "table_name", "date_id", "row_count", "total"
    return union_feeds(
        {layer: df.toDF(*columns) for layer, df in totals_by_layer.items()}, "layer"
    )
