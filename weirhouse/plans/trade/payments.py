"""Join settled payments to order lines and detect payment timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.joins import interval_join, lookup_join
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.operators.totals import latest_per_key
from weirhouse.plans.trade.history import OrderHistory, maintain_order_fact
from weirhouse.plans.trade.model import (
    PAYMENT_SETTLED,
    PAYMENT_TIMEOUT_SECONDS,
    extract_fields,
    consume_changes,
    is_insert,
    stream_changes,
    with_code_name,
)
from weirhouse.plans.trade.orders import (
    LINE_COLUMNS,
    ORDER_TABLES,
    SOURCE_SEQ_COLUMNS,
    OrderChangeTables,
)
from weirhouse.sources.changes import (
    INSERT,
    UPDATE,
    data,
    decode_changes,
    select_changes,
)
from weirhouse.sources.feeds import BASE_DIC, DB_CHANGES
from weirhouse.storage import create_scratch_dir
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace, run_batches
from weirhouse.streaming.tables import MergeTable
from weirhouse.streaming.watermarks import ExpiringAntiJoin

PAYMENT_TABLES = (*ORDER_TABLES, "payment_info")
FEED_WATERMARK_DELAY_SECONDS = 5

_TIMEOUT_SOURCE_TABLES = ("order_info", "payment_info")
_TIMEOUT_TIME_COLUMNS = ("order_ts", "payment_ts")


def _select_settled_payments(changes: DataFrame) -> DataFrame:
    settled_filter = {"payment_status": PAYMENT_SETTLED}
    return select_changes(
        changes, "payment_info", UPDATE, having=settled_filter
    ).select(
        F.col("seq").alias("payment_seq"),
        F.col("ts").alias("payment_ts"),
        *extract_fields("order_id", "callback_time", payment_type_code="payment_type"),
    )


def _get_latest_on_time_payments(
    lines: DataFrame, payments: DataFrame, wait: int
) -> DataFrame:
    """Return the latest payment within ``wait`` seconds for each ``(order_id, line_ts)``.

    Both sides are first deduplicated to one row per order and second to avoid
    join fan-out on large orders.
    """
    on_time_payments = interval_join(
        materialize_if_large(lines.select("order_id", "line_ts").distinct()),
        materialize_if_large(
            latest_per_key(payments, ["order_id", "payment_ts"], "payment_seq")
        ),
        ["order_id"],
        ("line_ts", "payment_ts"),
        (-wait, wait),
    )
    return materialize_if_large(
        latest_per_key(on_time_payments, ["order_id", "line_ts"], "payment_seq")
    )


def paid_lines(
    changes: DataFrame, dictionary: DataFrame, wait: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Return one row per paid line, with the latest payment settled within ``wait`` seconds of it.

    If a line, its order or a discount has multiple CDC records, the latest is used.
    """
    change_tables = OrderChangeTables(changes, dictionary, is_insert())
    payments = _get_payments_with_type_name(changes, dictionary)
    orders = latest_per_key(change_tables.orders, ["order_id"], "order_seq")
    paid_orders = lookup_join(
        _get_latest_on_time_payments(change_tables.lines, payments, wait),
        orders,
        ["order_id"],
    )
    matched_lines = lookup_join(
        change_tables.lines.filter("id IS NOT NULL"),
        paid_orders,
        ["order_id", "line_ts"],
    )
    return _select_paid_line_columns(
        latest_per_key(matched_lines, ["id"], "payment_seq", "line_seq")
        .join(
            latest_per_key(change_tables.activities, ["id"], "activity_seq"),
            "id",
            "left",
        )
        .join(latest_per_key(change_tables.coupons, ["id"], "coupon_seq"), "id", "left")
    )


def build_paid_lines_from_placed(
    placed_lines: DataFrame,
    changes: DataFrame,
    dictionary: DataFrame,
    wait: int = PAYMENT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Build the same rows as :func:`paid_lines` from previously stored placed lines."""
    payments = _get_latest_on_time_payments(
        placed_lines, _get_payments_with_type_name(changes, dictionary), wait
    )
    matched_lines = lookup_join(
        placed_lines.filter("id IS NOT NULL"), payments, ["order_id", "line_ts"]
    )
    return _deduplicate_paid_lines(_select_paid_line_columns(matched_lines))


def _get_payments_with_type_name(
    changes: DataFrame, dictionary: DataFrame
) -> DataFrame:
    settled_payments = _select_settled_payments(changes)
    return with_code_name(
        settled_payments, dictionary, "payment_type_code", "payment_type_name"
    )


def _select_paid_line_columns(matched_lines: DataFrame) -> DataFrame:
    return matched_lines.selectExpr(
        "id AS order_detail_id",
        *LINE_COLUMNS,
        "payment_type_code",
        "payment_type_name",
        "callback_time",
        "split_total_amount AS split_payment_amount",
        "payment_seq",
        *SOURCE_SEQ_COLUMNS,
    )


def _deduplicate_paid_lines(versions: DataFrame) -> DataFrame:
    return latest_per_key(
        versions, ["order_detail_id"], "payment_seq", *SOURCE_SEQ_COLUMNS
    )


class PaidLineTable(MergeTable):
    """Payment fact table that keeps the latest version of each order line across batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _deduplicate_paid_lines)


def run_paid_lines(
    spark: SparkSession,
    changes: str,
    dictionary: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert the payment fact table by order line and return it."""
    history = OrderHistory(spark, output, PAYMENT_TABLES, is_insert())
    fact_table = PaidLineTable(spark, f"{output}/facts")

    def process_batch(batch: MicroBatch) -> None:
        affected_orders = history.advance(batch)
        fact_table.write(
            paid_lines(affected_orders.changes, BASE_DIC.read(spark, dictionary)),
            batch.id,
        )

    run_batches(stream_changes(spark, changes, pace), output, process_batch, pace)
    return fact_table.read()


def payment_success_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per paid order line."""
    input_paths = DB_CHANGES.path(data_dir), BASE_DIC.path(data_dir)
    return run_paid_lines(spark, *input_paths, create_scratch_dir(spark)).drop(
        "payment_seq", *SOURCE_SEQ_COLUMNS
    )


def _split_orders_and_payments(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    orders = select_changes(changes, "order_info", INSERT).select(
        F.col("seq").alias("order_seq"),
        *extract_fields(order_id="id"),
        F.col("ts").alias("order_ts"),
    )
    payments = _select_settled_payments(changes).selectExpr(
        "order_id", "payment_seq", "payment_ts", "payment_type_code AS payment_type"
    )
    return orders.filter("order_ts IS NOT NULL"), payments


def awaited_payments(
    changes: DataFrame, wait: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Left join each new order to its payments settled within ``wait`` seconds."""
    join_inputs = _split_orders_and_payments(changes)
    return interval_join(
        *join_inputs, ["order_id"], _TIMEOUT_TIME_COLUMNS, (-wait, wait), "left"
    )


def run_payment_timeout_tracking(
    spark: SparkSession, changes: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain and return a table of orders with their on-time payments, or nulls if none yet."""
    history = OrderHistory(spark, output, _TIMEOUT_SOURCE_TABLES, is_insert())
    key_columns = ("order_seq", "payment_seq")
    return maintain_order_fact(history, awaited_payments, key_columns, changes, pace)


def order_payment_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order with its payments settled within 905 seconds, or nulls if none."""
    return run_payment_timeout_tracking(
        spark, DB_CHANGES.path(data_dir), create_scratch_dir(spark)
    )


def run_unpaid_order_alerts(
    spark: SparkSession,
    changes: str,
    output: str,
    wait: int = PAYMENT_TIMEOUT_SECONDS,
    watermark_delay: int = FEED_WATERMARK_DELAY_SECONDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append an alert for each order that times out without a payment, and return the alerts.

    All changes in the feed advance the watermark, so alerts continue when payments stop.
    Unlike :func:`run_payment_timeout_tracking`, this finalizes an order ``watermark_delay``
    seconds after its ``wait`` expires and then evicts its state. Orders and payments that
    arrive after that are written to the ``late_left`` and ``late_right`` tables.
    """
    anti_join = ExpiringAntiJoin(
        spark, output, ["order_id"], "ts", wait, watermark_delay
    )

    def process_batch(batch: MicroBatch) -> None:
        is_order = (F.col("table") == "order_info") & is_insert()
        is_settled = (F.col("type") == UPDATE) & (
            data("payment_status") == PAYMENT_SETTLED
        )
        events = (
            decode_changes(batch.rows)
            .filter("ts IS NOT NULL")
            .select(
                "seq",
                "ts",
                F.when(is_order, data("id"))
                .otherwise(data("order_id"))
                .alias("order_id"),
                is_order.alias("is_order"),
                ((F.col("table") == "payment_info") & is_settled).alias("is_payment"),
            )
        )
        marked_events, watermark = anti_join.clock.advance(batch.cache(events), batch)
        type_flags = "is_order", "is_payment"
        anti_join.advance(
            *(marked_events.filter(flag).drop(*type_flags) for flag in type_flags),
            watermark,
            batch.id,
        )

    consume_changes(spark, changes, output, process_batch, pace)
    return anti_join.unmatched.read().selectExpr(
        "seq AS order_seq", "order_id", "ts AS order_ts"
    )


def unpaid_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the streaming job has reported as unpaid by the end of the input."""
    return run_unpaid_order_alerts(
        spark, DB_CHANGES.path(data_dir), create_scratch_dir(spark)
    )
