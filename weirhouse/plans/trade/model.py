"""Status codes, column types and shared helpers for the shop database's change feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import parse_strict_decimal, parse_strict_integer
from weirhouse.functions.times import clock_date_id
from weirhouse.operators.joins import lookup_join
from weirhouse.sources.changes import INSERT, UPDATE, data, decode_changes, old
from weirhouse.sources.feeds import DB_CHANGES
from weirhouse.storage import materialize
from weirhouse.streaming.arrival import run_in_arrival_order
from weirhouse.streaming.runner import MicroBatch, Pace

SHOP_DATABASE = "shop"

# Status codes of orders, payments, refund payments and coupons.
ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_REFUND_REQUESTED = "1005"
ORDER_REFUNDED = "1006"
PAYMENT_SETTLED = "1602"
REFUND_PAID = "0702"
COUPON_UNUSED = "1401"
COUPON_RESERVED = "1402"

# An order must be paid within 15 minutes; the extra 5 seconds allow for feed latency.
PAYMENT_TIMEOUT_SECONDS = 905

_QUANTITY_COLUMNS = {"sku_num", "refund_num"}
_MONEY_COLUMNS = {
    "price",
    "cart_price",
    "order_price",
    "total_amount",
    "refund_amount",
    "split_total_amount",
    "split_activity_amount",
    "split_coupon_amount",
}


def extract_fields(*columns: str, **aliases: str) -> list[Column]:
    """Extract fields from ``data``, casting quantities and monetary amounts (null if invalid)."""
    alias_pairs = [*zip(columns, columns), *aliases.items()]
    return [_cast_field(column).alias(alias) for alias, column in alias_pairs]


def _cast_field(column: str) -> Column:
    if column in _QUANTITY_COLUMNS:
        return parse_strict_integer(data(column))
    return (
        parse_strict_decimal(data(column), 16, 2)
        if column in _MONEY_COLUMNS
        else data(column)
    )


def extract_date(column: str, alias: str = "date_id") -> Column:
    """Extract the date from a timestamp field in ``data``, or null if the timestamp is invalid."""
    return clock_date_id(data(column)).alias(alias)


def is_insert() -> Column:
    """Match inserts, excluding rows from the initial load."""
    return F.col("type") == INSERT


def is_order_transition_to(status: str) -> Column:
    """Match updates that changed an order's status from another value to ``status``."""
    status_changed = (F.col("type") == UPDATE) & old("order_status").isNotNull()
    return status_changed & (data("order_status") == status)


def with_code_name(
    df: DataFrame, dictionary: DataFrame, code_col: str, name_col: str
) -> DataFrame:
    """Add ``name_col`` from the dictionary after ``code_col``, dropping rows with unknown codes."""
    lookup = dictionary.selectExpr(f"dic_code AS {code_col}", f"dic_name AS {name_col}")
    columns = df.columns
    columns.insert(columns.index(code_col) + 1, name_col)
    return lookup_join(df, lookup, [code_col]).select(*columns)


def stream_changes(spark: SparkSession, changes_path: str, pace: Pace) -> DataFrame:
    """Stream the raw change feed, selecting only the columns needed for decoding."""
    return DB_CHANGES.stream(spark, changes_path, pace).select("seq", "body")


def consume_changes(
    spark: SparkSession,
    changes_path: str,
    output: str,
    process_batch: Callable[[MicroBatch], object],
    pace: Pace,
) -> None:
    """Run ``process_batch`` over the raw change feed in arrival order."""
    run_in_arrival_order(
        stream_changes(spark, changes_path, pace.whole_backlog),
        output,
        process_batch,
        pace,
    )


def read_changes(
    spark: SparkSession, changes_path: str, tables: Sequence[str]
) -> DataFrame:
    """Decode changes to ``tables`` once and materialize them, partitioned by table, for reuse."""
    return materialize(
        decode_changes(DB_CHANGES.read(spark, changes_path), tables), ["table"]
    )
