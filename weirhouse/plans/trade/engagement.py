"""Facts derived from single change events: carts, coupons, favorites, reviews and registrations.

The feed has at-least-once delivery, so a redelivered change produces a duplicate fact row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import parse_strict_integer
from weirhouse.functions.times import clock_date_id
from weirhouse.plans.trade.model import (
    COUPON_RESERVED,
    COUPON_UNUSED,
    SHOP_DATABASE,
    extract_date,
    extract_fields,
    stream_changes,
    with_code_name,
)
from weirhouse.sources.changes import (
    INSERT,
    UPDATE,
    data,
    decode_changes,
    old,
    select_changes,
)
from weirhouse.sources.feeds import BASE_DIC, DB_CHANGES
from weirhouse.storage import create_scratch_dir
from weirhouse.streaming.runner import (
    CATCH_UP,
    MicroBatch,
    Pace,
    run_batches,
    run_to_files,
)
from weirhouse.streaming.tables import AppendTable, Transform


def cart_add_time() -> Column:
    """Return the add-to-cart time: the row's update time, falling back to its creation time."""
    return F.coalesce("operate_time", "create_time")


def cart_adds(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return cart inserts with their full quantity and quantity increases with their delta."""
    new_qty = parse_strict_integer(data("sku_num"))
    old_qty = parse_strict_integer(old("sku_num"))
    is_new = F.col("type") == INSERT
    additions = (
        select_changes(changes, "cart_info", INSERT, UPDATE, database=SHOP_DATABASE)
        .filter(is_new | (new_qty > old_qty))
        .select(
            "seq",
            *extract_fields("id", "user_id", "sku_id", "cart_price"),
            F.when(is_new, new_qty)
            .otherwise(F.try_subtract(new_qty, old_qty))
            .alias("sku_num"),
            *extract_fields(
                "sku_name", "is_checked", "create_time", "operate_time", "is_ordered"
            ),
            *extract_fields(
                "order_time", source_type_id="source_type", source_id="source_id"
            ),
        )
        .withColumn("date_id", clock_date_id(cart_add_time()))
    )
    return with_code_name(additions, dictionary, "source_type_id", "source_type_name")


def coupon_claims(changes: DataFrame) -> DataFrame:
    """Return coupon claims, with ``date_id`` derived from the claim time."""
    return select_changes(changes, "coupon_use", INSERT).select(
        "seq",
        *extract_fields("id", "coupon_id", "user_id"),
        extract_date("get_time"),
        *extract_fields("get_time"),
        "ts",
    )


def coupon_orders(changes: DataFrame) -> DataFrame:
    """Return coupons whose status changed from unused to reserved for an order."""
    reserved_filter = {"coupon_status": COUPON_RESERVED}
    updates = select_changes(changes, "coupon_use", UPDATE, having=reserved_filter)
    was_unused = old("coupon_status") == COUPON_UNUSED
    return _select_coupon_use_columns(
        updates.filter(was_unused), order_time="using_time"
    )


def coupon_payments(changes: DataFrame) -> DataFrame:
    """Return coupon updates with a non-null ``used_time``, whether or not that update set it."""
    redeemed = select_changes(changes, "coupon_use", UPDATE).filter(
        data("used_time").isNotNull()
    )
    return _select_coupon_use_columns(redeemed, payment_time="used_time")


def _select_coupon_use_columns(updates: DataFrame, **time_field: str) -> DataFrame:
    id_columns = extract_fields("id", "coupon_id", "user_id", "order_id")
    return updates.select(
        "seq",
        *id_columns,
        extract_date(*time_field.values()),
        *extract_fields(**time_field),
        "ts",
    )


def favorite_adds(changes: DataFrame) -> DataFrame:
    """Return inserted favorites and updates that leave a favorite active."""
    return (
        select_changes(changes, "favor_info", INSERT, UPDATE)
        .filter((F.col("type") == INSERT) | (data("is_cancel") == "0"))
        .select(
            "seq",
            *extract_fields("id", "user_id", "sku_id"),
            *_creation_time_columns(),
            "ts",
        )
    )


def comments(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return new product reviews whose rating code is in the dictionary."""
    reviews = select_changes(changes, "comment_info", INSERT).select(
        "seq",
        *extract_fields("id", "user_id", "sku_id", "order_id"),
        *_creation_time_columns(),
        *extract_fields(appraise_code="appraise"),
        "ts",
    )
    return with_code_name(reviews, dictionary, "appraise_code", "appraise_name")


def registrations(changes: DataFrame) -> DataFrame:
    """Return new registrations, excluding users from the initial load, who registered earlier."""
    inserts = select_changes(changes, "user_info", INSERT)
    return inserts.select(
        "seq", *extract_fields(user_id="id"), *_creation_time_columns(), "ts"
    )


def _creation_time_columns() -> list[Column]:
    return [extract_date("create_time"), *extract_fields("create_time")]


def _append_fact(
    spark: SparkSession,
    build_fact: Transform,
    table: str,
    changes: str,
    output: str,
    pace: Pace,
) -> DataFrame:
    fact_df = build_fact(decode_changes(stream_changes(spark, changes, pace), [table]))
    return run_to_files(fact_df, output, pace, partition_by=["date_id"])


def _append_fact_with_dictionary(
    spark: SparkSession,
    build_fact: Callable[[DataFrame, DataFrame], DataFrame],
    table: str,
    changes: str,
    dictionary: str,
    output: str,
    pace: Pace,
) -> DataFrame:
    fact_table = AppendTable(spark, output, ["date_id"])

    def process_batch(batch: MicroBatch) -> None:
        # Reload the dictionary for every batch, so new codes apply without a restart.
        codes = BASE_DIC.read(spark, dictionary)
        fact_table.write(
            build_fact(decode_changes(batch.rows, [table]), codes), batch.id
        )

    run_batches(stream_changes(spark, changes, pace), output, process_batch, pace)
    return fact_table.read()


def run_cart_adds(
    spark: SparkSession,
    changes: str,
    dictionary: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append to the add-to-cart fact table and return it."""
    return _append_fact_with_dictionary(
        spark, cart_adds, "cart_info", changes, dictionary, output, pace
    )


def run_comments(
    spark: SparkSession,
    changes: str,
    dictionary: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append to the review fact table and return it."""
    return _append_fact_with_dictionary(
        spark, comments, "comment_info", changes, dictionary, output, pace
    )


def run_coupon_claims(
    spark: SparkSession, changes: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append to the coupon claim fact table and return it."""
    return _append_fact(spark, coupon_claims, "coupon_use", changes, output, pace)


def run_coupon_orders(
    spark: SparkSession, changes: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append to the coupon order fact table and return it."""
    return _append_fact(spark, coupon_orders, "coupon_use", changes, output, pace)


def run_coupon_payments(
    spark: SparkSession, changes: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append to the coupon payment fact table and return it."""
    return _append_fact(spark, coupon_payments, "coupon_use", changes, output, pace)


def run_favorite_adds(
    spark: SparkSession, changes: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append to the favorite fact table and return it."""
    return _append_fact(spark, favorite_adds, "favor_info", changes, output, pace)


def run_registrations(
    spark: SparkSession, changes: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append to the registration fact table and return it."""
    return _append_fact(spark, registrations, "user_info", changes, output, pace)


def cart_add_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-to-cart events with their source type name."""
    inputs = DB_CHANGES.path(data_dir), BASE_DIC.path(data_dir)
    return run_cart_adds(spark, *inputs, create_scratch_dir(spark)).drop("date_id")


def comment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product reviews with their rating name."""
    inputs = DB_CHANGES.path(data_dir), BASE_DIC.path(data_dir)
    return run_comments(spark, *inputs, create_scratch_dir(spark))


def coupon_get_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coupon claims."""
    return run_coupon_claims(
        spark, DB_CHANGES.path(data_dir), create_scratch_dir(spark)
    )


def coupon_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coupons applied to an order."""
    return run_coupon_orders(
        spark, DB_CHANGES.path(data_dir), create_scratch_dir(spark)
    )


def coupon_pay_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coupons redeemed in a payment."""
    return run_coupon_payments(
        spark, DB_CHANGES.path(data_dir), create_scratch_dir(spark)
    )


def favorite_add_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products added or restored to favorites."""
    return run_favorite_adds(
        spark, DB_CHANGES.path(data_dir), create_scratch_dir(spark)
    )


def user_register_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user registrations."""
    return run_registrations(
        spark, DB_CHANGES.path(data_dir), create_scratch_dir(spark)
    )
