"""Refund request and paid refund facts, and refunded order counts by brand and category."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import clock_seconds, clock_text, floor_to
from weirhouse.operators.joins import enrich, lookup_join, skew_join
from weirhouse.operators.routing import union_all
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.plans.summary import (
    WINDOW_SECONDS,
    from_storage_format,
    with_write_timestamp,
    summarize,
)
from weirhouse.plans.trade.dimensions import (
    PRODUCT_TABLES,
    dimension_rows,
    build_product_dimension,
)
from weirhouse.plans.trade.history import OrderHistory
from weirhouse.plans.trade.model import (
    ORDER_REFUND_REQUESTED,
    ORDER_REFUNDED,
    REFUND_PAID,
    extract_date,
    extract_fields,
    is_order_transition_to,
    stream_changes,
    with_code_name,
)
from weirhouse.sources.changes import INSERT, decode_changes, select_changes
from weirhouse.sources.feeds import BASE_DIC, DB_CHANGES
from weirhouse.storage import run_in_parallel, materialize, create_scratch_dir
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace, run_batches
from weirhouse.streaming.tables import (
    AppendTable,
    HistoryTable,
    KeyedTable,
    MergeTable,
    matching,
)

REQUEST_TABLES = ("order_info", "order_refund_info")
REFUND_TABLES = (*REQUEST_TABLES, "refund_payment")

_REFUND_KEY_COLUMNS = ("user_id", "order_id", "sku_id")
_SUMMARY_DIMENSIONS = (
    "trademark_id",
    "trademark_name",
    "category1_id",
    "category1_name",
    "category2_id",
    "category2_name",
    "category3_id",
    "category3_name",
    "user_id",
)


def _select_order_transitions(
    changes: DataFrame, status: str, *columns: str
) -> DataFrame:
    updates = select_changes(changes, "order_info").filter(
        is_order_transition_to(status)
    )
    return updates.select(
        F.col("seq").alias("order_seq"), *extract_fields(*columns, order_id="id")
    )


def _get_requests_with_code_names(
    changes: DataFrame, dictionary: DataFrame
) -> DataFrame:
    requests = select_changes(changes, "order_refund_info", INSERT).select(
        "seq",
        *extract_fields("id", "user_id", "order_id", "sku_id", "create_time"),
        *extract_fields(
            refund_type_code="refund_type", refund_reason_type_code="refund_reason_type"
        ),
        *extract_fields("refund_reason_txt", "refund_num", "refund_amount"),
        extract_date("create_time"),
        "ts",
    )
    for prefix in ("refund_type", "refund_reason_type"):
        requests = with_code_name(
            requests, dictionary, f"{prefix}_code", f"{prefix}_name"
        )
    return requests


def refund_requests(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join each new refund request to every transition of its order to refund-requested status."""
    orders = _select_order_transitions(changes, ORDER_REFUND_REQUESTED, "province_id")
    return skew_join(
        _get_requests_with_code_names(changes, dictionary), orders, ["order_id"]
    ).select(
        "id",
        "user_id",
        "order_id",
        "sku_id",
        "province_id",
        "date_id",
        "create_time",
        "refund_type_code",
        "refund_type_name",
        "refund_reason_type_code",
        "refund_reason_type_name",
        "refund_reason_txt",
        "refund_num",
        "refund_amount",
        "ts",
    )


def _get_confirmed_requests(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the distinct requests in :func:`refund_requests`, without fan-out per order update."""
    requests = _get_requests_with_code_names(changes, dictionary).select(
        "create_time", *_REFUND_KEY_COLUMNS
    )
    orders = (
        _select_order_transitions(changes, ORDER_REFUND_REQUESTED)
        .select("order_id")
        .distinct()
    )
    return lookup_join(requests.distinct(), orders, ["order_id"])


def _deduplicate_requests_by_window(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by window, user, order and SKU, dropping those with invalid timestamps."""
    window_start = floor_to(clock_seconds(F.col("create_time")), WINDOW_SECONDS).alias(
        "seconds"
    )
    windowed_requests = (
        requests.select(window_start, *_REFUND_KEY_COLUMNS)
        .filter("seconds IS NOT NULL")
        .distinct()
    )
    return windowed_requests.withColumn("stt", clock_text(F.col("seconds")))


def paid_refunds(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join each paid refund to its order's transitions to refunded and to its request's changes."""
    refund_payments = select_changes(
        changes, "refund_payment", having={"refund_status": REFUND_PAID}
    ).select(
        "seq",
        *extract_fields("id", "order_id", "sku_id", "callback_time"),
        *extract_fields(payment_type_code="payment_type", refund_amount="total_amount"),
        extract_date("callback_time"),
        "ts",
    )
    enriched_payments = with_code_name(
        refund_payments, dictionary, "payment_type_code", "payment_type_name"
    )
    orders = _select_order_transitions(
        changes, ORDER_REFUNDED, "user_id", "province_id"
    )
    requests = select_changes(changes, "order_refund_info").select(
        F.col("seq").alias("request_seq"),
        *extract_fields("order_id", "sku_id", "refund_num"),
    )
    order_refunds = materialize_if_large(
        skew_join(enriched_payments, orders, ["order_id"])
    )
    return skew_join(order_refunds, requests, ["order_id", "sku_id"]).select(
        "id",
        "user_id",
        "order_id",
        "sku_id",
        "province_id",
        "payment_type_code",
        "payment_type_name",
        "date_id",
        "callback_time",
        "refund_num",
        "refund_amount",
        "ts",
    )


def _append_refund_fact(
    history: OrderHistory,
    build_fact: Callable[[DataFrame, DataFrame], DataFrame],
    changes: str,
    dictionary: str,
    pace: Pace,
) -> DataFrame:
    spark, output = history.spark, history.output
    fact_table = AppendTable(spark, f"{output}/facts", ["date_id"])

    def process_batch(batch: MicroBatch) -> None:
        code_lookup = BASE_DIC.read(spark, dictionary)
        new_rows = history.advance(batch).added(
            lambda affected_changes: build_fact(affected_changes, code_lookup)
        )
        fact_table.write(with_write_timestamp(new_rows), batch.id)

    run_batches(stream_changes(spark, changes, pace), output, process_batch, pace)
    return fact_table.read()


def run_refund_requests(
    spark: SparkSession,
    changes: str,
    dictionary: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append to the refund request fact table and return it."""
    history = OrderHistory(
        spark, output, REQUEST_TABLES, is_order_transition_to(ORDER_REFUND_REQUESTED)
    )
    return _append_refund_fact(history, refund_requests, changes, dictionary, pace)


def run_paid_refunds(
    spark: SparkSession,
    changes: str,
    dictionary: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append to the paid refund fact table and return it."""
    history = OrderHistory(
        spark, output, REFUND_TABLES, is_order_transition_to(ORDER_REFUNDED)
    )
    return _append_refund_fact(history, paid_refunds, changes, dictionary, pace)


class RefundSummary:
    """Distinct refunded order counts per window, brand, category and user.

    Current dimension values apply to all refunds, so a batch recomputes a user's
    window if it adds a refund to that window or changes a product refunded in it.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.table = KeyedTable(
            spark,
            f"{output}/refund_summary",
            ["stt", "user_id", "trademark_id", "category3_id"],
        )
        self._refunds = HistoryTable(spark, f"{output}/refunds")
        # Dimension attributes of each refunded SKU as of the last time its refunds were counted.
        self._counted_as = KeyedTable(spark, f"{output}/counted_as", ["sku_id"])

    def advance(
        self, requests: DataFrame, product_dim: DataFrame, batch_id: int
    ) -> None:
        """Store a batch's refund requests and recompute groups affected by them or by ``product_dim``."""
        refunds = self._refunds.write(
            _deduplicate_requests_by_window(requests), batch_id
        )
        previous_products = self._counted_as.before(batch_id)
        skus = union_all(
            *(
                df.select("sku_id")
                for df in (refunds, previous_products)
                if df is not None
            )
        )
        enriched_skus = enrich(
            skus.dropna().distinct(), (product_dim.drop("sku_name"), ["sku_id"])
        )
        current_products = materialize(enriched_skus)
        stale_counts = None
        if previous_products is None:
            self._counted_as.upsert(current_products, batch_id)
        else:
            self._counted_as.upsert(
                current_products.exceptAll(previous_products), batch_id
            )
            stale_products = materialize(previous_products.exceptAll(current_products))
            previous_refunds = self._refunds.before(batch_id)
            reclassified = (
                None
                if stale_products.isEmpty()
                else matching(stale_products, ["sku_id"])(previous_refunds)
            )
            filter_affected = matching(
                materialize_if_large(union_all(refunds, reclassified)),
                ["stt", "user_id"],
            )
            refunds = union_all(
                refunds, materialize_if_large(filter_affected(previous_refunds))
            )
            stale_counts = self.table.before(batch_id, filter_affected)
        counts = summarize(
            enrich(refunds, (current_products, ["sku_id"])),
            _SUMMARY_DIMENSIONS,
            F.count_distinct("order_id").alias("refund_count"),
        )
        self.table.upsert(with_write_timestamp(counts), batch_id, delete=stale_counts)


def run_refund_summary(
    spark: SparkSession,
    changes: str,
    dictionary: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return the refund summary, using its own copy of the product dimensions."""
    history = OrderHistory(
        spark, output, REQUEST_TABLES, is_order_transition_to(ORDER_REFUND_REQUESTED)
    )
    dimensions = MergeTable(spark, f"{output}/dimensions", dimension_rows)
    summary = RefundSummary(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        decoded_changes = batch.share(
            decode_changes(batch.rows, [*REQUEST_TABLES, *PRODUCT_TABLES])
        )
        affected_orders, _ = run_in_parallel(
            spark,
            lambda: history.record(decoded_changes, batch.id),
            lambda: dimensions.write(dimension_rows(decoded_changes), batch.id),
        )
        code_lookup = BASE_DIC.read(spark, dictionary)
        requests = affected_orders.added(
            lambda df: _get_confirmed_requests(df, code_lookup)
        )
        summary.advance(
            requests,
            build_product_dimension(
                materialize_if_large(dimensions.before(batch.id + 1))
            ),
            batch.id,
        )

    run_batches(stream_changes(spark, changes, pace), output, process_batch, pace)
    return summary.table.read()


def order_refund_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund requests with the order's province and the refund type and reason names."""
    input_paths = DB_CHANGES.path(data_dir), BASE_DIC.path(data_dir)
    return run_refund_requests(spark, *input_paths, create_scratch_dir(spark)).drop(
        "written_at"
    )


def refund_success_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid refunds with buyer, province, quantity and payment type."""
    input_paths = DB_CHANGES.path(data_dir), BASE_DIC.path(data_dir)
    return run_paid_refunds(spark, *input_paths, create_scratch_dir(spark)).drop(
        "written_at"
    )


def refund_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refunded orders per ten-second window, brand, product category and user."""
    input_paths = DB_CHANGES.path(data_dir), BASE_DIC.path(data_dir)
    return from_storage_format(
        run_refund_summary(spark, *input_paths, create_scratch_dir(spark))
    )
