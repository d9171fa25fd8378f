"""Paid sales by brand, category, province and member level, enriched from the synced dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import clock_date_id
from weirhouse.operators.joins import enrich
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.plans.trade.dimension_sync import DimensionStore, run_dimension_sync
from weirhouse.plans.trade.dimensions import PRODUCT_TABLES, build_product_dimension
from weirhouse.plans.trade.model import extract_fields
from weirhouse.plans.trade.payments import PaidLineTable, run_paid_lines
from weirhouse.sources.changes import select_changes
from weirhouse.sources.feeds import BASE_DIC, DB_CHANGES, ROUTE_CHANGES
from weirhouse.storage import run_in_parallel, materialize, create_scratch_dir

_PRODUCT_COLUMNS = ("trademark_id", "trademark_name", "category1_id", "category1_name")


def report_paid_sales(
    spark: SparkSession, payments_path: str, dimensions_dir: str
) -> DataFrame:
    """Aggregate daily line counts, order counts and paid amounts from the payment fact table.

    ``payments_path`` is the fact table's path, and ``dimensions_dir`` is the output directory
    of the dimension sync job. Attributes are null if their route, column or row is missing.
    """
    paid_lines = PaidLineTable(spark, payments_path).read()
    lines = paid_lines.select(
        clock_date_id(F.col("callback_time")).alias("date_id"),
        *("order_id", "sku_id", "user_id", "province_id", "split_payment_amount"),
    )
    dimension_tables = [*PRODUCT_TABLES, "user_info", "base_province"]
    dimensions = materialize(
        DimensionStore(spark, dimensions_dir).rows_by_id(dimension_tables), ["table"]
    )
    users = select_changes(dimensions, "user_info").select(
        *extract_fields("user_level", user_id="id")
    )
    provinces = select_changes(dimensions, "base_province").select(
        *extract_fields(province_id="id", province_name="name")
    )
    # Materialize the inputs separately so each broadcast decision uses that input's own size.
    enriched_lines = enrich(
        materialize_if_large(lines.filter("date_id IS NOT NULL")),
        (materialize_if_large(users), ["user_id"]),
        (
            materialize_if_large(
                build_product_dimension(dimensions).select("sku_id", *_PRODUCT_COLUMNS)
            ),
            ["sku_id"],
        ),
        (materialize_if_large(provinces), ["province_id"]),
    )
    grouped_lines = enriched_lines.groupBy(
        "date_id", *_PRODUCT_COLUMNS, "province_id", "province_name", "user_level"
    )
    return grouped_lines.agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.expr(
            "CAST(coalesce(sum(split_payment_amount), 0) AS decimal(26,2)) AS paid_amount"
        ),
    )


def paid_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily paid sales by brand, top-level category, province and member level."""
    changes = DB_CHANGES.path(data_dir)
    scratch_dir = create_scratch_dir(spark)
    run_in_parallel(
        spark,
        lambda: run_paid_lines(
            spark, changes, BASE_DIC.path(data_dir), f"{scratch_dir}/paid"
        ),
        lambda: run_dimension_sync(
            spark, changes, ROUTE_CHANGES.path(data_dir), f"{scratch_dir}/synced"
        ),
    )
    return report_paid_sales(
        spark, f"{scratch_dir}/paid/facts", f"{scratch_dir}/synced"
    )
