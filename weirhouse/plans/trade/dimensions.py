"""Build the product dimension and enrich order lines with current or point-in-time attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.joins import as_of_join, enrich
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.plans.trade.model import extract_fields, read_changes
from weirhouse.sources.changes import (
    INSERT,
    UPSERT_TYPES,
    get_latest_changes,
    select_changes,
)
from weirhouse.sources.feeds import DB_CHANGES

PRODUCT_TABLES = (
    "sku_info",
    "base_trademark",
    "base_category3",
    "base_category2",
    "base_category1",
)
BRAND_CATEGORY_COLUMNS = (
    "trademark_id",
    "trademark_name",
    "category3_id",
    "category3_name",
    "category2_id",
    "category2_name",
    "category1_id",
    "category1_name",
)


def dimension_rows(
    changes: DataFrame, tables: Sequence[str] = PRODUCT_TABLES
) -> DataFrame:
    """Return the latest version of each row in ``tables``.

    Deletes are ignored because historical facts still reference deleted rows.
    """
    versions = changes.filter(
        F.col("table").isin(*tables) & F.col("type").isin(*UPSERT_TYPES)
    )
    return get_latest_changes(
        versions.select("seq", "table", "type", "data"), within=["table"]
    )


def build_product_dimension(dimensions: DataFrame) -> DataFrame:
    """Denormalize dimensions to one row per ``sku_id`` with its brand and three category levels.

    Pre-joining the small tables means the facts need only one join.
    """

    def select_table(table: str, *columns: str, **aliases: str) -> DataFrame:
        return select_changes(dimensions, table).select(
            *extract_fields(*columns, **aliases)
        )

    brands = select_table("base_trademark", trademark_id="id", trademark_name="tm_name")
    level3 = select_table(
        "base_category3", "category2_id", category3_id="id", category3_name="name"
    )
    level2 = select_table(
        "base_category2", "category1_id", category2_id="id", category2_name="name"
    )
    level1 = select_table("base_category1", category1_id="id", category1_name="name")
    return enrich(
        select_table(
            "sku_info", "sku_name", "category3_id", sku_id="id", trademark_id="tm_id"
        ),
        (brands, ["trademark_id"]),
        (level3, ["category3_id"]),
        (level2, ["category2_id"]),
        (level1, ["category1_id"]),
    ).select("sku_id", "sku_name", *BRAND_CATEGORY_COLUMNS)


def enrich_order_lines(changes: DataFrame) -> DataFrame:
    """Enrich inserted order lines with the latest product attributes, keeping unmatched lines."""
    order_lines = select_changes(changes, "order_detail", INSERT).select(
        "seq", *extract_fields("id", "order_id", "sku_id")
    )
    product_dim = build_product_dimension(materialize_if_large(dimension_rows(changes)))
    return enrich(order_lines, (product_dim, ["sku_id"])).select(
        *order_lines.columns, "sku_name", *BRAND_CATEGORY_COLUMNS
    )


def order_line_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its product, brand and three category levels."""
    tables = ["order_detail", *PRODUCT_TABLES]
    return enrich_order_lines(read_changes(spark, DB_CHANGES.path(data_dir), tables))


def enrich_order_lines_as_of(changes: DataFrame) -> DataFrame:
    """As-of join each inserted order line to the latest product version that arrived before it."""
    order_lines = select_changes(changes, "order_detail", INSERT).select(
        "seq", *extract_fields("id", "sku_id", "order_price")
    )
    sku_versions = select_changes(changes, "sku_info", *UPSERT_TYPES).select(
        "seq",
        F.col("seq").alias("version_seq"),
        *extract_fields("sku_name", list_price="price", sku_id="id"),
    )
    return as_of_join(order_lines, sku_versions, ["sku_id"], time="seq", fact_id="seq")


def order_line_sku_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with the product name and list price as of its arrival."""
    tables = ["order_detail", "sku_info"]
    return enrich_order_lines_as_of(
        read_changes(spark, DB_CHANGES.path(data_dir), tables)
    )
