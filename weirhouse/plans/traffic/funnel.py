"""Sessionize page views and compute the conversion funnel from product page to payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.joins import lookup_join
from weirhouse.operators.ordered import OrderedRows
from weirhouse.operators.routing import union_all
from weirhouse.operators.totals import sum_of
from weirhouse.sources.click_logs import decode_page_views
from weirhouse.sources.feeds import APP_LOG
from weirhouse.storage import (
    SnapshotTable,
    rebalance_for_write,
    materialize,
    create_scratch_dir,
)

# Funnel stages in order, mapping each page ID to its visit count column.
STAGES = {
    "good_detail": "detail_ct",
    "cart": "cart_ct",
    "trade": "trade_ct",
    "payment": "payment_ct",
}

_VISIT_KEYS = ["mid", "visit_no"]


def sessionize_visits(views: DataFrame) -> DataFrame:
    """Return each visit's date, channel, page view count and ``furthest_stage`` (0 for none).

    A visit starts at a device's first view and at each entry view. It reaches a stage
    when that stage's page is viewed after the previous stage was reached. ``views``
    is scanned more than once, so pass a materialized DataFrame.
    """
    ordered_views = OrderedRows.of(views, ["mid"], ["ts", "seq"])
    sessionized = ordered_views.running(
        visit_no=sum_of(F.col("is_entry").cast("int"))
    ).rows
    visit_views = materialize(sessionized.withColumn("moment", F.struct("ts", "seq")))

    # Greedily matching the earliest eligible view is optimal, so one min per stage is enough.
    stage_dfs, stage_reached = [], None
    for stage, page_id in enumerate(STAGES, 1):
        stage_views = visit_views.filter(F.col("page_id") == page_id).select(
            *_VISIT_KEYS, "seq", "moment"
        )
        if stage_reached is not None:
            stage_views = lookup_join(stage_views, stage_reached, _VISIT_KEYS).filter(
                "moment > reached_at"
            )
        stage_reached = materialize(
            stage_views.groupBy(*_VISIT_KEYS).agg(F.min("moment").alias("reached_at"))
        )
        stage_dfs.append(
            stage_reached.select(*_VISIT_KEYS, F.lit(stage).alias("stage"))
        )

    events = visit_views.unionByName(union_all(*stage_dfs), allowMissingColumns=True)
    visits = events.groupBy(*_VISIT_KEYS).agg(
        F.min_by(F.struct("date_id", "ch", "ts"), "moment").alias("first"),
        F.count("moment").alias("pv_ct"),
        F.coalesce(F.max("stage"), F.lit(0)).alias("furthest_stage"),
    )
    return visits.select("mid", "first.*", "pv_ct", "furthest_stage")


def run_visit_funnel(spark: SparkSession, logs_path: str, output: str) -> DataFrame:
    """Rebuild the visit table from the full click log and return the funnel report."""
    views = decode_page_views(APP_LOG.read(spark, logs_path), ["page_id", "ch"]).drop(
        "last_page_id"
    )
    table = SnapshotTable(spark, f"{output}/visit", ["date_id"])
    table.replace(
        rebalance_for_write(sessionize_visits(materialize(views)), table.partition_by)
    )
    return report_funnel(spark, output)


def report_funnel(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Count visits, page views and the visits reaching each stage, per day and channel."""
    stage_counts = [
        F.count_if(F.col("furthest_stage") >= stage).alias(name)
        for stage, name in enumerate(STAGES.values(), 1)
    ]
    return (
        SnapshotTable(spark, f"{warehouse_path}/visit")
        .read()
        .groupBy(F.col("date_id").cast("string"), "ch")
        .agg(
            F.count("*").alias("visit_ct"), F.sum("pv_ct").alias("pv_ct"), *stage_counts
        )
    )


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits that convert from a product page to cart, checkout and payment."""
    return run_visit_funnel(spark, APP_LOG.path(data_dir), create_scratch_dir(spark))
