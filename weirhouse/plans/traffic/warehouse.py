"""End-to-end traffic warehouse job that parses each log only once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.plans.summary import WINDOW_SECONDS, SummaryTable, narrow_to_bigint
from weirhouse.plans.traffic.logs import VisitorRegistry, follow_logs
from weirhouse.plans.traffic.summaries import (
    KEYWORDS,
    LOGINS,
    PAGE_VISITORS,
    TRAFFIC,
    KeywordSummary,
    LoginSummary,
    PageVisitorSummary,
    TrafficSummary,
)
from weirhouse.sources.click_logs import (
    COMMON_FIELDS,
    PAGE_FIELDS,
    decode_logs,
    filter_invalid_logs,
    filter_page_views,
    filter_valid_logs,
)
from weirhouse.sources.feeds import APP_LOG, KEYWORD_DICT
from weirhouse.storage import run_in_parallel, create_scratch_dir
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace
from weirhouse.streaming.tables import AppendTable

_DAILY_METRICS = (
    "pv_ct",
    "sv_ct",
    "uv_ct",
    "new_uv_ct",
    "uj_ct",
    "dur_sum",
    "home_uv_ct",
    "good_detail_uv_ct",
    "uu_ct",
    "back_ct",
    "keyword_count",
)


def run_traffic_warehouse(
    spark: SparkSession,
    logs_path: str,
    dictionary: str,
    output_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Build the quarantine, fact and summary tables from raw logs and return daily metrics.

    All layers are updated in the same micro-batch under one checkpoint, and each is
    built from the persisted output of its upstream layer.
    """
    quarantine_table = AppendTable(spark, f"{output_dir}/dirty")
    registry = VisitorRegistry(spark, output_dir)
    traffic = TrafficSummary(spark, output_dir, window_seconds)
    keywords = KeywordSummary(spark, output_dir, dictionary, window_seconds)
    page_visitors = PageVisitorSummary(spark, output_dir, window_seconds)
    logins = LoginSummary(spark, output_dir, window_seconds)

    def process_batch(batch: MicroBatch) -> None:
        decoded_df = batch.cache(
            decode_logs(batch.rows, [*COMMON_FIELDS, *PAGE_FIELDS])
        )
        repaired_df = registry.repair(filter_valid_logs(decoded_df), batch)
        page_views_df = traffic.pages.add(filter_page_views(repaired_df), batch.id)
        run_in_parallel(
            spark,
            lambda: quarantine_table.write(filter_invalid_logs(decoded_df), batch.id),
            lambda: traffic.advance(page_views_df, batch.id),
            lambda: keywords.advance(page_views_df, batch),
            lambda: page_visitors.advance(page_views_df, batch),
            lambda: logins.advance(page_views_df, batch),
        )

    follow_logs(spark, logs_path, output_dir, process_batch, pace)
    return report_traffic_days(spark, output_dir)


def report_traffic_days(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Aggregate the four summary tables into daily totals."""
    traffic_df, *other_dfs = (
        SummaryTable(spark, warehouse_dir, summary).read()
        for summary in (TRAFFIC, PAGE_VISITORS, LOGINS, KEYWORDS)
    )
    traffic_df = traffic_df.withColumn(
        "new_uv_ct", F.when(F.col("is_new") == "1", F.col("uv_ct"))
    )
    windows_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        other_dfs,
        traffic_df,
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in _DAILY_METRICS
    ]
    return narrow_to_bigint(windows_df.groupBy("date_id").agg(*sum_exprs))


def traffic_warehouse_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full traffic warehouse job and return the daily dashboard metrics."""
    input_paths = APP_LOG.path(data_dir), KEYWORD_DICT.path(data_dir)
    return run_traffic_warehouse(spark, *input_paths, create_scratch_dir(spark))
