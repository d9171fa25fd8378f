"""Estimate traffic metrics using sketches whose size is bounded regardless of traffic volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.sources.click_logs import decode_page_views
from weirhouse.sources.feeds import APP_LOG
from weirhouse.storage import SnapshotTable, create_scratch_dir

WEEK_DAYS = 7
# 2^14 HyperLogLog buckets: at most 16 KiB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_channel_sketches(views: DataFrame) -> DataFrame:
    """Return the page view count and an HLL sketch of device IDs per day and channel."""
    # HLL sketches ignore empty strings, which are valid device IDs, so hash the ID first.
    device_sketch = F.hll_sketch_agg(F.xxhash64("mid"), _HLL_LG_CONFIG_K)
    return views.groupBy("date_id", "ch").agg(
        F.count("*").alias("pv_ct"), device_sketch.alias("devices")
    )


def estimate_trailing_visitors(
    sketches: DataFrame, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Estimate distinct devices for each day and for the ``window_days`` ending on that day."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy(F.date_add("date_id", "age").cast("string").alias("date_id"), "ch")
        .agg(
            F.max(F.when(is_current_day, F.col("pv_ct"))).alias("pv_ct"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("devices"))).alias(
                "day_visitors"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("week_visitors"),
        )
        .filter("pv_ct IS NOT NULL")
    )


def run_channel_visitors(spark: SparkSession, logs_path: str, output: str) -> DataFrame:
    """Store the daily sketches, and estimate daily and weekly visitors from them."""
    sketches = build_daily_channel_sketches(
        decode_page_views(APP_LOG.read(spark, logs_path), ["ch"])
    )
    return estimate_trailing_visitors(SnapshotTable(spark, output).replace(sketches))


def approx_channel_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per channel for each day and its trailing week."""
    return run_channel_visitors(
        spark, APP_LOG.path(data_dir), create_scratch_dir(spark)
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per day and page."""
    views = decode_page_views(APP_LOG.load(spark, data_dir), ["page_id", "during_time"])
    views_with_duration = views.filter("during_time IS NOT NULL")
    quantiles = F.percentile_approx(
        "during_time", list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    page_stats = views_with_duration.groupBy("date_id", "page_id").agg(
        F.count("*").alias("view_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
    return page_stats.withColumn("date_id", F.col("date_id").cast("string"))
