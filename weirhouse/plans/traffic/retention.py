"""Compute daily cohort retention from registrations and logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.times import floor_div
from weirhouse.plans.trade.engagement import registrations
from weirhouse.plans.traffic.summaries import login_views
from weirhouse.sources.changes import decode_changes
from weirhouse.sources.click_logs import decode_page_views
from weirhouse.sources.feeds import APP_LOG, DB_CHANGES
from weirhouse.storage import materialize

_DAY_MS = 86_400_000


def compute_retention(user_registrations: DataFrame, logins: DataFrame) -> DataFrame:
    """Return the share of each cohort's users who logged in ``day_no`` days after ``cohort_date``.

    A user's cohort is the date of their earliest registration. Every cohort has a
    row for day 0. Logins by unknown users or before the cohort date are ignored.
    """
    registrations_by_user = user_registrations.dropna(
        subset=["user_id", "date_id"]
    ).groupBy("user_id")
    cohorts = materialize(
        registrations_by_user.agg(F.min("date_id").alias("cohort_date"))
    )
    # Deduplicate by user and day before the join so highly active users do not cause skew.
    login_days = logins.select(
        F.col("uid").alias("user_id"), floor_div("ts", _DAY_MS).alias("day")
    )
    cohort_activity = (
        login_days.distinct()
        .join(cohorts, "user_id")
        .selectExpr(
            "cohort_date",
            "day - unix_date(date(cohort_date)) AS day_no",
            "true AS active",
        )
        .filter("day_no >= 0")
    )
    counts = (
        cohort_activity.union(cohorts.selectExpr("cohort_date", "0L", "false"))
        .groupBy("cohort_date", "day_no")
        .agg(
            F.count_if("active").alias("active"),
            F.count_if(~F.col("active")).alias("members"),
        )
    )
    cohort_size = F.sum("members").over(Window.partitionBy("cohort_date"))
    return counts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_date",
        "day_no",
        "cohort_size",
        "active AS active_users",
        "active / cohort_size AS retention_rate",
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily login retention for each registration cohort, starting at day 0."""
    user_registrations = registrations(
        decode_changes(DB_CHANGES.load(spark, data_dir), ["user_info"])
    )
    views = decode_page_views(APP_LOG.load(spark, data_dir), ["uid"])
    return compute_retention(user_registrations, login_views(views))
