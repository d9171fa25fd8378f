"""Identity resolution: group devices into people or households by shared user logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.graphs import connected_components
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.sources.click_logs import decode_logs, filter_valid_logs
from weirhouse.sources.feeds import APP_LOG
from weirhouse.storage import materialize


def build_identity_groups(logs: DataFrame) -> DataFrame:
    """Return each ``mid`` with its group's ID (the minimum ``mid``), device count and user count.

    Each of a user's devices is linked to their canonical device (their minimum ``mid``)
    rather than pairwise, so a shared account adds only one edge per device.
    """
    device_users = materialize(logs.select("mid", "uid").distinct())
    canonical_devices = (
        device_users.filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(F.min("mid").alias("home"))
    )
    edges = materialize_if_large(
        lookup_join(device_users, canonical_devices, ["uid"], "left").select(
            "mid", "home"
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "mid")

    # Count each user once, on their canonical device (the "home" column).
    devices = edges.groupBy("mid").agg(
        F.count_if(F.col("mid") == F.col("home")).alias("users")
    )
    members = materialize_if_large(
        devices.join(components, "mid", "left").select(
            "mid", F.coalesce("component", "mid").alias("group_id"), "users"
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("device_count"), F.sum("users").alias("user_count")
    )
    return lookup_join(members, group_sizes, ["group_id"]).select(
        "mid", "group_id", "device_count", "user_count"
    )


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices that are transitively connected through shared users."""
    return build_identity_groups(
        filter_valid_logs(decode_logs(APP_LOG.load(spark, data_dir), ["uid"]))
    )
