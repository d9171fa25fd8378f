"""Parse user actions from headerless CSV, bucket them by user and join carts to purchases."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.joins import skew_join
from weirhouse.operators.routing import key_bucket
from weirhouse.sources.feeds import BEHAVIOR_LINES
from weirhouse.sources.lines import parse_valid_lines
from weirhouse.storage import SnapshotTable, create_scratch_dir
from weirhouse.streaming.joins import StreamJoin
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace, run_batches
from weirhouse.streaming.tables import matching

# The behavior is pv (page view), cart, fav or buy, and ts is in epoch seconds.
ACTION_FIELDS = {
    "user_id": "bigint",
    "item_id": "bigint",
    "category_id": "int",
    "behavior": "string",
    "ts": "bigint",
}
USER_BUCKETS = 16

_USER_ITEM_KEYS = ["user_id", "item_id"]


def load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed actions, including duplicates."""
    return parse_valid_lines(BEHAVIOR_LINES.load(spark, data_dir), ACTION_FIELDS)


def run_user_bucketing(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    num_buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Write the actions partitioned by user bucket and return the stored table.

    Every task writes to every partition, avoiding a shuffle that a very active user could skew.
    """
    actions = parse_valid_lines(BEHAVIOR_LINES.read(spark, input_path), ACTION_FIELDS)
    bucketed = actions.withColumn("bucket_id", key_bucket("user_id", num_buckets))
    return SnapshotTable(spark, output_path, ["bucket_id"]).replace(bucketed)


def key_bucket_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket actions by user and return each bucket's record count, user count and time range."""
    bucketed = run_user_bucketing(
        spark, BEHAVIOR_LINES.path(data_dir), create_scratch_dir(spark)
    )
    return bucketed.groupBy("bucket_id").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def _join_carts_to_purchases(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    pairs = skew_join(
        carts.selectExpr(*_USER_ITEM_KEYS, "ts AS cart_ts", "copy AS cart_copy"),
        purchases.selectExpr(*_USER_ITEM_KEYS, "ts AS buy_ts", "copy AS buy_copy"),
        _USER_ITEM_KEYS,
    )
    return pairs.select(*_USER_ITEM_KEYS, "cart_ts", "buy_ts")


def run_cart_purchase_join(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Join cart actions to purchases on user and item, append the matches and return them."""
    match_on_keys = partial(matching, on=_USER_ITEM_KEYS)
    stream_join = StreamJoin(
        spark, output_path, ("cart", "buy"), _join_carts_to_purchases, match_on_keys
    )

    def process_batch(batch: MicroBatch) -> None:
        actions = parse_valid_lines(batch.rows, ACTION_FIELDS).withColumnRenamed(
            "behavior", "feed"
        )
        # Lines have no ID. A surrogate ID, stable once stored, lets the join distribute duplicates.
        join_input = actions.filter(F.col("feed").isin(*stream_join.feeds)).select(
            "feed",
            *_USER_ITEM_KEYS,
            "ts",
            F.monotonically_increasing_id().alias("copy"),
        )
        stream_join.advance(join_input, batch.id)

    run_batches(
        BEHAVIOR_LINES.stream(spark, input_path, pace).select("line"),
        output_path,
        process_batch,
        pace,
    )
    return stream_join.pairs.read()


def cart_buy_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cart-purchase pairs for the same user and item, with no time bound."""
    return run_cart_purchase_join(
        spark, BEHAVIOR_LINES.path(data_dir), create_scratch_dir(spark)
    )
