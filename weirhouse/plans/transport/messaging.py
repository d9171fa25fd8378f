"""Topic producer and consumer jobs. A topic is a ``kafka://`` URI or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.plans.trade.model import SHOP_DATABASE, extract_fields, stream_changes
from weirhouse.sources.changes import (
    DELETE,
    UPSERT_TYPES,
    decode_changes,
    select_changes,
)
from weirhouse.sources.feeds import DB_CHANGES, SENSOR_LINES
from weirhouse.sources.topics import (
    Subscription,
    to_records,
    to_upsert_records,
    get_latest_records,
    open_topic,
    with_arrival_seq,
)
from weirhouse.storage import create_scratch_dir
from weirhouse.streaming.runner import (
    CATCH_UP,
    MicroBatch,
    Pace,
    run_batches,
    run_to_files,
)
from weirhouse.streaming.tables import AppendTable

CART_PARTITIONS = 4

_CART_COLUMNS = {
    "id": "string",
    "user_id": "string",
    "sku_id": "string",
    "sku_num": "bigint",
}


def run_line_publishing(
    spark: SparkSession,
    lines_path: str,
    topic: str,
    checkpoint_dir: str,
    suffix: str = "2",
    partition_marker: str = "s1",
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Publish each line with ``suffix`` appended and return the topic's records.

    Records are keyed by the line's first field. Values that contain
    ``partition_marker`` go to partition 0, and all others to partition 1.
    """
    value = F.concat("line", F.lit(suffix))
    records_df = to_records(
        SENSOR_LINES.stream(spark, lines_path, pace).filter("line IS NOT NULL"),
        key=F.substring_index("line", ",", 1),
        value=value,
        partition=F.when(value.contains(partition_marker), 0).otherwise(1),
    )
    open_topic(topic).publish(records_df, checkpoint_dir, pace)
    return open_topic(topic).read(spark)


def keyed_record_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw sensor lines as keyed records and read them back."""
    scratch_dir = create_scratch_dir(spark)
    records_df = run_line_publishing(
        spark, SENSOR_LINES.path(data_dir), f"{scratch_dir}/topic", scratch_dir
    )
    return records_df.selectExpr(
        "offset AS seq",
        "string(key) AS record_key",
        "string(value) AS record_value",
        "partition AS shard",
    )


def run_cart_publishing(
    spark: SparkSession,
    changes_path: str,
    topic: str,
    checkpoint_dir: str,
    num_partitions: int = CART_PARTITIONS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Publish the shop's cart changes as JSON upserts keyed by id and return the topic's records."""
    decoded_df = decode_changes(
        stream_changes(spark, changes_path, pace.whole_backlog), ["cart_info"]
    )
    cart_changes_df = select_changes(
        decoded_df, "cart_info", *UPSERT_TYPES, DELETE, database=SHOP_DATABASE
    )
    carts_df = cart_changes_df.select(
        "seq", "type", *extract_fields(*_CART_COLUMNS)
    ).filter("id IS NOT NULL")
    records_df = to_upsert_records(
        carts_df, ["id"], list(_CART_COLUMNS), F.col("type") == DELETE, num_partitions
    )
    open_topic(topic).publish(records_df, checkpoint_dir, pace, in_order=True)
    return open_topic(topic).read(spark)


def upsert_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cart changes to a topic and read back the latest record for each cart row."""
    scratch_dir = create_scratch_dir(spark)
    records_df = run_cart_publishing(
        spark, DB_CHANGES.path(data_dir), f"{scratch_dir}/topic", scratch_dir
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CART_COLUMNS.items()
    )
    decoded_df = get_latest_records(records_df).withColumns(
        {
            column: F.from_json(F.col(column).cast("string"), schema)
            for column in ("key", "value")
        }
    )
    return decoded_df.selectExpr(
        "key.id",
        "record_count",
        "offset AS last_seq",
        "value IS NULL AS deleted",
        "value.user_id",
        "value.sku_id",
        "value.sku_num",
    )


def run_topic_consumer(
    spark: SparkSession,
    topic: str,
    output_dir: str,
    start: str = "earliest",
    committed_only: bool = True,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest a topic into an input feed for the log and CDC jobs, and return the feed.

    Records with a null value are skipped. See :class:`Subscription` for ``start``
    and ``committed_only``.
    """
    records_df = open_topic(topic).stream(
        spark, Subscription(output_dir, start, committed_only), pace
    )
    records_df = records_df.filter("value IS NOT NULL")
    if "seq" in records_df.columns:
        return run_to_files(_to_feed(records_df), output_dir, pace)
    feed_table = AppendTable(spark, output_dir)

    def process_batch(batch: MicroBatch) -> None:
        feed_table.write(
            _to_feed(with_arrival_seq(batch.cache(batch.rows), batch.id)), batch.id
        )

    run_batches(records_df, output_dir, process_batch, pace)
    return feed_table.read()


def _to_feed(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        "seq",
        "current_timestamp() AS arrived_at",
        "partition AS shard",
        "string(key) AS msg_key",
        "string(value) AS body",
    )
