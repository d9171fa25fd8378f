"""Ingest change data capture (CDC) feeds and maintain a mirror of a source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import folder_name
from weirhouse.plans.trade.model import extract_fields, stream_changes
from weirhouse.sources.changes import (
    DELETE,
    decode_changes,
    decode_row_images,
    get_latest_changes,
    old,
)
from weirhouse.sources.feeds import DB_CHANGES, ROW_CHANGES
from weirhouse.storage import create_scratch_dir
from weirhouse.streaming.runner import (
    CATCH_UP,
    MicroBatch,
    Pace,
    run_batches,
    run_to_files,
)
from weirhouse.streaming.tables import MergeTable

_ENVELOPE_COLUMNS = (
    "seq",
    "database AS database_name",
    "table AS table_name",
    "type AS change_type",
)


def run_change_landing(
    spark: SparkSession, changes_path: str, output: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Write the decoded changes, partitioned by source table, and return them."""
    decoded = decode_changes(stream_changes(spark, changes_path, pace))
    with_source = decoded.withColumn("source", folder_name(F.col("table")))
    return run_to_files(with_source, output, pace, partition_by=["source"])


def db_change_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every business table change with its row id and changed columns."""
    changed_columns = F.sort_array(F.array_distinct(F.map_keys("old")))
    return run_change_landing(
        spark, DB_CHANGES.path(data_dir), create_scratch_dir(spark)
    ).select(
        *map(F.expr, _ENVELOPE_COLUMNS),
        "ts",
        *extract_fields(row_id="id"),
        F.size(F.array_distinct(F.map_keys("data"))).alias("field_count"),
        F.coalesce(changed_columns, F.array()).alias("changed_columns"),
    )


def run_image_decoding(
    spark: SparkSession,
    images_path: str,
    output: str,
    key: str = "id",
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Decode before/after row images into change rows, then write and return them."""
    changes = decode_row_images(ROW_CHANGES.stream(spark, images_path, pace), key)
    return run_to_files(changes, output, pace)


def change_feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table's snapshot rows and subsequent changes, flagging changes to ``name``."""
    name_changed = F.coalesce(F.map_contains_key("old", "name"), F.lit(False))
    return run_image_decoding(
        spark, ROW_CHANGES.path(data_dir), create_scratch_dir(spark)
    ).select(
        *map(F.expr, _ENVELOPE_COLUMNS),
        *extract_fields("id", "name"),
        name_changed.alias("name_changed"),
        old("name").alias("old_name"),
        "ts",
    )


def run_mirror(
    spark: SparkSession,
    images_path: str,
    output: str,
    key: str = "id",
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Merge one table's feed into its mirror and return each row's ``data`` and latest ``seq``.

    Deletes are stored as tombstones, so an out-of-order change cannot restore a deleted row.
    """

    def deduplicate(changes: DataFrame) -> DataFrame:
        return get_latest_changes(changes, key)

    mirror = MergeTable(spark, f"{output}/rows", deduplicate)

    def process_batch(batch: MicroBatch) -> None:
        changes = decode_row_images(batch.rows, key).select("seq", "type", "data")
        mirror.write(deduplicate(changes), batch.id)

    run_batches(
        ROW_CHANGES.stream(spark, images_path, pace), output, process_batch, pace
    )
    return mirror.read().filter(F.col("type") != DELETE).drop("type")


def change_feed_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows of the captured table."""
    mirror_df = run_mirror(spark, ROW_CHANGES.path(data_dir), create_scratch_dir(spark))
    return mirror_df.select(
        *extract_fields("id", "name"), F.col("seq").alias("last_seq")
    )
