"""Jobs that copy, number, archive, replay and rebalance raw records without parsing them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import date_id
from weirhouse.operators.routing import uniform_bucket
from weirhouse.operators.running import running_count
from weirhouse.sources.feeds import APP_LOG, SENSOR_LINES
from weirhouse.sources.lines import ROLL_BYTES, archive_lines, read_archive
from weirhouse.sources.topics import build_offset_filter
from weirhouse.storage import SnapshotTable, create_scratch_dir
from weirhouse.streaming.arrival import run_in_arrival_order
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace, run_to_files
from weirhouse.streaming.state import RowNumberAssigner
from weirhouse.streaming.tables import AppendTable

SPREAD_BUCKETS = 16


def run_relay(
    spark: SparkSession, input_path: str, output_dir: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Copy records with a non-null body exactly once across restarts, and return the copy."""
    stream_df = APP_LOG.stream(spark, input_path, pace).filter("body IS NOT NULL")
    return run_to_files(
        stream_df.select("seq", "shard", "msg_key", "body"), output_dir, pace
    )


def run_shard_counts(
    spark: SparkSession, input_path: str, output_dir: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Assign and return 1-based row numbers per shard. Counters persist across restarts."""
    assigner = RowNumberAssigner(spark, output_dir, ["shard"], "record_count")
    numbered_table = AppendTable(spark, f"{output_dir}/numbered")

    def process_batch(batch: MicroBatch) -> None:
        numbered_table.write(assigner.advance(batch.rows, batch.id), batch.id)

    stream_df = APP_LOG.stream(spark, input_path, pace.whole_backlog).select(
        "seq", "shard"
    )
    run_in_arrival_order(stream_df, output_dir, process_batch, pace)
    return numbered_table.read()


def replay_shards(
    spark: SparkSession, input_path: str, start_offsets: Mapping[int, int]
) -> DataFrame:
    """Replay each shard in ``start_offsets`` from the given offset to its end.

    A record's ``shard_offset`` is its 0-based position among all records in its shard.
    """
    selected_df = (
        APP_LOG.read(spark, input_path)
        .filter(F.col("shard").isin(*start_offsets))
        .drop("arrived_at")
    )
    return (
        running_count(selected_df, ["shard"], ["seq"], "position")
        .selectExpr("shard", "position - 1 AS shard_offset", "seq", "msg_key", "body")
        .filter(build_offset_filter(start_offsets, "shard", "shard_offset"))
    )


def run_shard_replay(
    spark: SparkSession,
    input_path: str,
    start_offsets: Mapping[int, int],
    output_dir: str,
) -> DataFrame:
    """Write the result of :func:`replay_shards` to a table for backfills, and return it."""
    return SnapshotTable(spark, output_dir).replace(
        replay_shards(spark, input_path, start_offsets)
    )


def shard_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay shard 0 of the archived log, starting at offset 2."""
    return replay_shards(spark, APP_LOG.path(data_dir), {0: 2})


def run_even_spread(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    num_buckets: int = SPREAD_BUCKETS,
) -> DataFrame:
    """Write full records to evenly sized partitions, regardless of key, and return the table."""
    bucketed_df = APP_LOG.read(spark, input_path).withColumn(
        "bucket_id", uniform_bucket("seq", num_buckets)
    )
    return SnapshotTable(spark, output_dir, ["bucket_id"]).replace(bucketed_df)


def even_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the skewed log and return the bucket assigned to each record."""
    bucketed_df = run_even_spread(
        spark, APP_LOG.path(data_dir), create_scratch_dir(spark)
    )
    return bucketed_df.select("seq", "msg_key", "bucket_id")


def run_line_archive(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    roll_bytes: int = ROLL_BYTES,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Archive lines as rolling text files partitioned by UTC arrival date, and return them."""
    arrival_date = date_id(F.unix_seconds("arrived_at")).alias("dt")
    lines_df = SENSOR_LINES.stream(spark, lines_path, pace).select(arrival_date, "line")
    archive_lines(lines_df, output_dir, pace, roll_bytes)
    return read_archive(spark, output_dir)


def dated_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw sensor lines by date and read them back."""
    return run_line_archive(
        spark, SENSOR_LINES.path(data_dir), create_scratch_dir(spark)
    )
