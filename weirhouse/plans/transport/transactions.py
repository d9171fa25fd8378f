"""Compute a consumer group's backlog from the archived log of a transactional topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.joins import lookup_join
from weirhouse.operators.totals import latest_per_key
from weirhouse.sources.feeds import TOPIC_LOG, TOPIC_POSITIONS
from weirhouse.storage import materialize


def filter_committed_records(log_df: DataFrame) -> DataFrame:
    """Apply read-committed isolation to a log of records and transaction markers.

    Records from aborted transactions are skipped. To preserve ordering, each shard is
    cut off before the first record of its earliest open transaction (the last stable offset).
    """
    is_record = F.col("kind") == "record"
    offset = F.col("shard_offset")
    transaction_groups = log_df.filter("txn_id IS NOT NULL").groupBy("shard", "txn_id")
    outcomes_df = transaction_groups.agg(
        F.min(F.when(is_record, offset)).alias("begins"),
        F.min_by("kind", F.when(F.col("kind").isin("commit", "abort"), offset)).alias(
            "outcome"
        ),
    )
    # Most transactions commit, so join the records against only the few uncommitted ones.
    uncommitted_df = materialize(
        outcomes_df.filter("outcome IS DISTINCT FROM 'commit'")
    )
    stable_offsets_df = (
        uncommitted_df.filter("outcome IS NULL")
        .groupBy("shard")
        .agg(F.min("begins").alias("end"))
    )
    stable_df = lookup_join(
        log_df.filter(is_record), stable_offsets_df, ["shard"], "left"
    )
    stable_df = stable_df.filter("end IS NULL OR shard_offset < end")
    with_outcome_df = lookup_join(
        stable_df, uncommitted_df, ["shard", "txn_id"], "left"
    )
    return with_outcome_df.filter("outcome IS NULL").select(*log_df.columns)


def report_group_backlog(
    spark: SparkSession,
    log_path: str,
    offsets_path: str,
    group: str,
    committed_only: bool = True,
) -> DataFrame:
    """Return the records at or after the offset that ``group`` last committed in each shard.

    A shard with no committed offset is read from the beginning. Entries with a null
    offset cannot be ordered in the log and are ignored.
    """
    log_df = TOPIC_LOG.read(spark, log_path).filter("shard_offset IS NOT NULL")
    records_df = (
        filter_committed_records(log_df)
        if committed_only
        else log_df.filter("kind = 'record'")
    )
    group_offsets_df = TOPIC_POSITIONS.read(spark, offsets_path).filter(
        F.col("group_id") == group
    )
    latest_offsets_df = latest_per_key(
        group_offsets_df.filter("next_offset IS NOT NULL"), ["shard"], "seq"
    )
    start_offsets_df = materialize(latest_offsets_df.select("shard", "next_offset"))
    joined_df = lookup_join(records_df, start_offsets_df, ["shard"], "left")
    backlog_df = joined_df.filter("next_offset IS NULL OR shard_offset >= next_offset")
    return backlog_df.select("shard", "shard_offset", "seq", "msg_key", "body")


def consume_topic_log(
    spark: SparkSession,
    log_path: str,
    offsets_path: str,
    group: str,
    start: str = "committed",
    committed_only: bool = True,
    joined_after_seq: int | None = None,
) -> DataFrame:
    """Return the records a consumer reads from the ``earliest``, ``latest`` or ``committed`` offset.

    ``committed`` resumes from the offsets committed by ``group``. ``latest`` starts at each
    shard's end offset when the consumer joined: after the entry whose ``seq`` is
    ``joined_after_seq``, or after all entries by default. With ``committed_only``, that
    end offset is capped at the start of any transaction open at the time.
    """
    if start not in ("earliest", "latest", "committed"):
        raise ValueError(
            f"start must be 'earliest', 'latest' or 'committed', not {start!r}"
        )
    if start == "committed":
        return report_group_backlog(
            spark, log_path, offsets_path, group, committed_only
        )

    def filter_visible_records(df: DataFrame) -> DataFrame:
        return (
            filter_committed_records(df)
            if committed_only
            else df.filter("kind = 'record'")
        )

    log_df = TOPIC_LOG.read(spark, log_path).filter("shard_offset IS NOT NULL")
    records_df = filter_visible_records(log_df)
    if start == "latest":
        prior_log_df = (
            log_df
            if joined_after_seq is None
            else log_df.filter(F.col("seq") <= joined_after_seq)
        )
        max_offsets_df = (
            filter_visible_records(prior_log_df)
            .groupBy("shard")
            .agg(F.max("shard_offset").alias("missed"))
        )
        joined_df = lookup_join(
            records_df, materialize(max_offsets_df), ["shard"], "left"
        )
        records_df = joined_df.filter("missed IS NULL OR shard_offset > missed")
    return records_df.select("shard", "shard_offset", "seq", "msg_key", "body")


def committed_group_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committed records that the warehouse consumer group has not yet consumed."""
    input_paths = TOPIC_LOG.path(data_dir), TOPIC_POSITIONS.path(data_dir)
    return report_group_backlog(spark, *input_paths, group="warehouse")
