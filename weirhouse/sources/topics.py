"""Message topics backed by a Kafka cluster or by a directory of files.

A *record* has a binary ``key`` and ``value``, a ``partition``, and an
``offset`` that increases within its partition and may have gaps.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.ordered import OrderedRows
from weirhouse.operators.routing import uniform_bucket
from weirhouse.operators.running import running_count
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.operators.totals import max_of, row_count, aggregate_by_key
from weirhouse.storage import SharedPath
from weirhouse.streaming.arrival import run_in_arrival_order
from weirhouse.streaming.runner import (
    CATCH_UP,
    MicroBatch,
    Pace,
    run_batches,
    run_stream,
)

RECORD_COLUMNS = ("key", "value", "partition", "offset")
START_POSITIONS = ("earliest", "latest", "committed")

_RECORD_SCHEMA = "key binary, value binary, partition int, offset bigint"
_RECORDS_PER_BATCH = 1 << 38


@dataclass(frozen=True)
class Subscription:
    """A consumer's starting position and isolation level.

    Offsets are committed to the checkpoint in ``folder``, and the consumer
    always resumes from them if they exist. Otherwise ``start`` applies;
    ``committed`` requires existing offsets. With ``committed_only``, records
    that the producer has not committed are not read.
    """

    folder: str
    start: str = "earliest"
    committed_only: bool = True

    def check(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` if the starting position is invalid or unavailable."""
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {START_POSITIONS}, not {self.start!r}"
            )
        has_offsets = SharedPath(spark, f"{self.folder}/_checkpoint/offsets").exists()
        if self.start == "committed" and not has_offsets:
            raise ValueError(f"{self.folder} holds no committed position")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str

    def consumer_options(self, subscription: Subscription) -> dict[str, str]:
        """Return the Kafka connector options for :meth:`stream`."""
        isolation_level = (
            "read_committed" if subscription.committed_only else "read_uncommitted"
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": isolation_level,
            "subscribe": self.name,
            "startingOffsets": (
                "latest" if subscription.start == "latest" else "earliest"
            ),
        }

    def replay_options(
        self, starting_offsets: Mapping[int, int] | None
    ) -> dict[str, str]:
        """Return the Kafka connector options for :meth:`read`."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
        }
        if starting_offsets is None:
            return {**options, "subscribe": self.name}
        return {
            **options,
            "assign": json.dumps({self.name: list(starting_offsets)}),
            "startingOffsets": json.dumps({self.name: dict(starting_offsets)}),
        }

    def stream(
        self, spark: SparkSession, subscription: Subscription, pace: Pace = CATCH_UP
    ) -> DataFrame:
        """Stream the topic's records, each with its ``timestamp``."""
        subscription.check(spark)
        reader = spark.readStream.format("kafka").options(
            **self.consumer_options(subscription)
        )
        return pace.limit(reader).load().select(*RECORD_COLUMNS, "timestamp")

    def read(
        self, spark: SparkSession, starting_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Read all records, or only the given partitions from their starting offsets."""
        reader = spark.read.format("kafka").options(
            **self.replay_options(starting_offsets)
        )
        return reader.load().select(*RECORD_COLUMNS)

    def publish(
        self,
        records: DataFrame,
        checkpoint: str,
        pace: Pace = CATCH_UP,
        in_order: bool = False,
    ) -> None:
        """Publish records at least once. With ``in_order``, preserve offset order per key."""

        def send_batch(batch: MicroBatch) -> None:
            writer = self.outgoing(batch.rows.drop("seq"), in_order).write.format(
                "kafka"
            )
            writer.option("kafka.bootstrap.servers", self.servers).save()

        runner = run_in_arrival_order if in_order else run_batches
        runner(records.withColumn("seq", F.col("offset")), checkpoint, send_batch, pace)

    def outgoing(self, records: DataFrame, in_order: bool = True) -> DataFrame:
        """Format records for the Kafka sink. Only ``in_order`` sends each key from a single task.

        The broker assigns new offsets. The original offset is sent in the
        ``source_offset`` header so that consumers can detect duplicates.
        """
        header_sql = (
            "named_struct('key', 'source_offset', 'value', binary(string(offset)))"
        )
        sink_cols = {"topic": F.lit(self.name), "headers": F.array(F.expr(header_sql))}
        if in_order:
            records = records.repartition("key").sortWithinPartitions("offset")
        return records.withColumns(sink_cols).drop("offset")


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet, one directory per partition. Offsets are the source's ``seq``."""

    path: str

    def stream(
        self, spark: SparkSession, subscription: Subscription, pace: Pace = CATCH_UP
    ) -> DataFrame:
        """Stream the topic's records, each with its ``seq``."""
        subscription.check(spark)
        reader = pace.limit(spark.readStream.schema(_RECORD_SCHEMA)).option(
            "basePath", self.path
        )
        # Reading the directory itself uses the producer's commit log; a glob pattern bypasses it.
        records = reader.parquet(
            self.path if subscription.committed_only else f"{self.path}/*=*"
        )
        if subscription.start == "latest":
            for partition, last_offset in self._ends_when_subscribing(
                spark, subscription
            ):
                records = records.filter(
                    (F.col("partition") != partition) | (F.col("offset") > last_offset)
                )
        return records.select(*RECORD_COLUMNS, F.col("offset").alias("seq"))

    def read(
        self, spark: SparkSession, starting_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Read all records, or only the given partitions from their starting offsets."""
        records = (
            spark.read.schema(_RECORD_SCHEMA).parquet(self.path).select(*RECORD_COLUMNS)
        )
        return (
            records
            if starting_offsets is None
            else records.filter(build_offset_filter(starting_offsets))
        )

    def publish(
        self,
        records: DataFrame,
        checkpoint: str,
        pace: Pace = CATCH_UP,
        in_order: bool = False,
    ) -> None:
        """Append records exactly once. Offsets are preserved, so ``in_order`` always holds."""
        writer = records.select(*RECORD_COLUMNS).writeStream.format("parquet")
        run_stream(
            writer.option("path", self.path).partitionBy("partition"), checkpoint, pace
        )

    def _ends_when_subscribing(
        self, spark: SparkSession, subscription: Subscription
    ) -> list:
        """Return each partition's last offset, saved once so a restart skips no newer records."""
        offsets_path = SharedPath(spark, f"{subscription.folder}/_subscribed_at.json")
        if not offsets_path.exists():
            last_offsets_df = self.read(spark).groupBy("partition").agg(F.max("offset"))
            offsets_path.write_text(json.dumps(last_offsets_df.collect()))
        return json.loads(offsets_path.read_text())


def open_topic(address: str) -> KafkaTopic | FileTopic:
    """Open ``kafka://host:port,host:port/name`` as a Kafka topic, anything else as a file topic."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(parts.netloc, parts.path.strip("/"))
    return FileTopic(address)


def build_offset_filter(
    starting_offsets: Mapping[int, int],
    partition: str = "partition",
    offset: str = "offset",
) -> Column:
    """Build a predicate matching the given partitions at or after their starting offsets."""
    predicate = F.lit(False)
    for partition_id, start_offset in starting_offsets.items():
        predicate |= (F.col(partition) == partition_id) & (
            F.col(offset) >= start_offset
        )
    return predicate


def with_arrival_seq(records: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``seq`` column that orders a batch of timestamped records across partitions.

    Records are ordered by publish time, except that offset order within a
    partition and the order of batches always take precedence.
    """
    monotonic_df = (
        OrderedRows.of(records, ["partition"], ["offset"])
        .running(_time=max_of("timestamp"))
        .rows
    )
    numbered_df = running_count(
        materialize_if_large(monotonic_df), [], ["_time", "partition", "offset"], "seq"
    )
    return numbered_df.withColumn(
        "seq", F.col("seq") + batch_id * _RECORDS_PER_BATCH
    ).drop("_time")


def to_records(
    df: DataFrame, key: Column, value: Column, partition: Column
) -> DataFrame:
    """Convert rows to records with UTF-8 keys and values, using ``seq`` as the offset."""
    return df.select(
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        partition.alias("partition"),
        F.col("seq").alias("offset"),
    )


def to_upsert_records(
    df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    is_delete: Column,
    partitions: int,
) -> DataFrame:
    """Convert rows to JSON records partitioned by key. Deletes become tombstones (null values)."""
    key_json = F.to_json(F.struct(*key))
    value_json = F.when(
        ~is_delete, F.to_json(F.struct(*value_cols), {"ignoreNullFields": "false"})
    )
    return to_records(df, key_json, value_json, uniform_bucket(key_json, partitions))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each key's ``record_count`` and the ``offset`` and ``value`` of its latest record."""
    latest_record = max_of(F.struct("offset", "value"))
    per_key_df = aggregate_by_key(
        records, ["key"], record_count=row_count(), last=latest_record
    )
    return per_key_df.select("key", "record_count", "last.*")
