"""Run checkpointed streaming queries and pass their micro-batches to jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from weirhouse.operators.sizing import is_small
from weirhouse.storage import scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit options for a streaming job.

    Without an ``interval`` such as ``"30 seconds"`` the job processes all available
    data and stops. With one it keeps running. ``max_files`` or ``max_bytes``
    limits the size of each micro-batch and never changes a result.
    ``max_records`` does the same for Kafka.

    A job that depends on arrival order fails if a record arrives after later ones
    were processed. With ``accept_stragglers`` it treats the record as arriving now.

    With ``read_only`` the job ingests nothing and returns its stored result,
    which is safe while the same job is running elsewhere.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int | None = None
    max_records: int | None = None
    read_only: bool = False
    accept_stragglers: bool = False

    @property
    def whole_backlog(self) -> Pace:
        """These options without file and byte limits, for a job that splits its own input."""
        return replace(self, max_files=None, max_bytes=None)

    def limit(self, reader: DataStreamReader) -> DataStreamReader:
        """Apply the micro-batch size limits to a stream reader."""
        limits = {
            "maxFilesPerTrigger": self.max_files,
            "maxBytesPerTrigger": self.max_bytes,
            "maxOffsetsPerTrigger": self.max_records,
            # By default Spark silently skips new files dated over a week before the newest one.
            "maxFileAge": "36500d",
        }
        return reader.options(
            **{name: value for name, value in limits.items() if value is not None}
        )


CATCH_UP = Pace()
READ_ONLY = Pace(read_only=True)


@dataclass
class MicroBatch:
    """The rows of one micro-batch. A replayed batch has the same id and rows."""

    id: int
    rows: DataFrame
    _cached: list[DataFrame] = field(default_factory=list)

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame shared by several writes until this batch finishes."""
        self._cached.append(df.persist())
        if not is_small(df):
            # Populate the cache eagerly, or concurrent writes would each compute the rows.
            df.count()
        return df

    def share(self, df: DataFrame) -> DataFrame:
        """Call :meth:`cache`, unless the DataFrame is small enough that recomputing is cheaper."""
        return df if is_small(df) else self.cache(df)

    def run(self, process: Callable[[MicroBatch], object]) -> None:
        """Process this batch, then release its cached DataFrames and scratch space."""
        try:
            with scratch_scope():
                process(self)
        finally:
            while self._cached:
                self._cached.pop().unpersist()


def run_stream(writer: DataStreamWriter, output: str, pace: Pace) -> None:
    """Run a streaming query, resuming from the checkpoint in its ``output`` directory."""
    if pace.read_only:
        return
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    output: str,
    process: Callable[[MicroBatch], object],
    pace: Pace,
    mode: str = "append",
) -> None:
    """Call ``process`` for every micro-batch.

    After a failure the last batch is replayed, so ``process`` must write only to
    the tables in :mod:`weirhouse.streaming.tables`, whose writes are idempotent.
    """

    def read_and_process(batch: MicroBatch) -> None:
        if mode != "append":
            # Spark commits aggregation state only once every partition has been read,
            # which would not happen if the write is skipped on replay.
            batch.cache(batch.rows).count()
        process(batch)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        MicroBatch(batch_id, batch_df).run(read_and_process)

    run_stream(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch), output, pace
    )


def run_to_files(
    stream: DataFrame, output: str, pace: Pace, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to a Parquet directory exactly once and return the directory's contents.

    Spark's file sink records committed files in a metadata log, and readers see only those.
    """
    writer = stream.writeStream.format("parquet").option("path", output)
    run_stream(
        writer.partitionBy(*partition_by) if partition_by else writer, output, pace
    )
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(output)
        .select(*stream.columns)
    )
