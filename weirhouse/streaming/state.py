"""Per-key state maintained across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.running import running_sum
from weirhouse.operators.totals import latest_per_key, row_count
from weirhouse.storage import run_in_parallel, materialize
from weirhouse.streaming.arrival import run_in_arrival_order
from weirhouse.streaming.runner import MicroBatch, Pace, run_batches
from weirhouse.streaming.tables import (
    AppendTable,
    KeyedTable,
    TotalsTable,
    Transform,
    matching,
)


def run_keyed_scan(
    stream: DataFrame,
    output: str,
    pace: Pace,
    keys: Sequence[str],
    scan: Transform,
    resume: Transform,
    keep: Column | None = None,
) -> DataFrame:
    """Apply the batch operator ``scan`` to a stream and return all results.

    ``scan`` produces one result per row in ``seq`` order. Each key's state is its
    latest result, which ``resume`` converts into seed rows, such as one row holding
    the running sum. Seed rows have a null ``seq``, so they sort before the new rows
    and are dropped after the scan. This lets a hot key be split within each
    micro-batch as in a batch job, which a per-key state store cannot do.

    ``keep`` filters the results to store. Open the stream with ``pace.whole_backlog``.
    """
    spark = stream.sparkSession
    results_table = AppendTable(spark, f"{output}/results")
    state_table = KeyedTable(spark, f"{output}/last_result", keys)

    def process_batch(batch: MicroBatch) -> None:
        input_df = batch.rows
        state_df = state_table.before(batch.id, matching(input_df, keys))
        if state_df is not None:
            input_df = input_df.unionByName(
                materialize(resume(state_df)), allowMissingColumns=True
            )
        scanned_df = batch.share(scan(input_df).filter("seq IS NOT NULL"))
        run_in_parallel(
            spark,
            lambda: results_table.write(
                scanned_df if keep is None else scanned_df.filter(keep), batch.id
            ),
            lambda: state_table.upsert(
                latest_per_key(scanned_df, keys, "seq"), batch.id
            ),
        )

    run_in_arrival_order(stream, output, process_batch, pace)
    return results_table.read()


def run_aggregation(
    aggregated_df: DataFrame, output: str, pace: Pace, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows after each batch and return the full table.

    The aggregates are held in Spark's state store, which suits a key space that does
    not grow over time. For time windows without a watermark, use a ``TotalsTable``.
    """
    table = KeyedTable(aggregated_df.sparkSession, f"{output}/totals", keys)
    run_batches(
        aggregated_df,
        output,
        lambda batch: table.upsert(batch.rows, batch.id),
        pace,
        mode="update",
    )
    return table.read()


class RowNumberAssigner:
    """Assigns 1-based row numbers per key in ``seq`` order, across batches and restarts."""

    def __init__(
        self, spark: SparkSession, output: str, keys: Sequence[str], name: str
    ) -> None:
        self.keys = keys
        self.name = name
        self._counts = TotalsTable(
            spark, f"{output}/row_counts", keys, {"_rows": row_count()}
        )

    def advance(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Update the per-key row counts and return the batch with row numbers added."""
        self._counts.add(rows, batch_id)
        weighted_df = rows.withColumn("_rows", F.lit(1))
        previous_counts_df = self._counts.before(batch_id, matching(rows, self.keys))
        if previous_counts_df is not None:
            weighted_df = weighted_df.unionByName(
                materialize(previous_counts_df), allowMissingColumns=True
            )
        numbered_df = running_sum(weighted_df, self.keys, ["seq"], "_rows", self.name)
        return numbered_df.filter("seq IS NOT NULL").drop("_rows")
