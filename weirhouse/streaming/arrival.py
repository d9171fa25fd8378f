"""Micro-batch processing in arrival order, for jobs whose results depend on that order.

Source files may overlap in ``seq`` or be listed in any order, so reading a few files
per trigger would process records out of order. These jobs therefore always read the
whole backlog, and split it into ``seq`` ranges if it exceeds the batch size limits.
The range boundaries are checkpointed before processing, so a restart reuses them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.sizing import SortedLiteral
from weirhouse.storage import SharedPath, create_scratch_dir
from weirhouse.streaming.runner import MicroBatch, Pace, run_batches

# Caps the number of range boundaries. A backlog that would need more gets larger micro-batches.
_MAX_RANGES = 8_192
_RANGE_COLUMN = "arrival_range"


class OutOfOrderError(RuntimeError):
    """Raised when a record arrives after one with a higher ``seq`` was processed."""


@dataclass(frozen=True)
class _BatchPlan:
    """How a backlog is split: its first micro-batch id and each later batch's starting ``seq``."""

    first_id: int
    cuts: list[int]
    highest_seq: int | None

    @property
    def next_id(self) -> int:
        return self.first_id + len(self.cuts) + 1


def run_in_arrival_order(
    stream: DataFrame, output: str, process: Callable[[MicroBatch], object], pace: Pace
) -> None:
    """As :func:`run_batches`, but no micro-batch has a lower ``seq`` than an earlier one.

    Open the stream with ``pace.whole_backlog``. A record that lands only after
    later ones have been processed stops the job with :class:`OutOfOrderError`,
    before anything is written, unless the pace accepts stragglers.
    """

    def get_checkpoint_path(backlog_id: int, name: str) -> SharedPath:
        return SharedPath(
            stream.sparkSession, f"{output}/_checkpoint/arrival/{backlog_id}/{name}"
        )

    def load_plan(backlog_id: int) -> _BatchPlan | None:
        path = get_checkpoint_path(backlog_id, "plan")
        return _BatchPlan(**json.loads(path.read_text())) if path.exists() else None

    def process_backlog(backlog: MicroBatch) -> None:
        if (plan := load_plan(backlog.id)) is None:
            previous_plan = load_plan(backlog.id - 1) or _BatchPlan(
                backlog.id - 1, [], None
            )
            plan = _plan_batches(backlog.rows, previous_plan, pace)
            get_checkpoint_path(backlog.id, "plan").publish_text(
                json.dumps(asdict(plan))
            )
        if not plan.cuts:
            MicroBatch(plan.first_id, backlog.rows).run(process)
            return
        num_completed = get_checkpoint_path(backlog.id, "done").next_number("range-")
        for range_index, range_df in _iter_seq_ranges(
            backlog.rows, plan.cuts, start=num_completed
        ):
            MicroBatch(plan.first_id + range_index, range_df).run(process)
            get_checkpoint_path(backlog.id, f"done/range-{range_index}").write_text("")

    run_batches(stream, output, process_backlog, pace)


def _plan_batches(df: DataFrame, previous_plan: _BatchPlan, pace: Pace) -> _BatchPlan:
    min_seq, max_seq, num_ranges = _measure_backlog(df, pace)
    if (
        None not in (min_seq, previous_plan.highest_seq)
        and min_seq <= previous_plan.highest_seq
    ):
        if not pace.accept_stragglers:
            raise OutOfOrderError(
                f"seq {min_seq} has landed after seq {previous_plan.highest_seq} was processed; rebuild"
                " in a new output folder, or accept stragglers to take it as arriving now"
            )
    boundaries = []
    if (num_ranges := min(num_ranges, _MAX_RANGES)) > 1:
        percentiles = [i / num_ranges for i in range(1, num_ranges)]
        range_ends = df.agg(
            F.percentile_approx("seq", percentiles, 20 * num_ranges)
        ).first()[0]
        boundaries = sorted({end + 1 for end in range_ends if end < max_seq})
    max_seqs = [seq for seq in (max_seq, previous_plan.highest_seq) if seq is not None]
    return _BatchPlan(previous_plan.next_id, boundaries, max(max_seqs, default=None))


def _measure_backlog(df: DataFrame, pace: Pace) -> tuple[int | None, int | None, int]:
    """Return a backlog's min and max ``seq`` and the number of micro-batches its files need."""
    if pace.max_files is None and pace.max_bytes is None:
        return *df.agg(F.min("seq"), F.max("seq")).first(), 1
    block_end = F.input_file_block_start() + F.input_file_block_length()
    file_stats_df = (
        df.select("seq", F.input_file_name().alias("file"), block_end.alias("end"))
        .groupBy("file")
        .agg(
            F.min("seq").alias("low"),
            F.max("seq").alias("high"),
            F.max("end").alias("size"),
        )
    )
    totals_df = file_stats_df.selectExpr(
        "min(low)", "max(high)", "count(*)", "sum(size)"
    )
    min_seq, max_seq, num_files, total_bytes = totals_df.first()
    batch_counts = num_files / (pace.max_files or math.inf), (total_bytes or 0) / (
        pace.max_bytes or math.inf
    )
    return min_seq, max_seq, math.ceil(max(batch_counts))


def _iter_seq_ranges(
    df: DataFrame, boundaries: list[int], start: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the ranges from index ``start`` onward. The backlog is read once, without a shuffle."""
    spark = df.sparkSession
    boundary_col = F.explode(
        F.from_json(F.lit(json.dumps(boundaries)), "array<bigint>")
    )
    boundary_lookup = SortedLiteral(spark.range(1).select(boundary_col.alias("seq")))
    ranges_df = boundary_lookup.locate(df, _RANGE_COLUMN, F.col("seq"), field="seq")
    staging_dir = f"{create_scratch_dir(spark)}/backlog"
    ranges_df.filter(F.col(_RANGE_COLUMN) >= start).write.partitionBy(
        _RANGE_COLUMN
    ).parquet(staging_dir)
    for range_index in range(start, len(boundaries) + 1):
        yield range_index, spark.read.schema(df.schema).parquet(
            f"{staging_dir}/{_RANGE_COLUMN}={range_index}"
        )
