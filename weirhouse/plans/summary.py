"""Windowed summary tables and their daily rollups for dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import (
    clock_text,
    date_id,
    date_key,
    floor_to,
    valid_epoch_or_null,
)
from weirhouse.operators.totals import max_of, sum_of, aggregate_by_key
from weirhouse.streaming.tables import TotalsTable, matching

WINDOW_SECONDS = 10
TODAY = 0

_WIDE_INTEGER_TYPE = "decimal(38,0)"


def summarize(
    df: DataFrame,
    dimensions: Sequence[str],
    *measures: Column,
    size: int = WINDOW_SECONDS,
) -> DataFrame:
    """Aggregate by ``dimensions`` and a tumbling window over the epoch ``seconds`` column.

    ``stt`` and ``edt`` are the window's start and exclusive end as UTC strings, and
    ``date_id`` is its start date.
    """
    start = F.col("_start")
    window = valid_epoch_or_null(floor_to("seconds", size)).alias("_start")
    return (
        df.groupBy(window, *dimensions)
        .agg(*measures)
        .select(
            date_id(start).alias("date_id"),
            clock_text(start).alias("stt"),
            clock_text(start + size).alias("edt"),
            "*",
        )
        .drop("_start")
    )


def with_write_timestamp(df: DataFrame) -> DataFrame:
    """Add a ``written_at`` timestamp so that consumers can detect changed rows."""
    return df.withColumn("written_at", F.current_timestamp())


def from_storage_format(summary: DataFrame) -> DataFrame:
    """Drop a summary's storage-only columns and cast its widened sums to ``bigint``."""
    return narrow_to_bigint(summary.drop("date_id", "written_at"))


def wide(measure: str) -> str:
    """Build SQL to cast an integer to a wide decimal so sums cannot overflow and fail the job."""
    return f"CAST({measure} AS {_WIDE_INTEGER_TYPE})"


def narrow_to_bigint(df: DataFrame) -> DataFrame:
    """Cast sums of :func:`wide` integers to ``bigint``, yielding null on overflow."""
    wide_cols = [name for name, dtype in df.dtypes if dtype == _WIDE_INTEGER_TYPE]
    return df.withColumns({name: F.col(name).try_cast("bigint") for name in wide_cols})


@dataclass(frozen=True)
class Summary:
    """Definition of a summary table: measures to sum, grouped by window and dimensions."""

    name: str
    dimensions: tuple[str, ...]
    measures: tuple[str, ...]

    def of(self, df: DataFrame, window: int = WINDOW_SECONDS) -> DataFrame:
        """Sum the measures by the dimensions and a window over ``seconds``, treating null as 0."""
        sum_exprs = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in self.measures
        ]
        return summarize(df, self.dimensions, *sum_exprs, size=window)


class SummaryTable(TotalsTable):
    """A stored :class:`Summary`, partitioned by day, with a write timestamp on each row."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        summary: Summary,
        window: int = WINDOW_SECONDS,
    ) -> None:
        keys = ["date_id", "stt", "edt", *summary.dimensions]
        aggregates = {name: sum_of(name) for name in summary.measures}
        aggregates["written_at"] = max_of("written_at")
        super().__init__(
            spark, f"{output}/{summary.name}", keys, aggregates, ["date_id"]
        )
        self.summary = summary
        self.window = window

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Summarize a batch and write its partial aggregates for each window."""
        self.write(with_write_timestamp(self.summary.of(df, self.window)), batch_id)

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows a stored batch contributed to, with their totals after that batch."""
        return self.before(batch_id + 1, matching(self.batch(batch_id), self.keys))


def daily_totals(
    summary: DataFrame,
    dimensions: Sequence[str],
    day: int | None = None,
    **measures: str,
) -> DataFrame:
    """Sum a summary's measures per ``date_key`` and ``dimensions``.

    ``day`` is a ``yyyyMMdd`` integer, 0 for the current UTC day, or ``None`` for
    all days. Selecting a single day reads only that day's partitions.
    """
    if day is not None:
        target_day = (
            datetime.now(timezone.utc)
            if day == TODAY
            else datetime.strptime(str(day), "%Y%m%d")
        )
        summary = summary.filter(F.col("date_id") == target_day.date().isoformat())
    keys = [date_key("date_id").alias("date_key"), *dimensions]
    return aggregate_by_key(
        summary, keys, **{name: sum_of(column) for name, column in measures.items()}
    )
