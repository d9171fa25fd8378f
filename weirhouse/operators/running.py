"""Per-key running aggregates and count-based windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirhouse.functions.times import floor_div
from weirhouse.operators.ordered import CHUNK_COLUMN, OrderedRows
from weirhouse.operators.totals import (
    MergeableAggregate,
    max_of,
    row_count,
    sum_of,
    aggregate_by_key,
)


def running_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, or across the whole DataFrame if ``keys`` is empty."""
    return OrderedRows.of(df, keys, order_by).running(**{output_col: row_count()}).rows


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value_col`` per key, including the current row."""
    return (
        OrderedRows.of(df, keys, order_by)
        .running(**{output_col: sum_of(value_col)})
        .rows
    )


def running_avg(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    stands_for: Column | None = None,
) -> DataFrame:
    """Add ``running_count``, ``running_sum`` and ``running_avg`` per key.

    ``stands_for`` is the number of values summed in a pre-aggregated row and defaults to 1.
    """
    count = row_count() if stands_for is None else sum_of(stands_for)
    totals = OrderedRows.of(df, keys, order_by).running(
        running_count=count, running_sum=sum_of(value_col)
    )
    return totals.rows.withColumn(
        "running_avg", F.col("running_sum") / F.col("running_count")
    )


def running_max_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    select_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``select_col`` from the key's row with the largest ``value_col`` so far.

    Ties resolve to the earliest row. The ``order_by`` columns must be integers.
    """
    tie_breakers = [
        F.struct(F.col(column).isNull(), F.bitwise_not(column)) for column in order_by
    ]
    candidate = F.struct(value_col, *tie_breakers, F.col(select_col).alias("_pick"))
    max_df = (
        OrderedRows.of(df, keys, order_by)
        .running(**{output_col: max_of(candidate)})
        .rows
    )
    return max_df.withColumn(output_col, F.col(output_col)["_pick"])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    first: int = 0,
) -> DataFrame:
    """Add ``previous_<value_col>``: the key's preceding value, or ``first`` if there is none."""
    lagged_df = OrderedRows.of(df, keys, order_by).previous("_previous", value_col).rows
    previous = F.when(F.col("_previous").isNull(), first).otherwise(
        F.col("_previous")[value_col]
    )
    return lagged_df.withColumn(f"previous_{value_col}", previous).drop("_previous")


def running_top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    k: int,
    output_col: str,
) -> DataFrame:
    """Add the key's ``k`` largest values so far, in descending order and including duplicates."""
    ordered = OrderedRows.of(df, keys, order_by)
    partial_df = _top_k_over_window(
        ordered.frame, ordered.within_piece, value_col, k, output_col
    )
    if not ordered.is_cut:
        return partial_df.drop(CHUNK_COLUMN)

    rank_window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(F.desc(value_col))
    ranked_df = ordered.cut_rows.withColumn("_rank", F.row_number().over(rank_window))
    ranked_df = ranked_df.filter(F.col("_rank") <= k)
    # Sort each chunk's largest value last so that its window frame covers the entire chunk.
    merge_window = Window.partitionBy(*keys).orderBy(CHUNK_COLUMN, F.desc("_rank"))
    chunk_summaries = _top_k_over_window(
        ranked_df, merge_window, value_col, k, output_col
    ).filter("_rank = 1")
    carryover_df = chunk_summaries.withColumn(
        output_col, F.lag(output_col).over(ordered.across_pieces)
    )

    def merge_top_k(current: Column, previous: Column) -> Column:
        return F.coalesce(
            F.slice(F.sort_array(F.concat(current, previous), asc=False), 1, k), current
        )

    return ordered.with_carried(
        partial_df, carryover_df, {output_col: merge_top_k}
    ).rows


def _top_k_over_window(
    df: DataFrame, window: WindowSpec, value_col: str, k: int, output_col: str
) -> DataFrame:
    """Compute the running top k rank by rank, passing the smaller value down to the next rank."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    candidate = F.col("_contender")
    previous_max = F.col("_holder")
    rank_cols = [f"_place{rank}" for rank in range(k)]
    df = df.withColumn("_contender", F.col(value_col))
    for rank_col in rank_cols:
        next_candidate = F.when(candidate < previous_max, candidate).when(
            candidate >= previous_max, previous_max
        )
        df = df.withColumn("_holder", F.max(candidate).over(preceding_window))
        df = df.withColumns(
            {
                rank_col: F.greatest(candidate, previous_max),
                "_contender": next_candidate,
            }
        )
    return df.withColumn(output_col, F.array_compact(F.array(*rank_cols))).drop(
        "_contender", "_holder", *rank_cols
    )


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    size: int,
    step: int,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Aggregate the last ``size`` rows of each key every ``step`` rows.

    ``row_number_col`` is the 1-based row number per key; see :func:`running_count`.
    Windows are numbered from 1 in ``window_no``. Early windows may have fewer rows.
    ``is_closed`` is false for a window whose last row has not arrived yet.
    """
    first_window = floor_div(F.col(row_number_col) + (step - 1), step)
    last_window = floor_div(F.col(row_number_col) + (size - 1), step)
    windowed_df = df.withColumn(
        "window_no",
        F.explode(
            F.when(first_window <= last_window, F.sequence(first_window, last_window))
        ),
    )
    is_last_row = F.col(row_number_col) == F.col("window_no") * step
    return aggregate_by_key(
        windowed_df, [*keys, "window_no"], **aggregates, is_closed=max_of(is_last_row)
    )
