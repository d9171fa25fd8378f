"""Order-dependent per-key calculations that split hot keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which
stalls on a hot key and cannot scale at all without a key. :class:`OrderedRows`
instead splits the rows at sampled range bounds over (key, order):

1. Hot keys are split into *chunks* of roughly equal size. Other keys are not split.
2. The window function runs within each chunk.
3. Each chunk is also aggregated to one summary row. There are at most two per
   range bound, so they are cheap to combine and broadcast back, giving each
   chunk the state it needs from the other chunks.

The rows are shuffled once, and the result does not depend on the range bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from weirhouse.operators.sizing import SortedLiteral, sample_rows, task_count
from weirhouse.operators.totals import MergeableAggregate
from weirhouse.storage import materialize

# Ascending chunk ID for hot keys; null for keys that are not split.
CHUNK_COLUMN = "_piece"

_CHUNKS_PER_TASK = 16
_MAX_CHUNKS = 32_768
_SAMPLES_PER_CHUNK = 8


@dataclass(frozen=True)
class OrderedRows:
    """Rows with a total order within each key. Null is treated as a regular key."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Order rows ascending by the ``order_by`` columns, which must be unique within a key.

        The input is read more than once, so pass a materialized or cached DataFrame.
        """
        bounds = _sample_range_bounds(df, keys, order_by)
        if bounds.size == 0:
            unsplit_df = df.withColumn(CHUNK_COLUMN, F.lit(None).cast("int"))
            return cls(unsplit_df, tuple(keys), tuple(order_by), is_cut=False)
        return cls(
            _assign_chunks(df, keys, order_by, bounds),
            tuple(keys),
            tuple(order_by),
            is_cut=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the chunk ID."""
        return self.frame.drop(CHUNK_COLUMN)

    @property
    def within_piece(self) -> WindowSpec:
        """A window over the rows of one chunk or unsplit key."""
        return Window.partitionBy(*self.keys, CHUNK_COLUMN).orderBy(*self.order)

    @property
    def across_pieces(self) -> WindowSpec:
        """A window across the chunks of a key. Use it only on summary rows."""
        return Window.partitionBy(*self.keys).orderBy(CHUNK_COLUMN)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows of keys that are split into chunks."""
        return self.frame.where(F.col(CHUNK_COLUMN).isNotNull())

    def running(self, **aggregates: MergeableAggregate) -> OrderedRows:
        """Add running aggregates per key, including the current row."""
        return self._accumulate(aggregates, Window.currentRow)

    def running_before(self, **aggregates: MergeableAggregate) -> OrderedRows:
        """Add running aggregates that exclude the current row; null on each key's first row."""
        return self._accumulate(aggregates, -1)

    def previous(self, output_col: str, *columns: Column | str) -> OrderedRows:
        """Add a struct with ``columns`` of the key's preceding row; null on its first row."""
        return self._neighbour(output_col, F.struct(*columns), F.lag, F.max_by)

    def following(self, output_col: str, *columns: Column | str) -> OrderedRows:
        """Add a struct with ``columns`` of the key's next row; null on its last row."""
        return self._neighbour(output_col, F.struct(*columns), F.lead, F.min_by)

    def with_carried(
        self,
        partial_df: DataFrame,
        carryover_df: DataFrame,
        merge_fns: Mapping[str, Callable[[Column, Column], Column]],
    ) -> OrderedRows:
        """Merge each chunk's partial results with its state in ``carryover_df``."""
        # Materialize so that later steps do not rescan the input to recompute it.
        chunk_states = materialize(
            carryover_df.select(CHUNK_COLUMN, F.struct(*merge_fns).alias("_carried"))
        )
        # Safe to broadcast: at most two rows per range bound, and at most about _MAX_CHUNKS bounds.
        joined_df = partial_df.join(F.broadcast(chunk_states), CHUNK_COLUMN, "left")
        merged_cols = {
            name: merge_fn(F.col(name), F.col("_carried")[name])
            for name, merge_fn in merge_fns.items()
        }
        return replace(
            self, frame=joined_df.withColumns(merged_cols).select(*partial_df.columns)
        )

    def scan(
        self,
        output_field: StructField,
        input_cols: Sequence[str],
        make_row_fn: Callable[[int | None], Callable[..., Any]],
    ) -> OrderedRows:
        """Add a column using a stateful scan, for logic that window functions cannot express.

        ``make_row_fn(chunk_id)`` is called at the start of each chunk or unsplit
        key. It returns the function to call with each row's ``input_cols`` in order.
        Rows are streamed in Arrow batches rather than loaded into memory at once.
        """
        group_cols = [*self.keys, CHUNK_COLUMN]
        output_type = to_arrow_type(output_field.dataType)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_group = row_fn = None
            for batch in batches:
                groups = zip(*(_to_pylist(batch[column]) for column in group_cols))
                inputs = zip(*(_to_pylist(batch[column]) for column in input_cols))
                results = []
                for group, values in zip(groups, inputs):
                    if group != current_group:
                        current_group = group
                        row_fn = make_row_fn(group[-1])
                    results.append(row_fn(*values))
                yield batch.append_column(
                    output_field.name, pa.array(results, output_type)
                )

        sorted_df = self.frame.repartition(*group_cols).sortWithinPartitions(
            *group_cols, *self.order
        )
        schema = StructType([*self.frame.schema, output_field])
        return replace(self, frame=sorted_df.mapInArrow(scan_partition, schema))

    def _accumulate(
        self, aggregates: Mapping[str, MergeableAggregate], frame_end: int
    ) -> OrderedRows:
        agg_exprs = {name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
        running_window = self.within_piece.rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        partial_df = self.frame.withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        if not self.is_cut:
            return replace(self, frame=partial_df)
        preceding_window = self.across_pieces.rowsBetween(Window.unboundedPreceding, -1)
        carryover_df = self._summaries(agg_exprs).withColumns(
            {
                name: agg.aggregate(name).over(preceding_window)
                for name, agg in aggregates.items()
            }
        )
        return self.with_carried(
            partial_df,
            carryover_df,
            {name: agg.combine for name, agg in aggregates.items()},
        )

    def _neighbour(
        self,
        output_col: str,
        value: Column,
        offset_fn: Callable[[Column | str], Column],
        boundary_fn: Callable[[Column, Column], Column],
    ) -> OrderedRows:
        partial_df = self.frame.withColumn(
            output_col, offset_fn(value).over(self.within_piece)
        )
        if not self.is_cut:
            return replace(self, frame=partial_df)
        boundary_df = self._summaries(
            {output_col: boundary_fn(value, F.struct(*self.order))}
        )
        carryover_df = boundary_df.withColumn(
            output_col, offset_fn(output_col).over(self.across_pieces)
        )
        return self.with_carried(partial_df, carryover_df, {output_col: F.coalesce})

    def _summaries(self, agg_exprs: Mapping[str, Column]) -> DataFrame:
        aliased_exprs = [expr.alias(name) for name, expr in agg_exprs.items()]
        return self.cut_rows.groupBy(*self.keys, CHUNK_COLUMN).agg(*aliased_exprs)


def _to_pylist(column: pa.Array) -> list:
    """Convert to a list like ``to_pylist``, but about 20x faster for integers and strings."""
    if pa.types.is_integer(column.type) or pa.types.is_string(column.type):
        return column.to_pandas(integer_object_nulls=True).tolist()
    return column.to_pylist()


def _sample_range_bounds(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SortedLiteral:
    """Sample evenly spaced range bounds for keys with more than one task's share of the rows."""
    num_tasks = task_count(df.sparkSession)
    num_chunks = min(num_tasks * _CHUNKS_PER_TASK, _MAX_CHUNKS)
    sample_df, sample_size = sample_rows(
        df.select(*keys, *order_by), num_chunks * _SAMPLES_PER_CHUNK
    )
    if keys:
        # The sample is bounded, so a single task can count rows per key and sort it.
        key_count = F.count("*").over(Window.partitionBy(*keys))
        counts_df = sample_df.repartition(1).withColumn("_key_size", key_count)
        sample_df = counts_df.where(F.col("_key_size") > sample_size / num_tasks).drop(
            "_key_size"
        )
    return SortedLiteral(sample_df, every=_SAMPLES_PER_CHUNK)


def _assign_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bounds: SortedLiteral
) -> DataFrame:
    """Assign chunk IDs. Only the keys at a range's two bounds can be split, so each gets an ID."""
    range_index = F.col(CHUNK_COLUMN)
    key_values = [F.col(key) for key in keys]
    matches_lower = _matches_key(F.get(bounds.array, range_index - 1), keys, key_values)
    matches_upper = _matches_key(F.get(bounds.array, range_index), keys, key_values)
    indexed_df = bounds.locate(df, CHUNK_COLUMN, F.struct(*keys, *order_by))
    return indexed_df.withColumn(
        CHUNK_COLUMN,
        F.when(matches_lower, 2 * range_index).when(matches_upper, 2 * range_index + 1),
    )


def _matches_key(row: Column, keys: Sequence[str], values: Sequence[Column]) -> Column:
    matches = row.isNotNull()
    for key, value in zip(keys, values):
        matches &= row[key].eqNullSafe(value)
    return matches
