"""Ordered per-key folds with a user-defined reducer."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from weirhouse.operators.ordered import CHUNK_COLUMN, OrderedRows
from weirhouse.storage import materialize

Reducer = Callable[[Any, Any], Any]

_SPECULATIVE_PASSES = 8


class _FoldResult(NamedTuple):
    start: Any
    end: Any


def keyed_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    reducer: Reducer,
    output_col: str,
) -> DataFrame:
    """Add a running fold of ``value_col``: a key's first value, then ``reducer(acc, value)``.

    The reducer may be any pure function that returns the type of ``value_col``;
    it need not be associative. The chunks of a hot key are folded in parallel
    from speculative start states, then recomputed until each start state matches
    the preceding chunk's end state. The result always equals a sequential fold.
    A reducer in which old values decay, such as smoothing, converges in two or
    three passes. One that depends on the full history ends up processing chunks
    sequentially, so prefer :meth:`OrderedRows.running` for sums.
    """
    ordered = OrderedRows.of(df, keys, order_by)
    output_field = StructField(output_col, df.schema[value_col].dataType)
    start_states = (
        _resolve_start_states(ordered, value_col, reducer, output_field)
        if ordered.is_cut
        else {}
    )
    return _fold_chunks(ordered, value_col, reducer, output_field, start_states).rows


def _fold_chunks(
    ordered: OrderedRows,
    value_col: str,
    reducer: Reducer,
    output_field: StructField,
    start_states: Mapping[int, Any],
) -> OrderedRows:
    def make_row_fn(chunk_id: int | None) -> Callable[[Any], Any]:
        has_state, state = chunk_id in start_states, start_states.get(chunk_id)

        def update_state(value: Any) -> Any:
            nonlocal has_state, state
            has_state, state = True, reducer(state, value) if has_state else value
            return state

        return update_state

    return ordered.scan(output_field, [value_col], make_row_fn)


def _resolve_start_states(
    ordered: OrderedRows, value_col: str, reducer: Reducer, output_field: StructField
) -> dict[int, Any]:
    """Return the start state of every chunk except the first chunk of each key.

    Only one state per chunk is collected, and the range bounds limit the chunk count.
    """
    required_cols = dict.fromkeys(
        [*ordered.keys, *ordered.order, value_col, CHUNK_COLUMN]
    )
    chunked_df = materialize(ordered.cut_rows.select(*required_cols))
    chunks_per_key = chunked_df.groupBy(*ordered.keys).agg(
        F.sort_array(F.collect_set(CHUNK_COLUMN)).alias(CHUNK_COLUMN)
    )
    chunk_lists = [row[CHUNK_COLUMN] for row in chunks_per_key.collect()]

    start_states: dict[int, Any] = {}
    results: dict[int, _FoldResult] = {}
    speculation_budget = _SPECULATIVE_PASSES * sum(map(len, chunk_lists))
    while True:
        pending = [
            _propagate_states(chunk_ids, results, start_states)
            for chunk_ids in chunk_lists
        ]
        scheduled = [
            chunk_id
            for chunk_ids in pending
            for chunk_id in (chunk_ids if speculation_budget > 0 else chunk_ids[:1])
        ]
        if not scheduled:
            return start_states
        speculation_budget -= len(scheduled)
        scheduled_rows = replace(
            ordered, frame=chunked_df.filter(F.col(CHUNK_COLUMN).isin(scheduled))
        )
        folded_df = _fold_chunks(
            scheduled_rows, value_col, reducer, output_field, start_states
        ).frame
        end_states = folded_df.groupBy(CHUNK_COLUMN).agg(
            F.max_by(output_field.name, F.struct(*ordered.order))
        )
        results.update(
            {
                chunk_id: _FoldResult(start_states.get(chunk_id), end)
                for chunk_id, end in end_states.collect()
            }
        )


def _propagate_states(
    chunk_ids: list[int], results: dict[int, _FoldResult], start_states: dict[int, Any]
) -> list[int]:
    """Update the start states of one key's chunks and return the chunks that need recomputing."""
    pending = []
    for chunk_id, next_chunk_id in pairwise(chunk_ids):
        result = results.get(chunk_id)
        start = start_states.get(chunk_id)
        if result is None or not _is_identical(result.start, start):
            pending.append(chunk_id)
        if result is not None:
            # A chunk that left one start state unchanged will likely leave a new one unchanged too.
            start_states[next_chunk_id] = (
                start if _is_identical(result.start, result.end) else result.end
            )
    return pending


def _is_identical(left: Any, right: Any) -> bool:
    """Compare by ``repr``, which unlike ``==`` distinguishes 0.0 from -0.0 and matches NaNs."""
    return repr(left) == repr(right)
