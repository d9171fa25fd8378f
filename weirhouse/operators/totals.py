"""Mergeable aggregates and deduplication by key.

All operators use map-side partial aggregation, so a hot key shuffles only
one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that gives the same result over raw rows as over partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first + second, first, second)


def sum_of(value: Column | str) -> MergeableAggregate:
    """Return a sum aggregate that ignores nulls. Integers are summed as 64-bit values."""
    return MergeableAggregate(value, F.sum, _null_safe_add)


def row_count() -> MergeableAggregate:
    """Return a row count aggregate."""
    return sum_of(F.lit(1))


def max_of(value: Column | str) -> MergeableAggregate:
    """Return a max aggregate. Structs compare field by field, so they can include a row payload."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_of(value: Column | str) -> MergeableAggregate:
    """Return a min aggregate."""
    return MergeableAggregate(value, F.min, F.least)


def to_merge_aggregates(
    aggregates: Mapping[str, MergeableAggregate],
) -> dict[str, MergeableAggregate]:
    """Return aggregates that each merge the partial results in the column of the same name."""
    return {name: replace(agg, value=name) for name, agg in aggregates.items()}


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[Column | str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Group by ``keys`` and compute each named aggregate."""
    agg_exprs = [
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)


def value_histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Count the occurrences of each value per key."""
    return aggregate_by_key(rows, [*keys, value_col], **{count_col: row_count()})


def earliest_per_key(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def latest_per_key(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``. Nulls sort first."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(column for column in rows.columns if column not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(
            f"`{column}`" if column in keys else f"_row.`{column}`"
            for column in rows.columns
        )
    )
