"""Parquet tables with exactly-once streaming writes, one directory per micro-batch.

Each batch directory is committed atomically and is immutable, so writes are
idempotent and a job can always read a snapshot of the table from before the
current batch. These tables hold both the results and the state of jobs that
accept arbitrarily late data: state in Parquet can grow beyond the capacity of a
state store, and is joined with the same skew-safe operators as any other data.

Each table has a single writer, which must write to it in every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.operators.joins import (
    split_by_bloom_filter,
    null_safe_semi_join,
    null_safe_anti_join,
)
from weirhouse.operators.routing import union_all
from weirhouse.operators.sizing import input_bytes, is_small, materialize_if_large
from weirhouse.operators.totals import (
    MergeableAggregate,
    earliest_per_key,
    latest_per_key,
    to_merge_aggregates,
    aggregate_by_key,
)
from weirhouse.storage import (
    SharedPath,
    rebalance_for_write,
    materialize,
    publish,
    read_published_schema,
)

Transform = Callable[[DataFrame], DataFrame]

_NUMBER_OF = "_number_of_"
_FAN_IN = 16
_LARGE_FOLDER_BYTES = 16 * 1024**3
_MAX_LISTED_VALUES = 200
# For longer IN lists, Parquet checks only the list's min and max against row group statistics.
_EXACT_LIST_LENGTH = 10
_MAX_PUSHED_RANGES = 128
_MAX_MEASURED_CELLS = 20_000
# Lookups read whole Parquet pages, so use small pages for tables that are looked up by ID.
_PAGE_ROWS = 1_000


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class AppendTable:
    """An append-only table whose directory can be read by any Parquet reader."""

    # Rows in arrival order are already clustered by time, so large batches need no shuffle on write.
    _comes_in_arrival_order = True

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._schema: StructType | None = None

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if self._exists(self._folder(batch_id + 1)):
            raise RuntimeError(
                f"{self.path} is ahead of its stream; was the checkpoint lost?"
            )
        self._schema = rows.schema
        if not self._exists(self._folder(batch_id)):
            self._publish(self._lay_out(rows), self._folder(batch_id))
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._load([self._folder(batch_id)])

    def before(
        self, batch_id: int, row_filter: Transform = _identity
    ) -> DataFrame | None:
        """Return a snapshot of the table before ``batch_id``, or ``None`` for the first batch.

        ``row_filter`` selects the stored rows to return; see :func:`matching`.
        """
        if batch_id == 0:
            return None
        return row_filter(
            self._load([self._folder(previous_id) for previous_id in range(batch_id)])
        )

    def read(self) -> DataFrame:
        """Return the table's current contents. Safe to call while the job is running."""
        return self.before(self.batch_count())

    def last_batch(self) -> DataFrame:
        """Return the latest batch, for tables where each batch writes a full snapshot."""
        return self.batch(self.batch_count() - 1)

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self._next_batch() > 0

    def batch_count(self) -> int:
        """Return the number of batches written. Raise ``FileNotFoundError`` if there are none."""
        if (count := self._next_batch()) == 0:
            raise FileNotFoundError(f"no micro-batch has been written to {self.path}")
        return count

    def _next_batch(self) -> int:
        return max(
            SharedPath(self.spark, root).next_number("batch=") for root in self._roots()
        )

    def _lay_out(self, rows: DataFrame) -> DataFrame:
        if self.partition_by and is_small(rows):
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        return (
            rows
            if self._comes_in_arrival_order
            else rebalance_for_write(rows, self.partition_by)
        )

    def _publish(self, rows: DataFrame, batch_dir: str) -> None:
        options = {}
        if numeric_id_columns := _get_numeric_id_columns(rows):
            rows = rows.sortWithinPartitions(*self.partition_by, *numeric_id_columns)
            options["parquet.page.row.count.limit"] = _PAGE_ROWS
        publish(rows, batch_dir, self.partition_by, **options)

    def _roots(self) -> list[str]:
        return [self.path]

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _exists(self, batch_dir: str) -> bool:
        return SharedPath(self.spark, batch_dir).exists()

    def _load(self, batch_dirs: Sequence[str]) -> DataFrame:
        if self._schema is None:
            self._schema = read_published_schema(self.spark, batch_dirs[-1])
        dfs = []
        for root in self._roots():
            if child_dirs := [
                batch_dir
                for batch_dir in batch_dirs
                if batch_dir.rpartition("/")[0] == root
            ]:
                reader = self.spark.read.schema(self._schema).option("basePath", root)
                dfs.append(reader.parquet(*child_dirs).select(*self._schema.names))
        return union_all(*dfs)


class MergeTable(AppendTable):
    """A merge-on-read table whose batches are combined by ``merge``.

    ``merge`` must give the same result whether applied to all rows at once or to
    its own partial results, and each batch must be merged before it is written.
    Write cost then depends only on the batch size. Every 16 directories are compacted
    into one, then every 16 of those, and so on, so reads open few directories.
    Compacted copies are stored outside the table, in ``<path>.merged``, so that
    external readers do not see duplicate rows.
    """

    _comes_in_arrival_order = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Transform,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, partition_by)
        self.merge = merge

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        stored_df = super().write(rows, batch_id)
        end, span = batch_id + 1, _FAN_IN
        while end % span == 0:
            compacted_dir = self._folder(end - span, span)
            batches_df = self._load(self._cover(end - span, end))
            if not self._exists(compacted_dir) and self._is_worth_merging(batches_df):
                merged_df = self.merge(batches_df).to(batches_df.schema)
                self._publish(self._clustered(merged_df), compacted_dir)
            span *= _FAN_IN
        return stored_df

    def before(
        self, batch_id: int, row_filter: Transform = _identity
    ) -> DataFrame | None:
        """Return the merged snapshot before ``batch_id``, or ``None`` for the first batch.

        ``row_filter`` runs before the merge, so it must keep all or none of each key's rows.
        """
        batch_dirs = self._cover(0, batch_id)
        if not batch_dirs:
            return None
        filtered_df = row_filter(self._load(batch_dirs))
        return self.merge(filtered_df) if len(batch_dirs) > 1 else filtered_df

    def _is_worth_merging(self, batches_df: DataFrame) -> bool:
        return True

    def _clustered(self, merged_df: DataFrame) -> DataFrame:
        """Range-partition by the numeric ID columns, if any, so each file has its own ID range."""
        if numeric_id_columns := _get_numeric_id_columns(merged_df):
            return merged_df.repartitionByRange(*self.partition_by, *numeric_id_columns)
        return self._lay_out(merged_df)

    def _roots(self) -> list[str]:
        return [self.path, f"{self.path}.merged"]

    def _folder(self, batch_id: int, span: int = 1) -> str:
        if span == 1:
            return super()._folder(batch_id)
        return f"{self.path}.merged/batch={batch_id}-{batch_id + span - 1}"

    def _cover(self, start: int, end: int) -> list[str]:
        """Return the fewest existing directories that cover the batches in ``[start, end)``."""
        batch_dirs = []
        while start < end:
            span = 1
            while start % (span * _FAN_IN) == 0 and start + span * _FAN_IN <= end:
                span *= _FAN_IN
            while span > 1 and not self._exists(self._folder(start, span)):
                span //= _FAN_IN
            batch_dirs.append(self._folder(start, span))
            start += span
        return batch_dirs


class HistoryTable(MergeTable):
    """Append-only history for lookups by later batches. Only small directories are compacted."""

    _comes_in_arrival_order = True

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path, _identity, partition_by)

    def _is_worth_merging(self, batches_df: DataFrame) -> bool:
        return input_bytes(batches_df) < _LARGE_FOLDER_BYTES


class TotalsTable(MergeTable):
    """Per-key aggregates. Each batch stores only partial aggregates, so late rows add no overhead."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        totals: dict[str, MergeableAggregate],
        partition_by: Sequence[str] = (),
    ) -> None:
        merge_aggregates = to_merge_aggregates(totals)
        super().__init__(
            spark,
            path,
            lambda rows: aggregate_by_key(rows, keys, **merge_aggregates),
            partition_by,
        )
        self.keys = keys
        self.totals = totals

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Aggregate a batch's rows and store the result."""
        self.write(aggregate_by_key(rows, self.keys, **self.totals), batch_id)


class KeyedTable:
    """A table with one row per key that supports upserts and deletes.

    ``ids`` lists the key columns to also store in numeric form; see :func:`with_id_numbers`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        ids: Sequence[str] = (),
    ) -> None:
        self.keys = keys
        self.ids = ids
        self._versions = MergeTable(
            spark, path, lambda rows: latest_per_key(rows, keys, "_batch", "_present")
        )

    def upsert(
        self, rows: DataFrame, batch_id: int, delete: DataFrame | None = None
    ) -> DataFrame:
        """Delete the keys in ``delete``, then upsert and return ``rows``, which must be unique by key."""
        version = F.lit(batch_id).cast("bigint").alias("_batch")
        changes_df = rows.select("*", version, F.lit(True).alias("_present"))
        if delete is not None:
            tombstones_df = delete.select(
                *self.keys, version, F.lit(False).alias("_present")
            )
            changes_df = self._versions.merge(
                changes_df.unionByName(tombstones_df, allowMissingColumns=True)
            )
        return self._present(
            self._versions.write(with_id_numbers(changes_df, *self.ids), batch_id)
        )

    def before(
        self, batch_id: int, row_filter: Transform = _identity
    ) -> DataFrame | None:
        """Return the snapshot before ``batch_id``. ``row_filter`` may reference only key columns."""
        versions_df = self._versions.before(batch_id, row_filter)
        return None if versions_df is None else self._present(versions_df)

    def read(self) -> DataFrame:
        return self._present(self._versions.read())

    @staticmethod
    def _present(versions_df: DataFrame) -> DataFrame:
        return versions_df.filter("_present").drop(
            "_batch", "_present", *_get_numeric_id_columns(versions_df)
        )


class FirstSeenTable(MergeTable):
    """Stores the first row to arrive for each key, for exact deduplication with no time limit.

    Put a date or time column first in ``keys``, so that reads are pruned to the
    times present in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, _identity, partition_by)
        self.keys = keys

    def admit(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the row with the lowest ``seq`` for each new key."""
        return self._admit(
            rows, self.before(batch_id, matching(rows, self.keys)), batch_id
        )

    def firsts_of(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Insert new keys and return the first-seen row for every key in ``rows``, new or existing."""
        existing_df = self.before(batch_id, matching(rows, self.keys))
        existing_df = None if existing_df is None else materialize_if_large(existing_df)
        return union_all(existing_df, self._admit(rows, existing_df, batch_id))

    def _admit(
        self, rows: DataFrame, existing_df: DataFrame | None, batch_id: int
    ) -> DataFrame:
        deduplicated_df = earliest_per_key(rows, self.keys, "seq")
        if existing_df is not None:
            deduplicated_df = null_safe_anti_join(
                deduplicated_df, existing_df, self.keys
            )
        return self.write(deduplicated_df, batch_id)


def with_id_numbers(rows: DataFrame, *ids: str) -> DataFrame:
    """Add a numeric copy of each string column in ``ids``, used for sorting and lookups.

    Lexicographically, 99 sorts between 989 and 990, so a string range cannot isolate
    recent IDs. All non-numeric IDs map to -1.
    """
    for id_column in ids:
        numeric_id = F.coalesce(
            F.col(id_column).try_cast("bigint"), F.when(F.isnotnull(id_column), -1)
        )
        rows = rows.withColumn(f"{_NUMBER_OF}{id_column}", numeric_id)
    return rows


def _get_numeric_id_columns(rows: DataFrame) -> list[str]:
    return [column for column in rows.columns if column.startswith(_NUMBER_OF)]


def matching(wanted: DataFrame, on: Sequence[str], pushed: int = 1) -> Transform:
    """Return a transform that applies a null-safe semi join with ``wanted`` on the ``on`` columns.

    Filters on the first ``pushed`` join keys are also pushed down to the scan, so it
    can skip directories, row groups and pages that hold only other times and IDs.
    """

    def filter_by_keys(stored_df: DataFrame) -> DataFrame:
        if is_small(stored_df) and is_small(wanted):
            return null_safe_semi_join(stored_df, wanted, on)
        # Materialize the keys so Spark knows their size and broadcasts them only if small.
        keys_df = materialize(wanted.select(*on).distinct())
        for column in on[:pushed]:
            if (numeric_id_column := f"{_NUMBER_OF}{column}") in stored_df.columns:
                stored_df = stored_df.filter(
                    _build_id_range_filter(
                        with_id_numbers(keys_df, column), F.col(numeric_id_column)
                    )
                )
            else:
                stored_df = stored_df.filter(
                    _build_pruning_filter(keys_df, F.col(column))
                )
        if not is_small(keys_df):
            stored_df, _ = split_by_bloom_filter(stored_df, keys_df, on)
        return null_safe_semi_join(stored_df, keys_df, on)

    return filter_by_keys


def _build_id_range_filter(keys: DataFrame, number: Column) -> Column:
    """Build a predicate covering all numeric IDs in ``keys`` with a few ranges split at the widest gaps."""
    for shift in range(8, 64, 6):
        buckets_df = keys.groupBy(F.shiftright(number, shift)).agg(
            F.min(number), F.max(number)
        )
        if (
            len(buckets := buckets_df.head(_MAX_MEASURED_CELLS + 1))
            <= _MAX_MEASURED_CELLS
        ):
            break
    ranges = sorted(
        (min_id, max_id) for _, min_id, max_id in buckets if min_id is not None
    )
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: _MAX_PUSHED_RANGES - 1])]
    starts = [
        i for i in starts if i == 0 or ranges[i][0] - ranges[i - 1][1] > _PAGE_ROWS // 8
    ]

    def build_predicate(starts: list[int], stop: int) -> Column:
        """Nest the range checks as a binary search to reduce comparisons per row."""
        if len(starts) == 1:
            return number.between(ranges[starts[0]][0], ranges[stop - 1][1])
        lower = starts[: len(starts) // 2]
        upper = starts[len(starts) // 2 :]
        in_lower_half = number < ranges[upper[0]][0]
        return in_lower_half & build_predicate(
            lower, upper[0]
        ) | ~in_lower_half & build_predicate(upper, stop)

    predicate = build_predicate(starts, len(ranges)) if ranges else F.lit(False)
    return predicate | number.isNull() if len(ranges) < len(buckets) else predicate


def _build_pruning_filter(keys: DataFrame, column: Column) -> Column:
    """Build a predicate covering all values of ``column`` in ``keys``.

    The lowest values are matched with IN lists and the rest with a single range.
    Times and IDs increase, so the lowest values come from late rows, which would
    otherwise extend the range over the whole history.
    """
    distinct_df = keys.select(column).dropna().distinct()
    lowest_values = [
        value for (value,) in distinct_df.sort(column).head(_MAX_LISTED_VALUES + 1)
    ]
    predicate = column.isNull()
    if len(lowest_values) > _MAX_LISTED_VALUES:
        predicate |= column.between(
            lowest_values.pop(), keys.agg(F.max(column)).first()[0]
        )
    for start in range(0, len(lowest_values), _EXACT_LIST_LENGTH):
        predicate |= column.isin(lowest_values[start : start + _EXACT_LIST_LENGTH])
    return predicate
