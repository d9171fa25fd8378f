"""Persisted order change history, for facts that join several tables with no time bound."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.joins import null_safe_anti_join
from weirhouse.operators.routing import union_all
from weirhouse.plans.trade.model import stream_changes
from weirhouse.sources.changes import data, decode_changes
from weirhouse.storage import materialize
from weirhouse.streaming.runner import MicroBatch, Pace, run_batches
from weirhouse.streaming.tables import (
    HistoryTable,
    KeyedTable,
    Transform,
    matching,
    with_id_numbers,
)

# These tables reference an order line, and join to the order only through that line.
DISCOUNT_TABLES = ("order_detail_activity", "order_detail_coupon")


@dataclass(frozen=True)
class AffectedOrders:
    """A batch's changes, plus all earlier changes to the orders it affects."""

    new: DataFrame
    earlier: DataFrame | None

    @property
    def changes(self) -> DataFrame:
        """The full change history of the affected orders, including this batch."""
        return union_all(self.earlier, self.new)

    @property
    def ids(self) -> DataFrame:
        """The ``order_id`` values of the affected orders, not deduplicated."""
        return _select_non_null_keys(self.changes, "order_id")

    def added(self, build_fact: Transform) -> DataFrame:
        """Return the rows this batch adds to a fact, which must be built from inner joins."""
        fact_df = build_fact(self.changes)
        return (
            fact_df
            if self.earlier is None
            else fact_df.exceptAll(build_fact(self.earlier))
        )


class OrderHistory:
    """Persists changes to the given order tables, so a batch can rebuild the orders it affects.

    A cancellation may arrive weeks after its order, and an order line may arrive
    before it, so no watermark could bound the join state.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tables: Sequence[str],
        order_filter: Column,
        all_line_versions: bool = False,
    ) -> None:
        """Set up a history that keeps ``order_info`` changes only if they match ``order_filter``.

        With ``all_line_versions``, a line affects every order that any of its versions references.
        """
        self.all_line_versions = all_line_versions
        self.spark = spark
        self.output = output
        self.tables = tables
        self._is_kept = (F.col("table") != "order_info") | order_filter
        self._changes = HistoryTable(
            spark, f"{output}/order_history", partition_by=["table"]
        )

    def advance(self, batch: MicroBatch) -> AffectedOrders:
        """Decode and store a batch of the raw feed, and load the affected orders' history."""
        return self.record(decode_changes(batch.rows, self.tables), batch.id)

    def record(self, changes: DataFrame, batch_id: int) -> AffectedOrders:
        """Like :meth:`advance`, but for an already decoded batch."""
        filtered = changes.filter(F.col("table").isin(*self.tables) & self._is_kept)
        new_changes = self._changes.write(_with_join_keys(filtered), batch_id)
        history = self._changes.before(batch_id)
        if history is None:
            return AffectedOrders(new_changes, None)
        line_keyed_tables = [table for table in DISCOUNT_TABLES if table in self.tables]
        line_keyed_tables += ["order_detail"] if self.all_line_versions else []
        if not line_keyed_tables:
            return AffectedOrders(
                new_changes,
                materialize(_filter_related_history(history, new_changes, "order_id")),
            )

        is_line_keyed = F.col("table").isin(line_keyed_tables)
        order_lines = history.filter("table = 'order_detail'")
        referenced_lines = _filter_related_history(
            order_lines, new_changes.filter(is_line_keyed), "line_id"
        )
        order_history = materialize(
            _filter_related_history(
                history, union_all(new_changes, referenced_lines), "order_id"
            )
        )
        line_history = _filter_related_history(
            history.filter(is_line_keyed),
            union_all(new_changes, order_history),
            "line_id",
        )
        if self.all_line_versions:
            line_history = null_safe_anti_join(line_history, order_history, ["seq"])
        return AffectedOrders(
            new_changes, union_all(order_history, materialize(line_history))
        )


class OrderFactTable(KeyedTable):
    """A fact table whose rows are unique on ``identity`` and replaced per order.

    A late-arriving join match therefore leaves no stale null-padded row behind.
    """

    def __init__(self, spark: SparkSession, path: str, identity: Sequence[str]) -> None:
        super().__init__(spark, path, ["order_id", *identity], ids=["order_id"])

    def replace(
        self, affected: AffectedOrders, df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Replace all rows of the affected orders with ``df`` and return the written rows."""
        stale_rows = self.before(batch_id, matching(affected.ids, ["order_id"]))
        return self.upsert(df, batch_id, delete=stale_rows)


def maintain_order_fact(
    history: OrderHistory,
    build_fact: Transform,
    identity: Sequence[str],
    changes_path: str,
    pace: Pace,
) -> DataFrame:
    """Incrementally update an :class:`OrderFactTable` from the change feed and return its rows."""
    fact_table = OrderFactTable(history.spark, f"{history.output}/facts", identity)

    def process_batch(batch: MicroBatch) -> None:
        affected = history.advance(batch)
        fact_table.replace(affected, build_fact(affected.changes), batch.id)

    run_batches(
        stream_changes(history.spark, changes_path, pace),
        history.output,
        process_batch,
        pace,
    )
    return fact_table.read()


def _with_join_keys(changes: DataFrame) -> DataFrame:
    """Extract the join keys into top-level columns to allow predicate pushdown."""
    table = F.col("table")
    is_discount = table.isin(*DISCOUNT_TABLES)
    order_id = F.when(table == "order_info", data("id")).when(
        ~is_discount, data("order_id")
    )
    line_id = F.when(table == "order_detail", data("id")).when(
        is_discount, data("order_detail_id")
    )
    join_keys = {"order_id": order_id, "line_id": line_id}
    return with_id_numbers(changes.withColumns(join_keys), *join_keys)


def _select_non_null_keys(changes: DataFrame, join_key: str) -> DataFrame:
    return changes.select(join_key).dropna()


def _filter_related_history(
    history: DataFrame, changes: DataFrame, join_key: str
) -> DataFrame:
    return matching(_select_non_null_keys(changes, join_key), [join_key])(
        history.filter(F.col(join_key).isNotNull())
    )
