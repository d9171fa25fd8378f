"""Sync business changes into keyed dimension tables, driven by a table of routing rules.

Dimensions are stored in long format, one cell per row key and column, partitioned by table.
This way partial updates leave other columns unchanged, names from the rules
need not be valid column names, and a single write covers all tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.text import folder_name
from weirhouse.operators.joins import lookup_join, skew_join
from weirhouse.operators.totals import earliest_per_key, latest_per_key
from weirhouse.plans.trade.model import stream_changes
from weirhouse.sources.changes import (
    DELETE,
    UPSERT_TYPES,
    data,
    decode_changes,
    decode_row_images,
    get_latest_changes,
)
from weirhouse.sources.feeds import DB_CHANGES, ROUTE_CHANGES
from weirhouse.storage import SharedPath, create_scratch_dir
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace, run_batches
from weirhouse.streaming.tables import AppendTable, MergeTable

_CELL_KEY = ("sink_table", "row_key", "column_name")
# Above this many routed tables, prefiltering records by table name costs more than parsing them.
_MAX_SEARCHED_TABLES = 24
# Fixed-size blocks keep the query plan size independent of how many columns a rule lists.
_COLUMNS_PER_BLOCK = 8


def get_current_routes(route_changes: DataFrame) -> DataFrame:
    """Return the active rule per source ``table``: its ``sink_table``, ``columns`` and ``key``.

    ``layout`` is a fingerprint of all rules that target the same sink table.
    """
    changes = get_latest_changes(
        decode_row_images(route_changes, "sourceTable"), "sourceTable"
    )
    rules = changes.filter(F.col("type") != DELETE).select(
        data("sourceTable").alias("table"),
        data("sinkTable").alias("sink_table"),
        F.array_distinct(F.split(data("sinkColumns"), ",")).alias("columns"),
        F.coalesce(F.nullif(data("sinkPk"), F.lit("")), F.lit("id")).alias("key"),
    )
    layout_hash = F.bit_xor(F.xxhash64(*rules.columns)).over(
        Window.partitionBy("sink_table")
    )
    return rules.withColumn("layout", layout_hash)


def decode_routed_changes(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Decode the raw records of routed tables. The result may also include other tables."""
    tables = [
        rule["table"] for rule in routes.select("table").head(_MAX_SEARCHED_TABLES + 1)
    ]
    return decode_changes(
        records, tables if len(tables) <= _MAX_SEARCHED_TABLES else None
    )


def get_latest_routed_cells(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the latest value per key and configured column from routed inserts and updates.

    Changes are aggregated per key and column block, and exploded into cells only after
    the shuffle. ``seq`` is null for a column absent from every change, so any actual value
    takes precedence. A rule with no columns yields one null-named cell to record the key.
    """
    sink_columns = F.flatten(
        F.collect_list("columns").over(Window.partitionBy("sink_table"))
    )
    rules = routes.withColumn(
        "sink_columns", F.sort_array(F.array_distinct(sink_columns))
    )
    last_index = F.greatest(F.array_size("sink_columns") - 1, F.lit(0))
    blocks = (
        lookup_join(changes.filter(F.col("type").isin(*UPSERT_TYPES)), rules, ["table"])
        .withColumn("row_key", F.expr("data[key]"))
        .filter("row_key IS NOT NULL")
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_COLUMNS_PER_BLOCK))),
        )
        .groupBy("layout", "sink_table", "row_key", "block")
        .agg(
            F.array(*map(_latest_cell_aggregate, range(_COLUMNS_PER_BLOCK))).alias(
                "cells"
            )
        )
    )
    cells = blocks.select("*", F.inline_outer(F.array_compact("cells")))
    return cells.filter("column_name IS NOT NULL OR block = 0").select(
        folder_name(F.col("sink_table")).alias("dimension"),
        "layout",
        *_CELL_KEY,
        "column_value",
        "seq",
    )


def _latest_cell_aggregate(place: int) -> Column:
    """Select the latest cell at block offset ``place`` from changes whose rule lists the column."""
    name_sql = f"get(sink_columns, block + {place})"
    seq_sql = f"IF(map_contains_key(data, {name_sql}), seq, NULL)"
    cell_sql = f"struct({seq_sql} AS seq, {name_sql} AS column_name, data[{name_sql}] AS column_value)"
    return F.expr(f"max(IF(array_contains(columns, {name_sql}), {cell_sql}, NULL))")


def _deduplicate_cells(cells: DataFrame) -> DataFrame:
    return latest_per_key(cells, ["dimension", "layout", *_CELL_KEY], "seq")


class DimensionStore:
    """Dimension tables under one output directory. A table exists once a rule targets it."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self._prompts = f"{output}/prompts"
        self._routes = AppendTable(spark, f"{output}/routes")
        self._cells = MergeTable(
            spark, f"{output}/dimensions", _deduplicate_cells, ["dimension"]
        )

    def stream(self, changes_path: str, routes: str, pace: Pace) -> DataFrame:
        """Stream the raw change feed, triggering a micro-batch even if only the rules changed.

        If the rules differ from those of the last batch, a sentinel record with
        no body is written for the stream to pick up.
        """
        records = stream_changes(self.spark, changes_path, pace)
        if pace.read_only:
            return records
        SharedPath(self.spark, self._prompts).make_folder()
        if self._cells.exists() and _fingerprint_rules(
            self._current()[0]
        ) != _fingerprint_rules(self._rules(routes)):
            self.spark.range(1).write.mode("append").parquet(self._prompts)
        return records.union(stream_changes(self.spark, self._prompts, pace))

    def upsert(
        self,
        batch: MicroBatch,
        routes: str,
        archive: str,
        decoded: DataFrame | None = None,
    ) -> None:
        """Upsert a batch using the rules at ``routes``, reusing ``decoded`` changes if given.

        New and modified rules are also backfilled from the full feed at ``archive``.
        """
        # Persist the rules first, so a replayed batch uses the same ones.
        rules = self._routes.write(self._rules(routes), batch.id)
        changes = (
            decode_routed_changes(batch.rows, rules) if decoded is None else decoded
        )
        cells = get_latest_routed_cells(changes, rules)
        if batch.id > 0:
            changed_rules = rules.exceptAll(self._routes.batch(batch.id - 1))
            if not changed_rules.isEmpty():
                backfill = decode_routed_changes(
                    DB_CHANGES.read(self.spark, archive), changed_rules
                )
                cells = _deduplicate_cells(
                    cells.unionByName(get_latest_routed_cells(backfill, changed_rules))
                )
        self._cells.write(cells, batch.id)

    def cells(self) -> DataFrame:
        """Return all dimensions in long format: one row per table, key and configured column."""
        _, cells = self._current()
        return cells.filter("column_name IS NOT NULL").select(
            *_CELL_KEY, "column_value"
        )

    def row_keys(self) -> DataFrame:
        """Return the ``sink_table`` and ``row_key`` of every stored row."""
        return self._current()[1].select("sink_table", "row_key").distinct()

    def table(self, name: str) -> DataFrame:
        """Pivot a dimension to one row per key, with the key and the configured columns."""
        routes, cells = self._current()
        table_filter = F.col("sink_table") == name
        rule = routes.filter(table_filter).first()
        if rule is None:
            raise KeyError(f"no rule routes changes to {name!r}")
        partition_filter = F.col("dimension") == folder_name(F.lit(name))
        rows = (
            cells.filter(partition_filter & table_filter)
            .groupBy("row_key")
            .agg(_collect_cells_to_map().alias("data"))
        )
        columns = {column: data(column) for column in rule["columns"] or []}
        columns[rule["key"]] = F.col("row_key")
        return rows.select(*columns.values()).toDF(*columns)

    def rows_by_id(self, tables: Sequence[str]) -> DataFrame:
        """Return the stored rows of the given source tables, with ``table`` and a ``data`` map.

        Map values are strings. The configured ``id`` column is the lookup key: rows
        without an id are dropped, and duplicate ids resolve to the smallest row key.
        """
        routes, cells = self._current()
        sinks = routes.filter(F.col("table").isin(*tables)).select(
            "table", "sink_table"
        )
        partitions = [
            name for (name,) in sinks.select(folder_name(F.col("sink_table"))).collect()
        ]
        rows = (
            skew_join(
                cells.filter(F.col("dimension").isin(partitions)), sinks, ["sink_table"]
            )
            .groupBy("table", "row_key")
            .agg(_collect_cells_to_map().alias("data"))
            .withColumn("id", data("id"))
        )
        return earliest_per_key(
            rows.filter("id IS NOT NULL"), ["table", "id"], "row_key"
        )

    def _rules(self, routes: str) -> DataFrame:
        return get_current_routes(ROUTE_CHANGES.read(self.spark, routes))

    def _current(self) -> tuple[DataFrame, DataFrame]:
        """Return the last completed batch's rules and the cells written under those rules."""
        batch_count = self._cells.batch_count()
        routes = self._routes.batch(batch_count - 1)
        layouts = routes.select("layout").distinct()
        return routes, lookup_join(self._cells.before(batch_count), layouts, ["layout"])


def _fingerprint_rules(rules: DataFrame) -> int | None:
    return rules.agg(F.bit_xor(F.xxhash64(*rules.columns))).first()[0]


def _collect_cells_to_map() -> Column:
    """Aggregate one row's cells into a map, bounded in size by its rule's column list."""
    entry = F.when(F.isnotnull("column_name"), F.struct("column_name", "column_value"))
    return F.map_from_entries(F.collect_list(entry))


def run_dimension_sync(
    spark: SparkSession,
    changes_path: str,
    routes: str,
    output: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Sync the dimension tables from the change feed and return their cells.

    Rules are reloaded before every batch and apply retroactively: a table with a
    new or modified rule is rebuilt, and a table without a rule is no longer returned.
    """
    store = DimensionStore(spark, output)
    process_batch = partial(store.upsert, routes=routes, archive=changes_path)
    run_batches(store.stream(changes_path, routes, pace), output, process_batch, pace)
    return store.cells()


def dim_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored value of every column of every routed dimension row."""
    inputs = DB_CHANGES.path(data_dir), ROUTE_CHANGES.path(data_dir)
    return run_dimension_sync(spark, *inputs, create_scratch_dir(spark))
