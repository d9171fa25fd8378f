"""Normalize change data capture (CDC) feeds to a common schema.

A *change* has ``seq``, ``database``, ``table``, ``type``, ``ts`` in epoch
seconds, and two string maps: ``data`` (the row) and ``old`` (the previous values
of the columns that an update changed). Numbers retain their full source precision.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.json import decode_json_table
from weirhouse.functions.times import millis_to_seconds
from weirhouse.operators.sizing import repartition_small_input
from weirhouse.operators.totals import latest_per_key

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
BOOTSTRAP = "bootstrap-insert"
UPSERT_TYPES = (INSERT, UPDATE, BOOTSTRAP)

# Operation codes in a before/after row image feed: snapshot read, create, update, delete.
_CHANGE_TYPE_BY_OP = {"r": BOOTSTRAP, "c": INSERT, "u": UPDATE, "d": DELETE}

_ROW_TYPE = "map<string, string>"
_CHANGE_SCHEMA = f"database string, table string, type string, ts bigint, data {_ROW_TYPE}, old {_ROW_TYPE}"
_IMAGE_SCHEMA = f"op string, before {_ROW_TYPE}, after {_ROW_TYPE}, source struct<db string, table string>, ts_ms bigint"


def decode_changes(
    records_df: DataFrame, tables: Sequence[str] | None = None
) -> DataFrame:
    """Decode a feed whose ``body`` matches the change schema, optionally filtering to ``tables``.

    Malformed bodies and messages without a ``data`` object are skipped.
    """
    payloads_df = records_df.select("seq", "body")
    if tables is not None:
        # Prefilter by substring: most records are for other tables, and parsing costs far more.
        # Keep bodies with a backslash, since only an escaped table name could be missed.
        may_match = F.col("body").contains("\\")
        for table in tables:
            may_match |= F.col("body").contains(f'"{table}"')
        payloads_df = payloads_df.filter(may_match)
    changes_df = decode_json_table(
        repartition_small_input(payloads_df), "body", _CHANGE_SCHEMA
    )
    changes_df = changes_df.filter("data IS NOT NULL")
    return (
        changes_df
        if tables is None
        else changes_df.filter(F.col("table").isin(*tables))
    )


def decode_row_images(records_df: DataFrame, primary_key: str) -> DataFrame:
    """Decode a feed of before/after row images into changes.

    Malformed bodies, unknown operations and rows with a null ``primary_key`` are skipped.
    """
    images_df = decode_json_table(
        records_df.select("seq", "body"), "body", _IMAGE_SCHEMA
    )
    type_by_op = F.create_map(
        *(F.lit(item) for pair in _CHANGE_TYPE_BY_OP.items() for item in pair)
    )
    before, after = F.col("before"), F.col("after")
    old_values = F.map_zip_with(
        F.coalesce(before, F.create_map().cast(_ROW_TYPE)),
        after,
        lambda _, old_value, __: old_value,
    )
    changed_old_values = F.map_filter(
        old_values, lambda column, old_value: ~old_value.eqNullSafe(after[column])
    )
    changes_df = images_df.select(
        "seq",
        F.col("source.db").alias("database"),
        F.col("source.table"),
        type_by_op[F.col("op")].alias("type"),
        millis_to_seconds("ts_ms").alias("ts"),
        F.when(F.col("op") == "d", before).otherwise(after).alias("data"),
        F.when(F.col("op") == "u", changed_old_values).alias("old"),
    )
    return changes_df.filter(F.col("type").isNotNull() & data(primary_key).isNotNull())


def data(column: str) -> Column:
    """Return a column of the changed row as a string."""
    return F.col("data")[column]


def old(column: str) -> Column:
    """Return a column's previous value, or null if the change did not modify it."""
    return F.col("old")[column]


def select_changes(
    changes_df: DataFrame,
    table: str,
    *change_types: str,
    database: str | None = None,
    having: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one table's changes, optionally filtered by ``change_types`` and ``database``.

    ``having`` maps column names to the values that the changed row must have.
    """
    condition = F.col("table") == table
    if change_types:
        condition &= F.col("type").isin(*change_types)
    if database is not None:
        condition &= F.col("database") == database
    for column, value in (having or {}).items():
        condition &= data(column) == value
    return changes_df.filter(condition)


def get_latest_changes(
    changes_df: DataFrame, key: str = "id", within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change by arrival order for each non-null ``key``, including deletes."""
    keyed_df = changes_df.withColumn("_key", data(key)).filter("_key IS NOT NULL")
    return latest_per_key(keyed_df, [*within, "_key"], "seq").drop("_key")
