"""Decode and validate the JSON clickstream logs sent by the shop's apps."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.json import with_json_object
from weirhouse.functions.times import epoch_seconds_to_date, millis_to_seconds
from weirhouse.operators.sizing import repartition_small_input

# Device ID, user ID, client-reported new-visitor flag, area, brand, channel, model, OS and app version.
COMMON_FIELDS = ("mid", "uid", "is_new", "ar", "ba", "ch", "md", "os", "vc")
PAGE_FIELDS = ("page_id", "last_page_id", "item", "item_type", "during_time")
START_FIELDS = ("entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")

ERROR_SCHEMA = "error_code bigint, msg string"
DISPLAY_SCHEMA = "display_type string, item string, item_type string, pos_id bigint"
ACTION_SCHEMA = "action_id string, item string, item_type string, ts bigint"

# Keep these nested fields as raw JSON so that bad content cannot invalidate the rest of the log.
_NESTED_FIELD_TYPES = {
    "err": "string",
    "displays": "array<string>",
    "actions": "array<string>",
}
_INTEGER_FIELDS = {
    "during_time",
    "loading_time",
    "open_ad_id",
    "open_ad_ms",
    "open_ad_skip_ms",
}
_REQUIRED_FIELDS = {"mid", "last_page_id", "entry"}

ALL_FIELDS = (*COMMON_FIELDS, *PAGE_FIELDS, *START_FIELDS, *_NESTED_FIELD_TYPES)

_INVALID_REASON = """
    CASE WHEN log IS NULL THEN 'not_object'
         WHEN log.common.mid IS NULL THEN 'no_mid'
         WHEN log.ts IS NULL THEN 'bad_ts'
         WHEN log.start IS NULL AND log.page IS NULL THEN 'no_content'
    END
"""


def _build_log_schema(fields: Collection[str]) -> str:
    def build_struct_ddl(names: Sequence[str]) -> str:
        selected_names = [
            name for name in names if name in fields or name in _REQUIRED_FIELDS
        ]
        field_defs = (
            f"{name} {'bigint' if name in _INTEGER_FIELDS else 'string'}"
            for name in selected_names
        )
        return f"struct<{', '.join(field_defs)}>"

    column_defs = [
        f"common {build_struct_ddl(COMMON_FIELDS)}",
        f"page {build_struct_ddl(PAGE_FIELDS)}",
        f"start {build_struct_ddl(START_FIELDS)}",
    ]
    column_defs += [
        f"{name} {data_type}"
        for name, data_type in _NESTED_FIELD_TYPES.items()
        if name in fields
    ]
    return ", ".join([*column_defs, "ts bigint"])


def decode_logs(
    records_df: DataFrame, fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Parse each record with a non-null ``body`` into a flat, typed row.

    Every row has ``seq``, ``mid``, ``ts`` in epoch milliseconds, its UTC date
    ``date_id``, and ``is_launch``. Optional fields are parsed only if listed in ``fields``.
    ``fault`` holds the validation failure reason and is null for valid logs; only
    invalid logs retain their ``body``.
    """
    payloads_df = repartition_small_input(
        records_df.select("seq", "body").filter("body IS NOT NULL")
    )
    return (
        with_json_object(
            payloads_df,
            "body",
            _build_log_schema(fields),
            "log",
            raw=[*_NESTED_FIELD_TYPES],
        )
        .withColumn("fault", F.expr(_INVALID_REASON))
        .selectExpr(
            "seq",
            "fault",
            "IF(fault IS NULL, NULL, body) AS body",
            "log.ts",
            "log.common.*",
            "log.page.*",
            "log.start IS NOT NULL AS is_launch",
            "log.start.*",
            *(f"log.{name}" for name in _NESTED_FIELD_TYPES if name in fields),
        )
        .withColumn("date_id", epoch_seconds_to_date(millis_to_seconds("ts")))
    )


def filter_valid_logs(logs_df: DataFrame) -> DataFrame:
    """Return the decoded logs that have a device ID, a timestamp, and a launch or page event."""
    return logs_df.filter("fault IS NULL").drop("fault", "body")


def filter_invalid_logs(logs_df: DataFrame) -> DataFrame:
    """Return the raw body and failure ``reason`` of each invalid log."""
    return logs_df.filter("fault IS NOT NULL").selectExpr(
        "seq", "fault AS reason", "body"
    )


def filter_page_views(valid_df: DataFrame) -> DataFrame:
    """Return valid logs excluding app launches. ``is_entry`` marks the first page of a visit."""
    return (
        valid_df.filter("NOT is_launch")
        .drop("is_launch", *START_FIELDS)
        .withColumn("is_entry", F.col("last_page_id").isNull())
    )


def decode_page_views(records_df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Decode page views from raw records, leaving client-reported flags uncorrected."""
    return filter_page_views(filter_valid_logs(decode_logs(records_df, fields)))
