"""Parquet input tables and their explicit schemas.

Each record in a *feed* has a unique ``seq``, assigned in arrival order, and an
ingestion timestamp, ``arrived_at``. Delivery is at-least-once: a redelivered
record gets a new ``seq``.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weirhouse.storage import SharedPath
from weirhouse.streaming.runner import Pace

_FEED_BASE_SCHEMA = "seq bigint, arrived_at timestamp"


@dataclass(frozen=True)
class InputTable:
    """Definition of an input table stored as a single Parquet file or a directory of files."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return this table's path under the input root ``data_dir``."""
        return posixpath.join(data_dir, f"{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from the input root ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path`` as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(path)

    def stream(self, spark: SparkSession, path: str, pace: Pace) -> DataFrame:
        """Read the table at ``path`` as a streaming file source."""
        if SharedPath(spark, path).is_file():
            # The file source monitors directories and globs, so wrap a single file name in a glob.
            parent_dir, file_name = posixpath.split(path)
            path = posixpath.join(parent_dir, f"{{{file_name}}}")
        return pace.limit(spark.readStream.schema(self.schema)).parquet(path)


APP_LOG = InputTable(
    "app_log", f"{_FEED_BASE_SCHEMA}, shard int, msg_key string, body string"
)
DB_CHANGES = InputTable("db_changes", f"{_FEED_BASE_SCHEMA}, shard int, body string")
ROW_CHANGES = InputTable("row_changes", f"{_FEED_BASE_SCHEMA}, body string")
ROUTE_CHANGES = InputTable("route_changes", f"{_FEED_BASE_SCHEMA}, body string")
SENSOR_READINGS = InputTable(
    "sensor_readings", f"{_FEED_BASE_SCHEMA}, sensor_id string, ts bigint, vc int"
)
SENSOR_CHECKS = InputTable(
    "sensor_checks", f"{_FEED_BASE_SCHEMA}, sensor_id string, ts bigint, check_vc int"
)
SENSOR_LINES = InputTable("sensor_lines", f"{_FEED_BASE_SCHEMA}, line string")
SENSOR_THRESHOLDS = InputTable("sensor_thresholds", f"{_FEED_BASE_SCHEMA}, line string")
TOPIC_LOG = InputTable(
    "topic_log",
    f"{_FEED_BASE_SCHEMA}, shard int, shard_offset bigint, kind string, txn_id bigint,"
    " msg_key string, body string",
)
TOPIC_POSITIONS = InputTable(
    "topic_positions",
    f"{_FEED_BASE_SCHEMA}, group_id string, shard int, next_offset bigint",
)

BASE_DIC = InputTable(
    "base_dic",
    "dic_code string, dic_name string, parent_code string,"
    " create_time timestamp, operate_time timestamp",
)
KEYWORD_DICT = InputTable("keyword_dict", "word string")
FLOW_RATINGS = InputTable("flow_ratings", "level bigint, flow int")
BEHAVIOR_LINES = InputTable("behavior_lines", "file_name string, line string")
SEGY_FILES = InputTable("segy_files", "file_name string, content binary")
CONVERSATIONS = InputTable("conversations", "text string")
