"""Sensor feed ingestion: parsing, transformation, routing and unions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.resources import map_with_resource
from weirhouse.operators.routing import (
    first_match,
    flat_map,
    union_feeds,
    assign_routes,
)
from weirhouse.sources.feeds import (
    FLOW_RATINGS,
    SENSOR_CHECKS,
    SENSOR_LINES,
    SENSOR_READINGS,
)
from weirhouse.sources.lines import parse_delimited
from weirhouse.storage import run_in_parallel, create_scratch_dir
from weirhouse.streaming.runner import (
    CATCH_UP,
    MicroBatch,
    Pace,
    run_batches,
    run_to_files,
)
from weirhouse.streaming.tables import AppendTable

READING_FIELDS = {"sensor_id": "string", "ts": "bigint", "vc": "int"}

# The rating curve is serialized with each task, so larger curves are rejected.
_MAX_RATING_POINTS = 1_000_000


def run_line_parsing(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Parse ``id,ts,vc`` lines into ``readings`` and write malformed lines as is to ``rejects``.

    Returns the parse result for every line.
    """
    readings_table = AppendTable(spark, f"{output_path}/readings")
    rejects_table = AppendTable(spark, f"{output_path}/rejects")

    def process_batch(batch: MicroBatch) -> None:
        parsed = batch.share(
            parse_delimited(batch.rows, READING_FIELDS, drop_trailing_empty=True)
        )
        run_in_parallel(
            spark,
            lambda: readings_table.write(
                parsed.where("status = 'ok'").drop("line"), batch.id
            ),
            lambda: rejects_table.write(
                parsed.where("status != 'ok'").drop(*READING_FIELDS), batch.id
            ),
        )

    run_batches(
        SENSOR_LINES.stream(spark, input_path, pace), output_path, process_batch, pace
    )
    parse_results = readings_table.read().unionByName(
        rejects_table.read(), allowMissingColumns=True
    )
    return parse_results.select("seq", "status", *READING_FIELDS)


def sensor_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed reading or rejection reason for each raw line."""
    return run_line_parsing(
        spark, SENSOR_LINES.path(data_dir), create_scratch_dir(spark)
    )


def offset_levels(
    readings: DataFrame, sensor_id: str, offset: int, output_col: str
) -> DataFrame:
    """Filter to one sensor and add ``offset`` to its level using 64-bit arithmetic."""
    level = (F.col("vc").cast("bigint") + offset).alias(output_col)
    return readings.where(F.col("sensor_id") == sensor_id).select(
        "seq", "sensor_id", "ts", level
    )


def sensor_filter_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of sensor s1 with the level incremented by one."""
    return offset_levels(SENSOR_READINGS.load(spark, data_dir), "s1", 1, "vc_plus_one")


def sensor_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each s1 reading's level and each s2 reading's timestamp and level as strings."""
    sensor = F.col("sensor_id")
    time = F.col("ts").cast("string")
    level = F.col("vc").cast("string")
    cases = [(sensor == "s1", [level]), (sensor == "s2", [time, level])]
    return flat_map(SENSOR_READINGS.load(spark, data_dir), cases).select(
        "seq", "pos", "emitted"
    )


def run_route_split(
    spark: SparkSession, readings_path: str, output_path: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Write each reading to the ``route`` partitions for its sensor and its level's parity."""
    parity = F.pmod("vc", F.lit(2))
    routed = assign_routes(
        SENSOR_READINGS.stream(spark, readings_path, pace).drop("arrived_at"),
        first_match(
            {sensor_id: F.col("sensor_id") == sensor_id for sensor_id in ("s1", "s2")},
            default="rest",
        ),
        first_match({"even": parity == 0, "odd": parity == 1}),
    )
    return run_to_files(routed, output_path, pace, partition_by=["route"])


def sensor_split_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reading and matching route."""
    return run_route_split(
        spark, SENSOR_READINGS.path(data_dir), create_scratch_dir(spark)
    )


def stream_readings_and_checks(
    spark: SparkSession, readings_path: str, checks_path: str, pace: Pace
) -> DataFrame:
    """Union readings and control measurements into one stream, tagged by source in ``feed``."""
    return union_feeds(
        {
            "reading": SENSOR_READINGS.stream(spark, readings_path, pace),
            "check": SENSOR_CHECKS.stream(spark, checks_path, pace).withColumnRenamed(
                "check_vc", "vc"
            ),
        }
    )


def run_feed_union(
    spark: SparkSession,
    readings_path: str,
    checks_path: str,
    output_path: str,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append both feeds to one table and return it."""
    combined = stream_readings_and_checks(spark, readings_path, checks_path, pace)
    levels = combined.selectExpr(
        "feed", "sensor_id", "ts", "CAST(vc AS string) AS level_text"
    )
    return run_to_files(levels, output_path, pace)


def sensor_feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings and control measurements in one schema, keeping duplicates and nulls."""
    input_paths = SENSOR_READINGS.path(data_dir), SENSOR_CHECKS.path(data_dir)
    return run_feed_union(spark, *input_paths, create_scratch_dir(spark))


@contextmanager
def _open_rating_curve(
    points: pa.Table,
) -> Iterator[Callable[[np.ndarray], np.ndarray]]:
    """Yield a piecewise linear interpolator over the rating points, extrapolating at both ends."""
    levels, flows = (
        column.to_numpy().astype(float) for column in points.sort_by("level").columns
    )
    slopes = np.diff(flows) / np.diff(levels)

    def interpolate_flow(level: np.ndarray) -> np.ndarray:
        if not len(slopes):
            return np.full(len(level), np.nan)
        segment = np.clip(levels.searchsorted(level, "right") - 1, 0, len(slopes) - 1)
        return np.maximum(
            flows[segment] + slopes[segment] * (level - levels[segment]), 0
        )

    yield interpolate_flow


def _append_flow_column(
    flow_at: Callable[[np.ndarray], np.ndarray], readings: pa.RecordBatch
) -> pa.RecordBatch:
    flows = flow_at(readings["vc"].to_numpy(zero_copy_only=False))
    return readings.append_column("flow", pa.array(flows, from_pandas=True))


def with_flow(readings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add a ``flow`` column derived from level ``vc``, using a rating curve built once per task.

    Negative flows are clamped to 0. Flow is null only if the level is null or the
    curve has fewer than two rating points.
    """
    points = (
        ratings.select("level", "flow").dropna().limit(_MAX_RATING_POINTS + 1).toArrow()
    )
    if len(points) > _MAX_RATING_POINTS:
        raise ValueError(f"a rating curve may have {_MAX_RATING_POINTS} points at most")
    schema = f"{readings.schema.toDDL()}, flow double"
    return map_with_resource(
        readings, partial(_open_rating_curve, points), _append_flow_column, schema
    )


def rated_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow in liters per second for every sensor reading."""
    readings = SENSOR_READINGS.load(spark, data_dir).drop("arrived_at")
    return with_flow(readings, FLOW_RATINGS.load(spark, data_dir))
