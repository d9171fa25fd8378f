"""Sensor readings: ``sensor_id``, event time ``ts`` in epoch seconds, and level ``vc``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirhouse.sources.feeds import SENSOR_READINGS
from weirhouse.streaming.runner import Pace

SENSOR_KEY = ("sensor_id",)
ARRIVAL_ORDER = ("seq",)

_COMPLETE_READING_FILTER = "sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL"


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings with non-null required fields, without deduplicating or normalizing IDs."""
    return SENSOR_READINGS.load(spark, data_dir).filter(_COMPLETE_READING_FILTER)


def stream_readings(spark: SparkSession, readings: str, pace: Pace) -> DataFrame:
    """Stream readings with non-null required fields."""
    return SENSOR_READINGS.stream(spark, readings, pace).filter(
        _COMPLETE_READING_FILTER
    )
