"""Seismic archive jobs. Corrupt files are reported and never fail a job."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.sources.feeds import SEGY_FILES
from weirhouse.sources.segy import (
    BLOCK_BYTES,
    FILE_FIELDS,
    SampleColumns,
    SegyFolder,
    read_traces_from_contents,
)
from weirhouse.storage import SnapshotTable, run_in_parallel, materialize


def report_archive(spark: SparkSession, input_path: str) -> DataFrame:
    """Return each file's text header, geometry, trace and gather counts, and status."""
    catalog = SegyFolder(spark, input_path).catalog()
    return catalog.select(
        "file_name",
        "file_bytes",
        "status",
        "text_header",
        *FILE_FIELDS,
        "traces",
        "gathers",
    )


def run_conversion(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Convert a directory of SEG-Y files to the ``traces`` table and return it.

    Files that cannot be converted are recorded in the ``rejected`` table with a reason.
    """
    archive = SegyFolder(spark, input_path)
    catalog = materialize(archive.catalog().drop("text_header"))
    traces = archive.traces(catalog, block_bytes=block_bytes)
    rejected = catalog.filter("status != 'ok'").selectExpr(
        "file_name", "status AS reason"
    )
    stored_traces, _ = run_in_parallel(
        spark,
        lambda: SnapshotTable(spark, f"{output_path}/traces").replace(traces),
        lambda: SnapshotTable(spark, f"{output_path}/rejected").replace(rejected),
    )
    return stored_traces


def _compute_amplitude_stats(samples: np.ndarray) -> dict[str, np.ndarray]:
    is_finite = np.isfinite(samples)
    magnitudes = np.where(is_finite, np.abs(samples), 0.0)
    return {
        "is_dead": (samples == 0).all(axis=1),
        "finite_samples": is_finite.sum(axis=1),
        "energy": np.square(magnitudes).sum(axis=1),
        "peak": magnitudes.max(axis=1),
    }


# Summarizes each trace during decoding, so raw samples never leave the task.
AMPLITUDE_STATS = SampleColumns(
    "is_dead boolean, finite_samples bigint, energy double, peak double",
    _compute_amplitude_stats,
)


def compute_gather_quality(traces: DataFrame) -> DataFrame:
    """Compute total and dead trace counts, RMS amplitude and peak amplitude per gather.

    Expects traces decoded with ``AMPLITUDE_STATS``. Amplitudes use only finite samples
    and are null if there are none.
    """
    finite_count = F.sum("finite_samples")
    return traces.groupBy("file_name", "field_record_number_id").agg(
        F.count("*").alias("trace_count"),
        F.count_if("is_dead").alias("dead_count"),
        F.sqrt(F.try_divide(F.sum("energy"), finite_count)).alias("rms_amplitude"),
        F.when(finite_count > 0, F.max("peak")).alias("peak_amplitude"),
    )


def report_gathers(spark: SparkSession, input_path: str) -> DataFrame:
    """Run :func:`compute_gather_quality` on the valid files in a directory."""
    archive = SegyFolder(spark, input_path)
    return compute_gather_quality(archive.traces(archive.catalog(), AMPLITUDE_STATS))


def segy_gather_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amplitude stats and dead trace counts per gather from a table of file contents."""
    return compute_gather_quality(
        read_traces_from_contents(SEGY_FILES.load(spark, data_dir), AMPLITUDE_STATS)
    )
