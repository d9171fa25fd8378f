"""Text file sources: line readers, strict delimited parsing, and date-partitioned archives."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions import with_optimizer_barrier
from weirhouse.functions.text import parse_strict_integer
from weirhouse.operators.sizing import input_bytes
from weirhouse.streaming.runner import Pace, run_stream

ROLL_BYTES = 1024 * 1024


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as one row per ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def stream_lines(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    """Stream the text files that arrive under ``path`` as one row per ``line``."""
    return pace.limit(spark.readStream).text(path).select(F.col("value").alias("line"))


def parse_delimited(
    lines_df: DataFrame,
    field_types: Mapping[str, str],
    drop_trailing_empty: bool = False,
) -> DataFrame:
    """Parse each comma-separated ``line`` into typed columns and add a ``status`` column.

    ``field_types`` maps names to ``string``, ``int`` or ``bigint``, in field order.
    The status is ``ok``, ``bad_field_count`` or ``bad_number``; unless it is ``ok``
    all fields are null. Unlike Spark's CSV reader, this does not trim or unquote
    values, and validation does not depend on which columns are selected later.
    """
    line = F.rtrim("line", F.lit(",")) if drop_trailing_empty else F.col("line")
    split_df = lines_df.withColumn(
        "_parts", with_optimizer_barrier(F.split(line, ",", len(field_types) + 1))
    )
    field_cols = [
        (
            part if data_type == "string" else parse_strict_integer(part, data_type)
        ).alias(name)
        for position, (name, data_type) in enumerate(field_types.items())
        for part in [F.get("_parts", position)]
    ]
    record_struct = F.when(F.size("_parts") == len(field_types), F.struct(*field_cols))
    parsed_df = split_df.withColumn("_record", with_optimizer_barrier(record_struct))

    record = F.col("_record")
    status = F.when(record.isNull(), "bad_field_count")
    for name, data_type in field_types.items():
        if data_type != "string":
            status = status.when(record[name].isNull(), "bad_number")
    validated_df = parsed_df.withColumn("status", status.otherwise("ok"))
    is_ok = F.col("status") == "ok"
    return validated_df.select(
        *lines_df.columns,
        "status",
        *(F.when(is_ok, record[name]).alias(name) for name in field_types),
    )


def parse_valid_lines(lines_df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Parse lines into typed columns, dropping those that do not match ``field_types``."""
    return (
        parse_delimited(lines_df.select("line"), field_types)
        .filter("status = 'ok'")
        .select(*field_types)
    )


def read_typed_csv(
    spark: SparkSession, path: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Read headerless, unquoted CSV files with a declared field order and types."""
    return parse_valid_lines(read_lines(spark, path), field_types)


def archive_lines(
    lines_df: DataFrame, output: str, pace: Pace, roll_bytes: int = ROLL_BYTES
) -> None:
    """Write a stream of ``dt`` and ``line`` as text files partitioned by ``dt``.

    Spark rolls files by record count only, so each task packs its lines into
    records of about ``roll_bytes`` and writes one file per record. Lines that are
    null or contain a line break cannot be stored as one line and are dropped.
    """

    def pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers_by_day: dict[str, bytearray] = defaultdict(bytearray)

        def flush_buffer(day: str) -> pa.RecordBatch:
            text = bytes(buffers_by_day.pop(day)[:-1])
            return pa.record_batch(
                {"dt": pa.array([day], pa.string()), "value": [text]}
            )

        for batch in batches:
            days = batch["dt"].dictionary_encode(null_encoding="encode")
            for day_index, day in enumerate(days.dictionary.to_pylist()):
                day_lines = batch["line"].filter(pc.equal(days.indices, day_index))
                text, end_offsets = day_lines.buffers()[2], np.cumsum(
                    pc.binary_length(day_lines).to_numpy()
                )
                start = 0
                while start < end_offsets[-1]:
                    last_index = end_offsets.searchsorted(
                        start + roll_bytes - len(buffers_by_day[day])
                    )
                    stop = end_offsets[min(last_index, len(end_offsets) - 1)]
                    buffers_by_day[day] += text[start:stop]
                    if len(buffers_by_day[day]) >= roll_bytes:
                        yield flush_buffer(day)
                    start = stop
        yield from map(flush_buffer, list(buffers_by_day))

    valid_df = lines_df.filter(~F.col("line").rlike("[\n\r]"))
    files_df = (
        valid_df.select(
            "dt", F.concat("line", F.lit("\n")).cast("binary").alias("line")
        )
        .mapInArrow(pack_lines, "dt string, value binary")
        .select("dt", F.col("value").cast("string"))
    )
    writer = files_df.writeStream.format("text").options(
        path=output, maxRecordsPerFile=1
    )
    run_stream(writer.partitionBy("dt"), output, pace)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's committed files as rows of ``dt`` and ``line``."""
    # Read whole files: they are small, and the line reader would strip a leading byte order mark.
    files_df = spark.read.schema("value string, dt string").text(path, wholetext=True)
    if input_bytes(files_df) == 0:
        return spark.createDataFrame([], "dt string, line string")
    split_df = files_df.select("dt", F.split("value", "\n").alias("lines"))
    return split_df.select(
        "dt", F.explode(F.slice("lines", 1, F.size("lines") - 1)).alias("line")
    )
