"""Read SEG-Y seismic files from a directory or from a DataFrame of file contents.

A file is big-endian: 3,200 bytes of EBCDIC text, a 400-byte binary header, and
then fixed-length traces, each a 240-byte header and its samples. Spark derives
each file's layout from its header and splits it into blocks of whole traces.
Blocks are decoded independently, so even a single file is processed in parallel.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.sizing import task_count
from weirhouse.storage import SharedPath, materialize, create_scratch_dir

TEXT_BYTES = 3_200
FILE_HEADER_BYTES = 3_600
TRACE_HEADER_BYTES = 240
BLOCK_BYTES = 8 * 1024 * 1024

# The signed integer fields of the SEG-Y headers, as (zero-based offset, size in bytes).
FILE_FIELDS = {
    "job_id": (3200, 4),
    "line_no": (3204, 4),
    "reel_no": (3208, 4),
    "data_traces": (3212, 2),
    "aux_traces": (3214, 2),
    "sample_interval": (3216, 2),
    "original_interval": (3218, 2),
    "samples": (3220, 2),
    "original_samples": (3222, 2),
    "format_code": (3224, 2),
}
TRACE_FIELDS = {
    "trace_id": (4, 4),
    "field_record_number_id": (8, 4),
    "dist_srg": (36, 4),
    "src_x": (72, 4),
    "src_y": (76, 4),
    "si": (116, 2),
    "iline_id": (188, 4),
    "xline_id": (192, 4),
}
# Sample dtype for each format code: IBM float, int32, int16, IEEE float, int8.
SAMPLE_TYPES = {1: ">u4", 2: ">i4", 3: ">i2", 5: ">f4", 8: "i1"}
IBM_FLOAT = 1

# Code page IBM1047, as the JVM defines it, is code page 037 with these byte pairs swapped.
_IBM1047_SWAPS = ((0x15, 0x25), (0x5F, 0xB0), (0xAD, 0xBA), (0xBB, 0xBD))

_LISTING_SCHEMA = "file_name string, file_bytes bigint"
_TASK_BYTES = 128 * 1024 * 1024
_LISTING_PAGE = 50_000
_FILES_PER_TASK = 2_000


@dataclass(frozen=True)
class SampleColumns:
    """Output columns derived from samples: ``compute`` maps a traces-by-samples matrix to them."""

    schema: str
    compute: Callable[[np.ndarray], dict[str, pa.Array | np.ndarray]]


def _to_list_columns(samples: np.ndarray) -> dict[str, pa.Array]:
    offsets = np.arange(0, samples.size + 1, samples.shape[1], dtype=np.int32)
    return {"trace_data": pa.ListArray.from_arrays(offsets, samples.ravel())}


ALL_SAMPLES = SampleColumns("trace_data array<double>", _to_list_columns)


def parse_file_headers(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``header`` bytes with its ``status``, header fields and counts.

    The status is the first match among ``short``, ``bad_format``, ``bad_samples``,
    ``truncated`` and ``ok``. Requires the file length in a ``file_bytes`` column.
    """
    header = F.when(F.col("file_bytes") >= FILE_HEADER_BYTES, F.col("header"))
    sample_size_cases = " ".join(
        f"WHEN {c} THEN {np.dtype(t).itemsize}" for c, t in SAMPLE_TYPES.items()
    )
    body_bytes_sql = f"(file_bytes - {FILE_HEADER_BYTES})"
    return (
        files_df.withColumn("header", header)
        .withColumn("text_header", _decode_ebcdic(F.substring("header", 1, TEXT_BYTES)))
        .selectExpr(
            "*",
            *(
                f"{_build_signed_int_sql(*spec)} AS {name}"
                for name, spec in FILE_FIELDS.items()
            ),
        )
        .selectExpr(
            "*",
            f"{TRACE_HEADER_BYTES} + samples * CASE format_code {sample_size_cases} END AS trace_bytes",
            f"""CASE WHEN header IS NULL THEN 'short'
                     WHEN trace_bytes IS NULL THEN 'bad_format'
                     WHEN samples < 1 THEN 'bad_samples'
                     WHEN {body_bytes_sql} % trace_bytes > 0 THEN 'truncated' ELSE 'ok' END AS status""",
            f"IF(samples > 0, {body_bytes_sql} DIV trace_bytes, NULL) AS traces",
            "IF(data_traces + aux_traces > 0, traces DIV (data_traces + aux_traces), NULL) gathers",
        )
        .drop("header")
    )


def _build_signed_int_sql(offset: int, size: int) -> str:
    """Build SQL that reads a big-endian two's complement integer from ``header``."""
    unsigned = f"bigint(conv(hex(substring(header, {offset + 1}, {size})), 16, 10))"
    sign_bit = 1 << (8 * size - 1)
    return f"int(({unsigned} ^ {sign_bit}) - {sign_bit})"


def _decode_ebcdic(raw: Column) -> Column:
    """Decode EBCDIC by reading bytes as Latin-1 and translating, as Spark has no EBCDIC charset."""
    characters = list(bytes(range(256)).decode("cp037"))
    for first, second in _IBM1047_SWAPS:
        characters[first], characters[second] = characters[second], characters[first]
    # Skip byte 0: it maps to itself, and translating to it would delete the character.
    latin1_chars = bytes(range(1, 256)).decode("latin-1")
    return F.translate(
        F.decode(raw, "ISO-8859-1"), latin1_chars, "".join(characters[1:])
    )


def read_traces_from_contents(
    files_df: DataFrame,
    sample_columns: SampleColumns = ALL_SAMPLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per trace of the valid files, given ``file_name`` and ``content`` columns."""
    headers_df = files_df.selectExpr(
        "*",
        "bigint(length(content)) AS file_bytes",
        f"substring(content, 1, {FILE_HEADER_BYTES}) AS header",
    )
    blocks_df = _split_into_blocks(parse_file_headers(headers_df), block_bytes)
    raw = F.expr("substring(content, int(block_start) + 1, int(block_length))")
    return decode_traces(blocks_df.withColumn("raw", raw), sample_columns)


def _split_into_blocks(catalog_df: DataFrame, block_bytes: int) -> DataFrame:
    traces_per_block_sql = f"greatest({block_bytes} DIV trace_bytes, 1)"
    return (
        catalog_df.filter("status = 'ok' AND traces > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0, traces - 1, {traces_per_block_sql})) AS first_trace",
        )
        .selectExpr(
            "*",
            f"{FILE_HEADER_BYTES} + first_trace * trace_bytes AS block_start",
            f"least({traces_per_block_sql}, traces - first_trace) * trace_bytes AS block_length",
        )
    )


def decode_traces(
    blocks_df: DataFrame, sample_columns: SampleColumns = ALL_SAMPLES
) -> DataFrame:
    """Decode ``raw`` blocks of whole traces, numbering the traces from ``first_trace``.

    Also requires the ``file_name``, ``samples`` and ``format_code`` columns.
    """
    return _decode(blocks_df, ["raw"], lambda block: block["raw"], sample_columns)


def _decode(
    blocks_df: DataFrame,
    source_cols: list[str],
    read_block: Callable[[dict], bytes],
    sample_columns: SampleColumns,
) -> DataFrame:
    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield _decode_block(block, read_block(block), sample_columns)

    header_schema = ", ".join(f"{name} int" for name in TRACE_FIELDS)
    input_df = blocks_df.select(
        "file_name", "first_trace", "samples", "format_code", *source_cols
    )
    return input_df.mapInArrow(
        decode_partition,
        f"file_name string, trace_no bigint, {header_schema}, {sample_columns.schema}",
    )


def _decode_block(
    block: dict, raw: bytes, sample_columns: SampleColumns
) -> pa.RecordBatch:
    layout = {
        name: (f">i{size}", offset) for name, (offset, size) in TRACE_FIELDS.items()
    }
    samples_dtype = (SAMPLE_TYPES[block["format_code"]], (block["samples"],))
    traces = np.frombuffer(
        raw, np.dtype({**layout, "samples": (samples_dtype, TRACE_HEADER_BYTES)})
    )
    if block["format_code"] == IBM_FLOAT:
        samples = _decode_ibm_floats(traces["samples"])
    else:
        with np.errstate(invalid="ignore"):
            samples = traces["samples"].astype(np.float64)
    return pa.record_batch(
        {
            "file_name": pa.repeat(block["file_name"], len(traces)),
            "trace_no": block["first_trace"] + np.arange(len(traces), dtype=np.int64),
            **{name: traces[name].astype(np.int32) for name in TRACE_FIELDS},
            **sample_columns.compute(samples),
        }
    )


def _decode_ibm_floats(words: np.ndarray) -> np.ndarray:
    """Convert IBM floats (sign, 7-bit exponent, 24-bit mantissa) to doubles losslessly."""
    mantissa = (words & 0xFFFFFF).astype(np.int32)
    exponent = (words >> 24 & 0x7F).astype(np.int32)
    signed_mantissa = np.where(words >> 31, -mantissa, mantissa)
    return np.ldexp(signed_mantissa.astype(np.float64), 4 * (exponent - 70))


class SegyFolder:
    """Reader for all files under a directory, on any file system that Arrow supports.

    As in Spark's own readers, names that begin with ``.`` or ``_`` are skipped.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._filesystem, self._root = resolve_arrow_filesystem(spark, path)
        self._files, self._totals = self._list(path)

    def catalog(self) -> DataFrame:
        """Return one row per file, parsed by :func:`parse_file_headers`. Only headers are read."""
        read_range = self._range_reader()

        def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                headers = [
                    read_range(name, 0, FILE_HEADER_BYTES)
                    for name in batch[0].to_pylist()
                ]
                yield batch.append_column("header", pa.array(headers, pa.binary()))

        files_df = self._files.repartition(self._tasks(0))
        return parse_file_headers(
            files_df.mapInArrow(read_headers, f"{_LISTING_SCHEMA}, header binary")
        )

    def traces(
        self,
        catalog_df: DataFrame,
        sample_columns: SampleColumns = ALL_SAMPLES,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return one row per trace of the valid files. Only block metadata is shuffled."""
        read_range = self._range_reader()
        blocks_df = _split_into_blocks(catalog_df, block_bytes).repartition(
            self._tasks(self._totals["bytes"] or 0)
        )

        def read_block(block: dict) -> bytes:
            raw = read_range(
                block["file_name"], block["block_start"], block["block_length"]
            )
            if len(raw) < block["block_length"]:
                raise OSError(f"{block['file_name']} has shrunk since it was listed")
            return raw

        return _decode(
            blocks_df, ["block_start", "block_length"], read_block, sample_columns
        )

    def _list(self, path: str) -> tuple[DataFrame, dict]:
        """Stage the top-level listing page by page, then list subdirectories on the executors."""
        filesystem, root = self._filesystem, self._root

        def walk_subdirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for subdir in batch["file_name"].to_pylist():
                    yield _list_entries(filesystem, root, subdir)

        listing_path = f"{create_scratch_dir(self.spark)}/listing"
        num_subdirs = 0
        children = SharedPath(self.spark, path).children()
        is_full_page = True
        while is_full_page:
            entries = [*islice(children, _LISTING_PAGE)]
            page = pa.table(_filter_visible_entries(entries))
            is_full_page = len(entries) == _LISTING_PAGE
            self.spark.createDataFrame(page).coalesce(1).write.mode("append").parquet(
                listing_path
            )
            num_subdirs += page["file_bytes"].null_count
        entries_df = self.spark.read.schema(_LISTING_SCHEMA).parquet(listing_path)
        if num_subdirs:
            num_partitions = min(num_subdirs, task_count(self.spark))
            subdirs_df = entries_df.filter("file_bytes IS NULL").repartition(
                num_partitions
            )
            entries_df = materialize(
                entries_df.union(subdirs_df.mapInArrow(walk_subdirs, _LISTING_SCHEMA))
            )
        files_df = entries_df.filter("file_bytes IS NOT NULL")
        return (
            files_df,
            files_df.selectExpr("count(*) files", "sum(file_bytes) bytes")
            .first()
            .asDict(),
        )

    def _tasks(self, bytes_to_read: int) -> int:
        num_tasks = (
            bytes_to_read // _TASK_BYTES + self._totals["files"] // _FILES_PER_TASK
        )
        return max(num_tasks, self.spark.sparkContext.defaultParallelism)

    def _range_reader(self) -> Callable[[str, int, int], bytes]:
        filesystem, root = self._filesystem, self._root

        def read_range(name: str, start: int, length: int) -> bytes:
            with filesystem.open_input_file(f"{root}/{name}") as file:
                return file.read_at(length, start)

        return read_range


def _list_entries(
    filesystem: arrow_fs.FileSystem, root: str, subdir: str
) -> pa.RecordBatch:
    """Recursively list the visible entries under a subdirectory, relative to ``root``."""
    entries = filesystem.get_file_info(
        arrow_fs.FileSelector(f"{root}/{subdir}", recursive=True)
    )
    return _filter_visible_entries(
        (posixpath.relpath(e.path, root), e.size if e.is_file else None)
        for e in entries
    )


def _filter_visible_entries(
    entries: Iterable[tuple[str, int | None]],
) -> pa.RecordBatch:
    """Return the names and sizes of non-hidden entries. Directories have a null size."""
    sizes = {
        name: size
        for name, size in entries
        if not any(part.startswith((".", "_")) for part in name.split("/"))
    }
    columns = [
        pa.array(list(sizes), pa.string()),
        pa.array(list(sizes.values()), pa.int64()),
    ]
    return pa.record_batch(columns, names=["file_name", "file_bytes"])


def resolve_arrow_filesystem(
    spark: SparkSession, location: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a location as Spark would, and return its Arrow file system and path."""
    return arrow_fs.FileSystem.from_uri(
        SharedPath(spark, location).uri().replace("s3a:", "s3:", 1)
    )
