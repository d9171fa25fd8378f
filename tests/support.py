"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.sources.feeds import InputTable

ARRIVAL_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)
# Disable auto-broadcast and use enough shuffle partitions that a moderately common key is skewed.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows read by its file scans."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    scans = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def to_arrow_table(schema: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame that has size statistics, like a file-based source."""
    return spark.createDataFrame(to_arrow_table(schema, rows))


def _normalize_value(value: Any) -> Any:
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows: DataFrame | Iterable[Sequence[Any]]) -> Counter:
    """Convert rows to a multiset of normalized tuples."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence[Any]]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    missing = list((expected_rows - actual_rows).items())
    extra = list((actual_rows - expected_rows).items())
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}; {len(extra)} unexpected: {extra[:3]}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that the schema and rows match the DuckDB result, and return the row count."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert actual.dtypes == expected_dtypes
    assert_rows_equal(actual, zip(*(column.to_pylist() for column in expected.columns)))
    return expected.num_rows


class IncrementalFileWriter:
    """Write a table to a directory as a series of Parquet files, in arrival order."""

    def __init__(self, table: pa.Table, folder: Path, files: int) -> None:
        self.table = table.sort_by("seq") if "seq" in table.column_names else table
        self.folder = folder
        self.path = str(folder)
        self.files = files
        self.delivered = 0
        folder.mkdir(parents=True)

    def deliver(self, files: int = 1) -> None:
        rows_per_file = math.ceil(self.table.num_rows / self.files)
        for file_index in range(self.delivered, self.delivered + files):
            path = self.folder / f"part-{file_index}.parquet"
            pq.write_table(
                self.table.slice(file_index * rows_per_file, rows_per_file), path
            )
            # The file source orders files by modification time.
            os.utime(path, (1_700_000_000 + file_index,) * 2)
        self.delivered += files


def make_input_writer(
    input_table: InputTable, rows: Iterable[Sequence[Any]], data_dir: Path, files: int
) -> IncrementalFileWriter:
    """Create a writer for an input table in ``data_dir`` without writing any rows yet."""
    return IncrementalFileWriter(
        to_arrow_table(input_table.schema, rows),
        Path(input_table.path(str(data_dir))),
        files,
    )


def delivered(
    input_table: InputTable,
    rows: Sequence[Sequence[Any]],
    data_dir: Path,
    files: int = 1,
) -> str:
    """Write an input table to ``data_dir`` and return its path."""
    writer = make_input_writer(input_table, rows, data_dir, files)
    writer.deliver(files)
    return writer.path
