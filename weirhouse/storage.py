"""Scratch space and atomic writes on the cluster's shared file system."""

from __future__ import annotations

import copy
import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

_SCHEMA_FILE = "_schema.json"
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class SharedPath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def next_number(self, prefix: str) -> int:
        """Return the highest numeric suffix among children starting with ``prefix``, plus one."""
        if not self.exists():
            return 0
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        array_utils = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils")
        # Fetch the listing as one string, {path,path,...}, to avoid several JVM calls per child.
        children = array_utils.toString(
            file_util.stat2Paths(self._fs.listStatus(self._path))
        )
        suffixes = re.findall(rf"/{re.escape(prefix)}(?:\d+-)?(\d+)[,}}]", children)
        return max(map(int, suffixes), default=-1) + 1

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def make_temporary(self, scope: ExitStack | None) -> None:
        """Create this directory and delete it when ``scope`` (or, if None, the application) ends."""
        if self.exists():
            raise FileExistsError(self.uri())
        self.make_folder()
        if scope is None:
            self._fs.deleteOnExit(self._path)
        else:
            scope.callback(self._fs.delete, self._path, True)

    def rename(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.uri()}; is another job writing there?"
            )

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing a staging file and renaming it."""
        staging_path = copy.copy(self)
        staging_path._path = self._path.suffix(f".{uuid.uuid4().hex}")
        staging_path.write_text(text)
        staging_path.rename(self)

    def children(self) -> Iterator[tuple[str, int | None]]:
        """Yield each entry's name and size (None for directories) from a paginated listing."""
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            size = entry.getLen() if entry.isFile() else None
            yield entry.getPath().getName(), size

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` or else the application ends.
    """
    location = f"{_get_scratch_root(spark)}/weirhouse-{uuid.uuid4().hex}"
    SharedPath(spark, location).make_temporary(_SCOPE.get())
    return location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's scratch directories on exit, so long-running streams do not leak them."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and later
    scans read only the columns they need.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_dir(spark)}/rows"
    rows.write.partitionBy(*partition_by).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Call :func:`materialize` and also return the named aggregates of the stored rows."""
    materialized_df = materialize(rows)
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialized_df, materialized_df.agg(*agg_exprs).first().asDict()


def publish(
    rows: DataFrame, output_dir: str, partition_by: Sequence[str] = (), **options
) -> None:
    """Atomically write rows to a new Parquet directory.

    The files are written to a hidden staging directory, which Spark's readers
    skip, and it is renamed when complete. An existing directory is never replaced.
    """
    spark = rows.sparkSession
    staging_dir = f"{posixpath.dirname(output_dir)}/_writing-{uuid.uuid4().hex}"
    rows.write.options(**options).partitionBy(*partition_by).parquet(
        staging_dir, compression="snappy"
    )
    SharedPath(spark, f"{staging_dir}/{_SCHEMA_FILE}").write_text(rows.schema.json())
    SharedPath(spark, staging_dir).rename(SharedPath(spark, output_dir))


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits large partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def read_published_schema(spark: SparkSession, directory: str) -> StructType:
    """Read the schema of a published directory, which is available even if it has no rows."""
    schema_json = SharedPath(spark, f"{directory}/{_SCHEMA_FILE}").read_text()
    return StructType.fromJson(json.loads(schema_json))


class SnapshotTable:
    """A versioned table that is fully replaced by each run of a batch job.

    Every run publishes the next ``version-N`` directory and readers use the
    latest, so a failed run leaves the previous snapshot in place and readers
    never see a partial write. Older versions must be cleaned up manually.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by

    def replace(self, rows: DataFrame) -> DataFrame:
        """Publish a new snapshot and read it back."""
        version_dir = self._folder(self._next_version())
        publish(rows, version_dir, self.partition_by)
        return self._load(version_dir, rows.schema)

    def current_folder(self) -> str:
        """Return the latest snapshot's directory, for readers that do not use this class."""
        next_version = self._next_version()
        if next_version == 0:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._folder(next_version - 1)

    def read(self) -> DataFrame:
        version_dir = self.current_folder()
        return self._load(version_dir, read_published_schema(self.spark, version_dir))

    def _next_version(self) -> int:
        return SharedPath(self.spark, self.path).next_number("version-")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version}"

    def _load(self, version_dir: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(version_dir).select(*schema.names)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent writes as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
