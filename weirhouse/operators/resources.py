"""Apply a user-defined function that needs an expensive resource, such as a connection or model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import chain
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Resource = TypeVar("Resource")


def map_with_resource(
    df: DataFrame,
    open_resource: Callable[[], AbstractContextManager[Resource]],
    transform: Callable[[Resource, pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Transform Arrow batches using a resource that is opened once per partition.

    The resource is closed when the task ends, even if ``transform`` raises. It is
    never opened for an empty partition. Supports streaming DataFrames.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        with open_resource() as resource:
            for batch in chain([first_batch], batches):
                yield transform(resource, batch)

    return df.mapInArrow(process_partition, schema)
