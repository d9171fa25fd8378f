"""Size checks and bounded samples that operators use to choose a partitioning strategy.

Samples only affect how rows are partitioned. They never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from weirhouse.functions import with_optimizer_barrier
from weirhouse.storage import materialize

# Bounds every sample and every list of range boundaries or hot keys, regardless of data size.
MAX_TASKS = 8_192

_PARSE_BYTES_PER_TASK = 256 * 1024

_NON_EXPANDING_PLAN_NODES = frozenset(
    "Aggregate Deduplicate Except Filter GlobalLimit LocalLimit Project Repartition"
    " RepartitionByExpression ResolvedHint Sort SubqueryAlias Union Window".split()
)

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_small(rows: DataFrame) -> bool:
    """Whether every input of the plan is under ``spark.sql.autoBroadcastJoinThreshold``.

    Runs no job. Streams and inputs of unknown size are not small.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return not rows.isStreaming and input_bytes(rows) <= threshold


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is safe to broadcast: inputs are small and no plan node adds rows.

    Does not trigger a Spark job. Join or explode output must be materialized to be measured.
    """
    if not is_small(rows):
        return False
    nodes = [rows._jdf.queryExecution().analyzed()]
    for node in nodes:
        children = node.children()
        if children.nonEmpty() and not _is_non_expanding_plan(node):
            return False
        nodes += [children.apply(i) for i in range(children.size())]
    return True


def _is_non_expanding_plan(step) -> bool:
    node_name = step.nodeName()
    if node_name == "Join":
        return step.joinType().toString() in ("LeftSemi", "LeftAnti")
    if node_name == "Generate":
        generator_input = step.generator().children().head()
        return (
            generator_input.nodeName() == "CreateArray"
            and generator_input.children().size() == 1
        )
    return node_name in _NON_EXPANDING_PLAN_NODES


def input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the plan's largest input, based on Spark's plan statistics."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def task_count(spark: SparkSession) -> int:
    """Return the number of post-shuffle tasks, capped at ``MAX_TASKS``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), MAX_TASKS
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless the input is so small that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input that Spark would barely split, to parallelize costly parsing."""
    if not is_small(rows):
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, input_bytes(rows) // _PARSE_BYTES_PER_TASK)
    return rows.repartition(num_partitions) if num_partitions > 1 else rows


def sample_rows(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Return a uniform sample of about ``size`` rows and its expected row count."""
    total_rows = rows.count()
    if total_rows <= size:
        return rows, total_rows
    return rows.sample(size / total_rows, seed=0), size


class SortedLiteral:
    """A bounded set of rows, embedded in the plan as one sorted array of structs.

    Unlike a recomputed sample, a literal is identical across plan branches
    and task retries.
    """

    def __init__(self, rows: DataFrame, every: int = 1) -> None:
        """Sort ``rows`` and keep each ``every``-th row. The caller must bound the row count."""
        sorted_rows = F.sort_array(F.collect_list(F.struct(*rows.columns)))
        sampled = F.filter(sorted_rows, lambda _, index: (index + 1) % every == 0)
        rows_json, self.size = rows.agg(
            F.to_json(sampled, _MICROSECOND_TIMESTAMP_OPTIONS), F.size(sampled)
        ).first()
        self.array = F.sort_array(
            F.from_json(
                F.lit(rows_json), ArrayType(rows.schema), _MICROSECOND_TIMESTAMP_OPTIONS
            )
        )

    def locate(
        self, rows: DataFrame, output_col: str, value: Column, field: str | None = None
    ) -> DataFrame:
        """Add a column counting the array elements less than or equal to ``value``.

        If ``field`` is given, only that field is compared; it must be the struct's first.
        Uses a binary search with one projection per step, which Spark compiles.
        """
        elements = self.array if field is None else self.array[field]
        rows = rows.withColumn(output_col, F.lit(0))
        count = F.col(output_col)
        for bit in reversed(range(self.size.bit_length())):
            should_advance = F.get(elements, count + ((1 << bit) - 1)) <= value
            rows = rows.withColumn(
                output_col, F.when(should_advance, count + (1 << bit)).otherwise(count)
            )
        return rows.withColumn(output_col, with_optimizer_barrier(count))
