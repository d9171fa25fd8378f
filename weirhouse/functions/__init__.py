"""Column expressions for JSON, text and time. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters and projections do not recompute it.

    The optimizer inlines an ordinary expression into each filter that uses it,
    but cannot inline through an ``explode`` of a single-element array.
    """
    return F.explode(F.array(expr))
