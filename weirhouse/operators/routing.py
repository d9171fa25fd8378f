"""Routing, fan-out, union and bucketing operators. All support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first matching rule, or ``default`` if none matches."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in rules.items()), F.lit(default)
    )


def assign_routes(df: DataFrame, *routes: Column) -> DataFrame:
    """Emit each row once per ``route``. Each expression gives a route name, or null to skip it."""
    return df.select(F.explode(F.array_compact(F.array(*routes))).alias("route"), "*")


def flat_map(
    df: DataFrame, cases: Sequence[tuple[Column, Sequence[Column]]]
) -> DataFrame:
    """Emit one row per value of the first matching ``(condition, values)`` case.

    Adds ``emitted`` and its position ``pos``. Rows that match no case are dropped.
    """
    matched_values = F.coalesce(
        *(F.when(condition, F.array(*values)) for condition, values in cases)
    )
    return df.select("*", F.posexplode(matched_values).alias("pos", "emitted"))


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and skipping ``None`` inputs."""
    return reduce(DataFrame.unionByName, [df for df in dfs if df is not None])


def union_feeds(feeds: Mapping[str, DataFrame], feed_col: str = "feed") -> DataFrame:
    """Union feeds with the same schema, labelling each row with the name of its feed."""
    return union_all(
        *(df.select(F.lit(name).alias(feed_col), "*") for name, df in feeds.items())
    )


def key_bucket(key: Column | str, num_buckets: int) -> Column:
    """Map an integer key, which may be negative, to a bucket in ``[0, num_buckets)``."""
    return F.pmod(key, F.lit(num_buckets)).cast("int")


def uniform_bucket(row_id: Column | str, num_buckets: int) -> Column:
    """Hash ``row_id`` to a bucket that is uniform despite key skew and stable across retries."""
    return key_bucket(F.xxhash64(row_id), num_buckets)
