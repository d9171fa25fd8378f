"""Most viewed items: exact hourly top-N and sketch-based daily heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import date_id
from weirhouse.operators.totals import row_count
from weirhouse.operators.windows import pane_counts, window_top_n
from weirhouse.plans.behavior.actions import ACTION_FIELDS, load_actions
from weirhouse.sources.lines import read_typed_csv, stream_lines, parse_valid_lines
from weirhouse.streaming.runner import CATCH_UP, MicroBatch, Pace, run_batches
from weirhouse.streaming.tables import TotalsTable

WINDOW_SECONDS = 3_600
SLIDE_SECONDS = 300
TOP_ITEMS = 3

HEAVY_HITTER_SHARE = 0.005
SHARE_TOLERANCE = 0.001
# A frequent-items sketch's count error is at most this factor * rows / tracked items.
_SKETCH_ERROR_FACTOR = 3.5


def _filter_views(actions: DataFrame) -> DataFrame:
    return actions.filter("behavior = 'pv'")


def _count_views_by_pane(actions: DataFrame) -> DataFrame:
    return pane_counts(
        _filter_views(actions), "item_id", "ts", WINDOW_SECONDS, SLIDE_SECONDS
    )


def _rank_top_items(panes: DataFrame, n: int) -> DataFrame:
    top_items = window_top_n(panes, "item_id", WINDOW_SECONDS, SLIDE_SECONDS, n)
    return top_items.withColumnRenamed("item_count", "view_count")


def report_hot_items(
    spark: SparkSession, input_path: str, n: int = TOP_ITEMS
) -> DataFrame:
    """Read CSV files and return the ``n`` most viewed items per hour, sliding every 5 minutes."""
    return _rank_top_items(
        _count_views_by_pane(read_typed_csv(spark, input_path, ACTION_FIELDS)), n
    )


def run_hot_items(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    n: int = TOP_ITEMS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update view counts as CSV files arrive and return the :func:`report_hot_items` ranking."""
    panes_table = TotalsTable(
        spark, f"{output_path}/panes", ["pane", "item_id"], {"item_count": row_count()}
    )

    def process_batch(batch: MicroBatch) -> None:
        panes_table.write(
            _count_views_by_pane(parse_valid_lines(batch.rows, ACTION_FIELDS)), batch.id
        )

    run_batches(stream_lines(spark, input_path, pace), output_path, process_batch, pace)
    return _rank_top_items(panes_table.read(), n)


def find_heavy_hitters(
    actions: DataFrame,
    share: float = HEAVY_HITTER_SHARE,
    tolerance: float = SHARE_TOLERANCE,
) -> DataFrame:
    """Return items with at least ``share`` of a day's views, and none below ``share - tolerance``.

    Each task keeps one fixed-size sketch per day, sized so that the count error is
    at most half the tolerance. Only the sketches are shuffled.
    """
    threshold = share - tolerance / 2
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / (tolerance / 2))
    top_items = F.expr(
        f"approx_top_k(item_id, {math.ceil(1 / (share - tolerance))}, {max_items_tracked})"
    )
    return (
        _filter_views(actions)
        .groupBy(date_id(F.col("ts")).alias("date_id"))
        .agg(top_items.alias("leaders"), F.count("*").alias("day_views"))
        .select(
            "date_id",
            F.inline("leaders").alias("item_id", "view_estimate"),
            "day_views",
        )
        .filter(F.col("view_estimate") >= threshold * F.col("day_views"))
    )


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that account for roughly 0.5% or more of a day's views."""
    return find_heavy_hitters(load_actions(spark, data_dir))
