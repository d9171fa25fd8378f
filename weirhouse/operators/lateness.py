"""Late data detection based on the maximum event time seen when each row arrives.

Spark's watermark advances once per micro-batch and drops late rows silently, so
the rows it drops depend on batch boundaries. Here the watermark advances after
every row, which makes results deterministic across replays, and late rows are
labelled so that they can be kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.ordered import OrderedRows
from weirhouse.operators.totals import max_of
from weirhouse.operators.windows import assign_windows


def with_max_event_time(
    df: DataFrame,
    time_col: str,
    order_by: Sequence[str],
    initial_max_time: int | None = None,
) -> DataFrame:
    """Add ``high_<time_col>``: the maximum of ``initial_max_time`` and all earlier rows' times."""
    output_col = f"high_{time_col}"
    max_time_df = (
        OrderedRows.of(df, [], order_by)
        .running_before(**{output_col: max_of(time_col)})
        .rows
    )
    return max_time_df.withColumn(
        output_col, F.greatest(output_col, F.lit(initial_max_time))
    )


def with_window_status(
    df: DataFrame,
    time_col: str,
    order_by: Sequence[str],
    size: int,
    disorder: int,
    grace: int,
    initial_max_time: int | None = None,
) -> DataFrame:
    """Add each row's tumbling window, ``high_<time_col>`` and ``status``.

    A window is first considered complete when event time is ``disorder`` past its
    end. Rows that arrive before then are ``on_time``, rows that arrive during the
    following ``grace`` period are ``grace``, and the rest are ``late``.
    """
    windowed_df = assign_windows(
        with_max_event_time(df, time_col, order_by, initial_max_time), time_col, size
    )
    lateness = F.col(f"high_{time_col}").cast("decimal(20,0)") - F.col("window_end")
    status = F.when(lateness >= disorder + grace, "late").when(
        lateness >= disorder, "grace"
    )
    return windowed_df.withColumn("status", status.otherwise("on_time"))


def with_multi_feed_lateness(
    df: DataFrame,
    feed_col: str,
    time_col: str,
    arrival_col: str,
    id_col: str,
    initial_watermarks: Mapping[str, int | None],
) -> DataFrame:
    """Add ``is_late``: whether every feed had passed the row's time strictly before it arrived.

    ``initial_watermarks`` must map every feed to the maximum event time it had
    reached before the rows in ``df``.
    """
    feed_times = {
        f"_high_{feed}": F.when(F.col(feed_col) == feed, F.col(time_col))
        for feed in initial_watermarks
    }
    # Rows with the same arrival time are ordered by event time, so none can make another late.
    watermarked = OrderedRows.of(
        df, [], [arrival_col, time_col, feed_col, id_col]
    ).running(
        **{
            watermark_col: max_of(event_time)
            for watermark_col, event_time in feed_times.items()
        }
    )
    is_late = F.lit(True)
    for watermark_col, initial in zip(feed_times, initial_watermarks.values()):
        is_late &= F.coalesce(
            F.greatest(watermark_col, F.lit(initial)) > F.col(time_col), F.lit(False)
        )
    return watermarked.rows.withColumn("is_late", is_late).drop(*feed_times)
