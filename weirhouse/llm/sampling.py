"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.rows import text_of
from weirhouse.storage import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Row and byte limits for a sample, split equally among the ``labels`` most frequent labels."""

    rows: int = 20_000
    text_bytes: int = 12_000_000
    labels: int = 256


@dataclass(frozen=True)
class Sample:
    """Untruncated texts, their labels, and each label's distinct text count in the full input."""

    texts: pa.Array
    labels: np.ndarray
    totals: dict


def text_metadata_columns(text_column: str) -> list[Column]:
    """Return the ``digest`` and ``size`` columns used to sample texts without shuffling them."""
    text = text_of(text_column)
    return [F.xxhash64(text).alias("digest"), F.octet_length(text).alias("size")]


def draw_sample(
    labelled: DataFrame, docs: DataFrame, text_column: str, limits: SampleLimits
) -> Sample:
    """Sample rows of ``label`` and :func:`text_metadata_columns`, fetching texts from ``docs``.

    Texts are selected by hash, so duplicates count once and the result is independent
    of ids and partitioning. Null labels and empty texts are excluded.
    """
    eligible = labelled.where("label IS NOT NULL AND size > 0").select(
        "label", "digest", "size"
    )
    candidates = materialize(eligible.distinct())
    ranked_labels = (
        candidates.groupBy("label").count().orderBy(F.desc("count"), "label")
    )
    label_counts = dict(ranked_labels.limit(limits.labels).collect())
    if not label_counts:
        return Sample(pa.array([], pa.string()), np.array([]), label_counts)

    selected = _select_within_limits(candidates, label_counts, limits)
    selected_digests = F.broadcast(
        docs.sparkSession.createDataFrame(selected.select(["digest"]))
    )
    texts = docs.select(
        text_of(text_column).alias("text"), *text_metadata_columns(text_column)
    )
    matched = texts.join(selected_digests, "digest", "left_semi").distinct().toArrow()
    ordered_texts = matched["text"].take(
        pc.index_in(selected["digest"], matched["digest"])
    )
    return Sample(
        ordered_texts.combine_chunks(), selected["label"].to_numpy(), label_counts
    )


def _select_within_limits(
    candidates: DataFrame, label_counts: dict, limits: SampleLimits
) -> pa.Table:
    """Select each label's texts in hash order, up to its share of the row and byte limits."""
    rows_per_label = max(limits.rows // len(label_counts), 1)
    bytes_per_label = limits.text_bytes // len(label_counts)
    count_map = F.create_map(
        *(F.lit(item) for entry in label_counts.items() for item in entry)
    )
    # Estimate each text's rank by hash within its label, without sorting.
    approx_rank = (F.col("digest") / 2.0**64 + 0.5) * count_map[F.col("label")]
    top_ranked = (
        candidates.where(
            (approx_rank <= rows_per_label) & (F.col("size") <= bytes_per_label)
        )
        .orderBy(approx_rank, "digest", "label")
        .limit(limits.rows)
        .toArrow()
    )
    cumulative_bytes = top_ranked.to_pandas().groupby("label")["size"].cumsum()
    return top_ranked.filter(pa.array(cumulative_bytes <= bytes_per_label, pa.bool_()))
