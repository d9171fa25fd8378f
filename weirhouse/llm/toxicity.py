"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample. Texts are then scored within their
partitions, and only ids and scores are shuffled to calibrate the thresholds on all
labelled rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.rows import map_texts, pack_rows, unpack_rows
from weirhouse.llm.sampling import SampleLimits, draw_sample, text_metadata_columns
from weirhouse.llm.text_cnn import TextCnnConfig, TextCnn, train
from weirhouse.operators.joins import lookup_join, split_by_bloom_filter
from weirhouse.storage import materialize

DEFAULT_THRESHOLD = 0.3

_THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: TextCnnConfig = TextCnnConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TextCnn | None:
    """Train a classifier on a sample of labelled, untruncated texts, bounded by ``limits``.

    ``labels`` has the id column and ``toxic``, 0 or 1. Null ids and other label values
    are ignored, and a document with conflicting labels counts as toxic. Returns ``None``
    unless there are examples of both classes.
    """
    metadata = docs.select(
        F.col(id_column).alias("id"), *text_metadata_columns(text_column)
    )
    sample = draw_sample(
        metadata.join(_clean_labels(labels, id_column), "id"), docs, text_column, limits
    )
    if len(set(sample.labels)) < 2:
        return None
    prior = sample.totals[1] / sum(sample.totals.values())
    return train(sample.texts, sample.labels, prior, config)


def toxicity_score(model: TextCnn | None, text: Column | str) -> Column:
    """Return the probability that a text is toxic, based on the text alone.

    Long texts are not truncated. A null text is scored as an empty one.
    If ``model`` is ``None``, every text scores 0.
    """
    if model is None:
        return F.lit(0.0)
    return map_texts(lambda texts: pa.array(model.probabilities(texts)), "double", text)


def calibrate_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 per ``language``, given ``score`` and ``label``.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to ``default``.
    Languages with fewer than ``min_examples`` rows of either label are omitted.
    """
    binned = scored.groupBy(
        "language", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("level")
    )
    counts = binned.agg(F.sum("label").alias("toxic"), F.count("*").alias("rows"))
    candidates = counts.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    flagged = (F.col("level") >= F.col("step")).cast("int")
    toxic_count = F.col("toxic")
    row_count = F.col("rows")
    metrics = candidates.groupBy("language", "step").agg(
        F.try_divide(
            2 * F.sum(flagged * toxic_count), F.sum(flagged * row_count + toxic_count)
        ).alias("f1"),
        F.least(F.sum(toxic_count), F.sum(row_count - toxic_count)).alias("examples"),
    )
    threshold = F.col("step") / _THRESHOLD_STEPS
    best_threshold = F.max_by(
        threshold, F.struct("f1", -F.abs(threshold - default), "step")
    )
    eligible = metrics.filter(F.col("examples") >= min_examples)
    return eligible.groupBy("language").agg(best_threshold.alias("threshold"))


def rate_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn | None,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return each row's id, ``score``, per-language ``threshold`` and ``rejected`` flag.

    Thresholds are calibrated on all labelled rows. A null language, or one with too
    few labels, uses the default threshold. Scores at or above the threshold are
    rejected. Duplicate rows and rows with a null id are scored like any other. Other
    columns are ignored, and empty input returns no rows.
    """
    packed = _pack_documents(docs, id_column, text_column, language_column)
    scored = materialize(_score_documents(packed, model))
    with_thresholds = _with_threshold(
        scored, _compute_thresholds(scored, _clean_labels(labels, id_column))
    )
    rejected = (F.col("score") >= F.col("threshold")).alias("rejected")
    return with_thresholds.select(
        F.col("id").alias(id_column), "score", "threshold", rejected
    )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn | None,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the rows that :func:`rate_toxicity` does not reject, with all columns unchanged.

    Labelled rows are scored first to calibrate the thresholds. Documents are then
    filtered within their partitions, so none are shuffled however many are rejected.
    """
    valid_labels = _clean_labels(labels, id_column)
    packed = _pack_documents(docs, id_column, text_column, language_column)
    labelled, _ = split_by_bloom_filter(packed, valid_labels, ["id"])
    with_thresholds = _with_threshold(
        packed, _compute_thresholds(_score_documents(labelled, model), valid_labels)
    )
    return unpack_rows(
        with_thresholds.filter(toxicity_score(model, "text") < F.col("threshold"))
    )


def _clean_labels(labels: DataFrame, id_column: str) -> DataFrame:
    normalized = labels.select(
        F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("label")
    )
    valid_labels = normalized.filter("id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("id").agg(F.max("label").alias("label"))


def _pack_documents(
    docs: DataFrame, id_column: str, text_column: str, language_column: str
) -> DataFrame:
    language = F.col(language_column).cast("string")
    return pack_rows(
        docs, id=F.col(id_column), text=F.col(text_column), language=language
    )


def _score_documents(packed: DataFrame, model: TextCnn | None) -> DataFrame:
    return packed.select("id", "language", toxicity_score(model, "text").alias("score"))


def _compute_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    return materialize(calibrate_thresholds(scored.join(labels, "id")))


def _with_threshold(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    joined = lookup_join(df, thresholds, ["language"], "left")
    return joined.withColumn(
        "threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    )
