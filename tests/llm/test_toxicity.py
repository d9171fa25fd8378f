import os

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame
from weirhouse.llm.queries import load_table, toxicity_scores
from weirhouse.llm.sampling import SampleLimits, draw_sample, text_metadata_columns
from weirhouse.llm.text_cnn import TextCnnConfig, train
from weirhouse.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    rate_toxicity,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text_with_phrase(seed, phrase):
    return f"{prose(seed, 25)} {phrase} {prose(-seed, 25)}"


def test_held_out_f1_score_exceeds_minimum(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = toxicity_scores(spark, data_dir).where("held_out")
    labelled_pdf = scores_df.join(
        load_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (labelled_pdf.predicted & labelled_pdf.toxic).sum()
    assert (
        2 * true_positives / (labelled_pdf.predicted.sum() + labelled_pdf.toxic.sum())
        > 0.9
    )


def test_wide_convolution_filters_learn_word_order():
    # "grak" and "zub" are made-up toxic words used throughout this module.
    phrases = ["zub grak", "grak zub"]
    texts = pa.array(
        [make_text_with_phrase(seed, phrases[seed % 2]) for seed in range(1_200)]
    )
    labels = pa.array([seed % 2 for seed in range(1_200)]).to_numpy()
    model = train(texts[:1_000], labels[:1_000], 0.5, TextCnnConfig(steps=2_000))
    assert ((model.probabilities(texts[1_000:]) > 0.5) == labels[1_000:]).mean() > 0.9


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark):
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(200)]
    labelled_rows = [
        (seed, make_text_with_phrase(seed, "grak" * label), "en", "web")
        for seed, label in label_rows
    ]
    toxic_rows = [
        (500, prose(500, 80_000) + " grak", None, "web"),
        (None, "GRAK!", "en", "web"),
    ]
    rows = [*labelled_rows, *toxic_rows, *make_edge_case_documents()]
    docs_df = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))
    labels_df = frame(
        spark, LABEL_SCHEMA, [*label_rows, (0, 0), (None, 1), (9_000, None), (777, 1)]
    )
    model = fit_toxicity(docs_df, labels_df)

    scores = (
        rate_toxicity(docs_df, labels_df, model).select("doc_id", "score").collect()
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9_000] == pytest.approx(dict(scores)[9_001])
    filtered_df = drop_toxic(docs_df, labels_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [row for row in rows if "grak" not in (row[1] or "").lower()]
    assert_rows_equal(filtered_df.select("doc_id", "text", "lang", "source"), expected)


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {"en": (0.1, 0.9), "de": (0.545, 0.8), "fr": (0.01, 0.125)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 20
    scores_df = frame(
        spark, "language string, score double, label int", [*rows, ("es", 0.2, 1)]
    )
    assert_rows_equal(
        calibrate_thresholds(scores_df), [("en", 0.3), ("de", 0.55), ("fr", 0.12)]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a text", "en", "web")]])
def test_rejects_no_documents_when_a_label_class_is_missing(spark, rows):
    docs_df = frame(spark, DOCUMENT_SCHEMA, rows)
    labels_df = frame(spark, LABEL_SCHEMA, [(1, 1)])
    assert fit_toxicity(docs_df, labels_df) is None
    assert_rows_equal(
        rate_toxicity(docs_df, labels_df, None), [(1, 0.0, 0.3, False)] * len(rows)
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [("rare" if seed < 5 else "common", prose(seed, 30)) for seed in range(400)]
    docs_df = frame(spark, "label string, text string", rows + rows[:1] * 50)
    limits = SampleLimits(rows=200, text_bytes=8_000)
    sample, repartitioned_sample = (
        draw_sample(
            df.select("label", *text_metadata_columns("text")), df, "text", limits
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sample.totals == {"common": 395, "rare": 5}
    assert (
        sample.texts == repartitioned_sample.texts
        and sum(map(len, sample.texts.to_pylist())) <= 8_000
    )
    assert (sample.labels == "rare").sum() == 5 < (sample.labels == "common").sum()
    assert set(zip(sample.labels, sample.texts.to_pylist())) <= set(rows)
