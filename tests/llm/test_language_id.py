from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame
from weirhouse.llm.language_id import (
    LanguageModel,
    codewords,
    drop_unidentified,
    fit_languages,
    predict_language,
    train,
)
from weirhouse.llm.queries import language_predictions, load_table


def test_predicts_language_of_held_out_documents(spark, data_dir):
    predictions_df = language_predictions(spark, data_dir).where("held_out")
    joined_pdf = predictions_df.join(
        load_table(spark, data_dir, "documents"), "doc_id"
    ).toPandas()
    assert (
        len(joined_pdf) > 100
        and (joined_pdf.lang_pred == joined_pdf.lang).mean() > 0.98
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 16, 100])
def test_codewords_differ_in_at_least_half_their_bits(languages):
    codebook = codewords(languages)
    assert min((a != b).mean() for a, b in combinations(codebook, 2)) >= 0.5
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


def test_decode_corrects_single_bit_errors_and_reports_ties():
    codebook = codewords(4)
    model = LanguageModel(
        tuple("abcd"), codebook, np.zeros((1, 7)), np.full(codebook.shape, 1 / 7)
    )
    single_bit_errors = 4.0 * codebook[2] * (1 - 2 * np.eye(7))
    assert (model.decode(single_bit_errors).argmax(axis=1) == 2).all()
    (tied_scores,) = model.decode(4.0 * (codebook[:1] + codebook[1:2]))
    assert tied_scores[0] == pytest.approx(tied_scores[1]) and tied_scores[0] > 0.45


def test_distinguishes_many_languages_and_flags_identical_ones_as_ambiguous(spark):
    letters = "abcdefghijklmnopqrstuvwxyzäöüßéñçабвгдежзαβγδεζ"
    alphabets = {f"l{i}": letters[4 * i : 4 * i + 9] for i in range(9)}
    alphabets["twin"] = alphabets["l0"]
    train_texts = [prose(1, 2_000, alphabet) for alphabet in alphabets.values()]
    model = train(pa.array(train_texts), np.array([*alphabets], object))
    test_rows = [(lang, prose(2, 60, alphabet)) for lang, alphabet in alphabets.items()]
    test_df = frame(spark, "lang string, text string", test_rows)
    for lang, prediction in test_df.select(
        "lang", predict_language(model, "text", least_lead=0.5)
    ).collect():
        if lang in ("l0", "twin"):
            assert prediction.ambiguous and prediction.language in ("l0", "twin")
        else:
            assert not prediction.ambiguous and prediction.language == lang


def test_edge_case_documents_are_classified_unless_they_have_no_letters(spark):
    greek = [(seed, prose(seed, 50, "αβγδεζηθ"), "el", "web") for seed in range(20)]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, [*greek, *make_edge_case_documents()])
    )
    model = fit_languages(docs)
    rows = docs.select(
        "doc_id", "text", predict_language(model, "text").alias("found")
    ).collect()
    for _, text, prediction in rows:
        if any(map(str.isalpha, text or "")):
            assert prediction.language in ("el", "en") and 0.5 <= prediction.score <= 1
        else:
            assert prediction == ("und", 0.0, True)
    identified_df = drop_unidentified(docs, model)
    assert identified_df.dtypes == docs.dtypes
    assert_rows_equal(
        identified_df.select("doc_id", "text"),
        [row[:2] for row in rows if not row.found.ambiguous],
    )


def test_handles_single_language_or_empty_training_set(spark):
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "some words", "en", "web"), (2, "more", None, "web")],
    )
    assert_rows_equal(
        docs.select(predict_language(fit_languages(docs), "text")),
        [(("en", 1.0, False),)] * 2,
    )
    assert fit_languages(frame(spark, DOCUMENT_SCHEMA, [])) is None
    assert_rows_equal(
        docs.select(predict_language(None, "text")), [(("und", 0.0, True),)] * 2
    )
    assert_rows_equal(drop_unidentified(docs, None), docs)
