"""Test language identification accuracy and calibration on held-out text."""

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_edge_case_documents,
    prose,
    make_documents,
)
from tests.support import records, rows
from tourledger.llm.language import fit_language_model, identify_languages
from tourledger.llm.queries import document_languages
from tourledger.operators.frames import create_literal_df

# Synthetic languages. The first two share most syllables, so short texts are ambiguous.
SYLLABLES = {
    "aa": ("ta", "ren", "mo", "is", "lu", "der"),
    "bb": ("ta", "ren", "mo", "is", "lu", "zy"),
    "cc": ("жа", "ро", "ми", "ст"),
}


@pytest.fixture(scope="module")
def model(spark):
    train_rows = [
        (prose(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(900)
    ]
    docs = create_literal_df(spark, train_rows, "text string, lang string")
    return fit_language_model(docs, max_passages=6000, buckets=1 << 14)


def test_accuracy_on_held_out_sample_documents(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    held_out_df = (
        document_languages(spark, sample).filter("held_out").join(docs, "doc_id")
    )
    is_correct = [
        lang == predicted for lang, predicted in rows(held_out_df, "lang", "lang_pred")
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98


def test_scores_are_calibrated_and_rejection_reduces_error_rate(model):
    held_out_rows = [
        (lang, prose(-n, 1 + n % 6, SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in range(900)
    ]
    predictions = [(lang, *model.predict(text)) for lang, text in held_out_rows]
    is_correct = np.array([lang == predicted for lang, predicted, _ in predictions])
    scores = np.array([score for _, _, score in predictions])
    assert abs(scores.mean() - is_correct.mean()) < 0.06
    assert 1 - is_correct[scores >= model.threshold].mean() < 0.75 * (
        1 - is_correct.mean()
    )


def test_prediction_uses_full_text(spark, model):
    mixed_text = (
        f"{prose(1, 3000, SYLLABLES['aa'])} {prose(2, 30_000, SYLLABLES['cc'])}"
    )
    result_df = identify_languages(
        make_documents(spark, [mixed_text, "12 %!", "你好世界"]), model
    )
    assert rows(result_df, "doc_id", "language") == [(0, "cc"), (1, "und"), (2, "und")]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = records(
        identify_languages(docs, fit_language_model(docs, max_passages=300))
    )
    predictions = sorted(
        (row["lang_pred"], row["score"], row["rejected"]) for row in actual
    )
    assert predictions == [("aa", 1.0, False)] * 6 + [("und", 0.0, True)] * 3
    assert_extra_columns_unchanged(actual)


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_model = fit_language_model(make_edge_case_documents(spark, []))
    assert rows(
        identify_languages(make_documents(spark, ["word"]), empty_model), "lang_pred"
    ) == [("und",)]
    assert not records(
        identify_languages(make_edge_case_documents(spark, []), empty_model)
    )
