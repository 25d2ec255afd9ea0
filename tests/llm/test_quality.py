"""Test the rule ensemble on a known rule and the quality classifier on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from tests.llm.support import assert_extra_columns_unchanged, make_edge_case_documents
from tests.support import records, rows
from tourledger.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from tourledger.llm.queries import document_quality
from tourledger.llm.rules import fit_rule_ensemble
from tourledger.operators.frames import create_literal_df


def make_labels(spark, pairs):
    return create_literal_df(spark, pairs, "doc_id bigint, quality int")


def test_noisy_conjunction_yields_sparse_rules_evaluated_in_spark(spark):
    rng = np.random.default_rng(0)
    features = rng.random((4000, 4))
    true_labels = (features[:, 0] > 0.4) & (features[:, 2] <= 0.7)
    noisy_labels = (true_labels ^ (rng.random(4000) < 0.05)).astype(float)
    model = fit_rule_ensemble(features[:3000], noisy_labels[:3000], "abcd")
    assert len(model.rules) <= 40
    assert "a > 0.4" in str(model)

    held_out_rows = [
        (*row, bool(label))
        for row, label in zip(features.tolist(), true_labels, strict=True)
    ][3000:]
    held_out_df = create_literal_df(
        spark, held_out_rows, "a double, b double, c double, d double, truth boolean"
    )
    misclassified_df = held_out_df.filter(
        (model.probability(struct(*"abcd")) > 0.5) != col("truth")
    )
    assert misclassified_df.count() <= 10


def test_statistics_use_full_text():
    assert set(text_statistics("")) == {0}
    stats = text_statistics("go on.\ngo on.\nWIN 77 $$")
    assert (stats.words, stats.upper_share) == (7, 3 / 11)
    assert (
        stats.repeated_line_share == stats.unfinished_line_share == pytest.approx(1 / 3)
    )
    assert text_statistics("a " * 100_000 + "#").symbol_share > 0


def test_predicts_held_out_labels(spark, sample):
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    scored_df = (
        document_quality(spark, sample).filter("held_out").join(labels, "doc_id")
    )
    outcomes = rows(scored_df, "quality", "predicted")
    assert outcomes.count((0, 0)) >= 4 * outcomes.count((0, 1))
    assert outcomes.count((1, 1)) >= 30 * outcomes.count((1, 0))
    assert (0, 0) in outcomes


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = make_labels(
        spark, [(1, 1), (1, 1), (2, 1), (5, 0), (6, 0), (6, 1), (7, None), (None, 0)]
    )
    actual = records(score_quality(docs, fit_quality_model(docs, labels)))
    assert len(actual) == 9 and all(0 < row["score"] < 1 for row in actual)
    assert len({row["score"] for row in actual if not row["text"]}) == 1
    assert_extra_columns_unchanged(actual)


def test_keeps_all_documents_without_training_examples(spark):
    model = fit_quality_model(
        make_edge_case_documents(spark, []), make_labels(spark, [(1, 0)])
    )
    assert drop_low_quality(make_edge_case_documents(spark), model).count() == 9
    assert not records(score_quality(make_edge_case_documents(spark, []), model))
