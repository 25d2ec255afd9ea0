"""Tests for the ML models: holdout metrics, target leakage and reuse of saved models."""

import math
import os
import statistics
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import day, make_export, make_traveler, rows, values
from tourledger import Store
from tourledger.learning.name_matcher import learn_name_matcher
from tourledger.learning.prices import estimate_ticket_prices
from tourledger.learning.risks import CUTOFF, late_payment_risk, stay_cancellation_risk
from tourledger.learning.training import MODEL_QUALITY
from tourledger.operators.frames import create_literal_df


@pytest.fixture(scope="module")
def large():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


def read_model_metrics(spark, output):
    return dict(rows(Store(spark, output)[MODEL_QUALITY], "metric", "value"))


def collect_scores(df):
    return [row[-1] for row in rows(df)]


@pytest.mark.parametrize(
    ("job", "least"), [(late_payment_risk, 0.65), (stay_cancellation_risk, 0.68)]
)
def test_risk_holdout_auc_meets_threshold_and_matches_reported_metric(
    spark, large, output, job, least
):
    predictions = [row[-2:] for row in rows(job(spark, large, output=output))]
    assert all(0 <= risk <= 1 for _, risk in predictions)
    positive_scores, negative_scores = (
        np.array([risk for label, risk in predictions if label is target_label])
        for target_label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= least
    assert read_model_metrics(spark, output)["area_under_roc"] == pytest.approx(
        auc, abs=0.002
    )


def test_price_model_outperforms_mean_baseline(spark, large, output):
    tickets = rows(
        Store(spark, large)["air_bookings"].filter("ticket_price > 0"),
        "departure_date",
        "ticket_price",
    )
    mean_log_price = statistics.fmean(
        math.log(price) for departure, price in tickets if departure < CUTOFF
    )
    predictions = rows(
        estimate_ticket_prices(spark, large, output=output),
        "ticket_price",
        "estimated_price",
    )
    log_prices = [
        (math.log(price), math.log(estimate))
        for price, estimate in predictions
        if price and price > 0
    ]
    log_mae = statistics.fmean(abs(price - estimate) for price, estimate in log_prices)
    assert log_mae <= 0.75 * statistics.fmean(
        abs(price - mean_log_price) for price, _ in log_prices
    )
    assert read_model_metrics(spark, output)["mean_log_error"] == pytest.approx(log_mae)


@pytest.mark.parametrize(
    ("job", "table", "date_column", "outcomes"),
    [
        (
            late_payment_risk,
            "invoices",
            "due_date",
            {"status": "replace(status, 'Paid', 'Sent')"},
        ),
        (
            stay_cancellation_risk,
            "hotel_transient_bookings",
            "check_in_date",
            {"status": "'No-Show'"},
        ),
        (
            estimate_ticket_prices,
            "air_bookings",
            "departure_date",
            {"ticket_price": "7"},
        ),
    ],
)
def test_no_target_leakage_and_saved_model_reproduces_scores(
    spark, sample, tmp_path, output, job, table, date_column, outcomes
):
    expected = pytest.approx(
        collect_scores(job(spark, sample, output=output)), rel=1e-6
    )
    altered_store = Store(spark, sample, tmp_path / "altered")
    label_overrides = {
        name: expr(f"if({date_column} >= '{CUTOFF}', {replacement}, {name})")
        for name, replacement in outcomes.items()
    }
    altered_store.replace(table, altered_store[table].withColumns(label_overrides))
    assert collect_scores(job(spark, altered_store)) == expected
    model_path = values(Store(spark, output)[MODEL_QUALITY], "path")[0]
    assert collect_scores(job(spark, sample, model=model_path)) == expected


@pytest.mark.parametrize("lessons", [0, 1])
def test_scores_minimal_rows_with_little_or_no_training_data(spark, store_of, lessons):
    training_date = day(-300)
    source = store_of(
        invoices=[
            {"status": "Sent", "due_date": due}
            for due in [day()] + [training_date] * lessons
        ],
        hotel_transient_bookings=[{}]
        + [{"check_in_date": training_date, "status": "Completed"}] * lessons,
        air_bookings=[{}]
        + [{"departure_date": training_date, "ticket_price": Decimal(80)}] * lessons,
    )
    for job in (late_payment_risk, stay_cancellation_risk):
        (risk,) = collect_scores(job(spark, source))
        assert 0 <= risk <= 1
    assert collect_scores(estimate_ticket_prices(spark, source)) == pytest.approx(
        [80 if lessons else 1]
    )


def test_name_matcher_outperforms_nearest_name_baseline_on_holdout(
    spark, large, output
):
    learn_name_matcher(spark, large, output=output)
    metrics = read_model_metrics(spark, output)
    assert metrics["accuracy"] > metrics["nearest_name_accuracy"]
    assert metrics["precision"] > max(metrics["nearest_name_precision"], 0.9)


def test_name_matcher_learns_typos_accepted_by_reviewers(spark, store_of, output):
    # Synthetic names and typos; the surnames are distinct enough to avoid ambiguous matches.
    surnames = [
        "".join("bcdfghjklm"[int(digit)] * 3 for digit in f"{n:03d}")
        for n in range(150)
    ]
    decision_rows = [
        decision
        for traveler_id, surname in enumerate(surnames[3:], 4)
        for decision in [
            (1, f"Mariama {surname}", traveler_id),
            (1, f"Doriana {surname}", None),
        ]
    ]
    lines = [
        f"Owls,Marianna {surnames[0]}",
        f"Owls,Luriana {surnames[1]}",
        "Owls,2 guests",
    ]
    lines += [f"Kites,Marianna {surnames[0]}", f"Owls,Mariana {surnames[2]}"]
    source = store_of(
        client_accounts=[{"client_name": "Owls"}, {"client_name": "Kites"}],
        travelers=[make_traveler("Mariana", surname) for surname in surnames],
        export_records=make_export("other", "Clients,NAME", *lines),
    )
    decisions_df = create_literal_df(
        spark, decision_rows, "client_id bigint, name_text string, traveler_id bigint"
    )
    proposals_df = learn_name_matcher(
        spark, source, decisions=decisions_df, output=output
    )
    assert rows(proposals_df, "source_id", "traveler_id", "outcome") == [
        (1, 1, "accepted"),
        (2, 2, "undecided"),
        (3, None, "no_candidate"),
        (4, None, "no_candidate"),
    ]
    metrics = read_model_metrics(spark, output)
    assert (
        metrics["held_out_decisions"] > 30
        and metrics["precision"] == metrics["recall"] == 1
    )
    model_path = values(Store(spark, output)[MODEL_QUALITY], "path")[0]
    assert rows(learn_name_matcher(spark, source, model=model_path)) == rows(
        proposals_df
    )


def test_name_matcher_never_broadcasts_names(spark, store_of, broadcast_keys):
    # Synthetic names and typos.
    source = store_of(
        client_accounts=[{"client_name": "Owls"}],
        travelers=[make_traveler("Mariana", "Fam")],
        export_records=make_export(
            "other", "Clients,NAME", "Owls,Marianna Fam", "Owls,2 guests"
        ),
    )
    decision_rows = [(1, "Mariama Fam", 1), (1, "Doriana Fam", None)]
    decisions_df = create_literal_df(
        spark, decision_rows, "client_id bigint, name_text string, traveler_id bigint"
    )
    proposals_df = learn_name_matcher(spark, source, decisions=decisions_df)
    assert broadcast_keys(proposals_df) <= {"header_line", "signature"}
    assert rows(proposals_df, "source_id", "traveler_id") == [(1, 1), (2, None)]
