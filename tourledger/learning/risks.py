"""Risk models for late invoice payments and hotel cancellations or no-shows.

Both models train on rows before a cutoff date and score rows on or after it, so they are evaluated
on an out-of-time holdout set. Pass the path of a saved model as ``model`` to score without
retraining.
"""

import os
from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from tourledger.clock import TODAY
from tourledger.functions.derived import currency
from tourledger.learning.training import (
    fit,
    publish_model,
    compute_classification_metrics,
    score,
    with_target_encoding,
)
from tourledger.operators.lookups import lookup_join
from tourledger.sources.files import materialize
from tourledger.sources.store import Location, Store, StoreSource, open_store

CUTOFF = date(2025, 1, 1)


def late_payment_risk(
    spark: SparkSession,
    source: StoreSource,
    *,
    output: Location | None = None,
    model: Location | None = None,
    cutoff: date = CUTOFF,
    today: date = TODAY,
) -> DataFrame:
    """Predict the late payment probability for each billed invoice due on or after the cutoff.

    Features cover the amount, payment terms, client type and the client's payment history before
    the cutoff. ``was_late`` holds the actual outcome once the due date has passed.
    """
    store = open_store(spark, source, output)
    due_date = col("due_date")
    is_late = ~expr("status = 'Paid' AND payment_date <= due_date").eqNullSafe(True)
    features = {
        "client_type": col("client_type"),
        "currency": currency(),
        "log_total": log1p(F.abs("total_amount")),
        "is_credit_note": col("total_amount") < 0,
        "months_to_pay": _clamped_months(
            coalesce("payment_terms", datediff(due_date, "invoice_date"))
        ),
    }
    clients = store["client_accounts"].selectExpr("cid AS client_id", "client_type")
    billed = store["invoices"].filter(
        "status IN ('Sent', 'Paid', 'Overdue') AND due_date IS NOT NULL"
    )
    invoices = (
        lookup_join(billed, clients, ["client_id"])
        .withColumns({**features, "was_late": when(due_date < lit(today), is_late)})
        .withColumn("lesson", when(due_date < lit(cutoff), col("was_late")))
    )
    features_df = with_target_encoding(
        invoices, "client_id", "lesson", "invoice_id", "track_record"
    )
    output_cols = ["invoice_id", "client_id", "due_date", "was_late"]
    scoring_filter = due_date >= lit(cutoff)
    return _train_and_score_risk(
        store,
        "late_probability",
        features_df,
        [*features, "track_record"],
        output_cols,
        scoring_filter,
        model,
    )


def stay_cancellation_risk(
    spark: SparkSession,
    source: StoreSource,
    *,
    output: Location | None = None,
    model: Location | None = None,
    cutoff: date = CUTOFF,
    today: date = TODAY,
) -> DataFrame:
    """Predict the cancellation or no-show risk for each stay starting on or after the cutoff.

    Features cover the booking source, lead time, traveler type and whether card authorization is
    required. ``fell_through`` holds the actual outcome, where known.
    """
    store = open_store(spark, source, output)
    check_in = col("check_in_date")
    status = col("status")
    outcome = when(status.isin("Cancelled", "No-Show"), True).when(
        status == "Completed", False
    )
    traveler_type = "type_vip_management_crew"
    features = {
        **{name: col(name) for name in ("booking_source", "cca_needed", traveler_type)},
        "months_ahead": _clamped_months(datediff(check_in, "created_at")),
    }
    features_df = (
        store["hotel_transient_bookings"]
        .join(
            store["travelers"].select("traveler_id", traveler_type),
            "traveler_id",
            "left",
        )
        .withColumns({**features, "fell_through": when(check_in < lit(today), outcome)})
        .withColumn("lesson", when(check_in < lit(cutoff), col("fell_through")))
    )
    output_cols = ["hotel_id", "check_in_date", "fell_through"]
    return _train_and_score_risk(
        store,
        "risk",
        features_df,
        list(features),
        output_cols,
        check_in >= lit(cutoff),
        model,
    )


def _clamped_months(days: Column) -> Column:
    """Convert days to months, clamped to 0-12 so a mistyped year cannot dominate a linear model."""
    return least(greatest(days, lit(0)), lit(360)) / 30


def _train_and_score_risk(
    store: Store,
    name: str,
    df: DataFrame,
    feature_cols: Sequence[str],
    output_cols: Sequence[str],
    scoring_filter: Column,
    model_path: Location | None,
) -> DataFrame:
    """Train or load a model and score the rows matching ``scoring_filter``.

    ``lesson`` is the training label. The last of ``output_cols`` must be the actual outcome.
    """
    df = materialize(df.select(*output_cols, *feature_cols, "lesson"))
    if model_path:
        model = PipelineModel.load(os.fspath(model_path))
    else:
        model = fit(df.filter("lesson IS NOT NULL"), feature_cols, "lesson")
    scored = score(model, df.filter(scoring_filter), name).select(*output_cols, name)
    if not model_path:
        publish_model(
            store,
            name,
            model,
            compute_classification_metrics(scored, output_cols[-1], name),
        )
    return scored
