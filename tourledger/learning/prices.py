"""Regression model for ticket prices, which are missing from the air export."""

import os
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    datediff,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    month,
    size,
    when,
)

from tourledger.functions.text import clean_name
from tourledger.learning.risks import CUTOFF
from tourledger.learning.training import fit, publish_model, score
from tourledger.model.tables import SEGMENT_SLOTS
from tourledger.sources.files import materialize
from tourledger.sources.store import Location, StoreSource, open_store


def estimate_ticket_prices(
    spark: SparkSession,
    source: StoreSource,
    *,
    output: Location | None = None,
    model: Location | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Estimate the price of every ticket outside the training set.

    The model is trained on priced tickets departing before the cutoff. Cabin, airline, airports and
    advance purchase affect fares multiplicatively, so the model is linear in log price. Pass the
    path of a saved model as ``model`` to skip training.
    """
    store = open_store(spark, source, output)
    features = _build_features()
    output_cols = ["air_id", "departure_date", "ticket_price"]
    log_price = when(col("ticket_price") > 0, log("ticket_price")).alias("log_price")
    tickets = materialize(
        store["air_bookings"]
        .withColumns(features)
        .select(*output_cols, *features, log_price)
    )
    is_train = isnotnull("log_price") & (col("departure_date") < lit(cutoff))
    train_df = tickets.filter(is_train)

    fitted_model = (
        PipelineModel.load(os.fspath(model))
        if model
        else fit(train_df, list(features), "log_price")
    )
    scored = score(fitted_model, tickets.filter(~is_train), "log_estimate")
    if not model:
        mean_log_price = train_df.agg(avg("log_price")).first()[0]
        metrics = scored.agg(
            count("log_price").alias("priced_tickets"),
            _mean_absolute_error(col("log_estimate")).alias("mean_log_error"),
            _mean_absolute_error(lit(mean_log_price)).alias("error_of_mean_price"),
        )
        publish_model(store, "estimated_price", fitted_model, metrics.first().asDict())
    return scored.select(*output_cols, exp("log_estimate").alias("estimated_price"))


def _build_features() -> dict[str, Column]:
    days_ahead = datediff("departure_date", "ticketing_date")
    arrival_cols = [f"segment{slot}_arrival_city" for slot in SEGMENT_SLOTS]
    return {
        "cabin": col("class_of_service"),
        "channel": col("booked_via"),
        "airline": clean_name("segment1_airline"),
        "origin": clean_name("segment1_departure_city"),
        "first_stop": clean_name(arrival_cols[0]),
        "segments": size(array_compact(array(*arrival_cols))).cast("string"),
        "month": month("departure_date").cast("string"),
        "log_days_ahead": log1p(greatest(days_ahead, lit(0))),
        "is_ticketed": days_ahead.isNotNull(),
    }


def _mean_absolute_error(prediction: Column) -> Column:
    return avg(F.abs(col("log_price") - prediction))
