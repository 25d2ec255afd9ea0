"""Shared helpers for training, scoring, saving and evaluating models.

All models are linear over hashed features. Feature hashing needs no vocabulary, so nulls and unseen
categories, such as a new airport, carry no weight, and model size is independent of the data.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tourledger.operators.frames import create_literal_df
from tourledger.operators.lookups import lookup_join
from tourledger.sources.store import Store

log = logging.getLogger(__name__)

MODEL_QUALITY = "model_quality"
_NUM_HASHED_FEATURES = 2**14
_NUM_FOLDS = 5


def fit(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, l2_penalty: float = 1.0
) -> PipelineModel:
    """Fit a logistic regression for a boolean label, or a linear regression for a numeric one.

    ``l2_penalty`` is divided by the row count, so regularization weakens as the training set grows.
    With no training data, the model always predicts 0.5 (classification) or 0 (regression).
    """
    is_classification = dict(df.dtypes)[label_col] == "boolean"
    train_df = df.select(*feature_cols, col(label_col).cast("double").alias("label"))
    row_count = train_df.count()
    if not row_count:
        log.warning("there is nothing to learn %s from", label_col)
        placeholder_labels = (
            [(0.0,), (1.0,)] if is_classification else [(-1.0,), (1.0,)]
        )
        train_df = train_df.unionByName(
            create_literal_df(
                train_df.sparkSession, placeholder_labels, "label double"
            ),
            True,
        )

    params = {
        "regParam": l2_penalty / max(row_count, 1),
        "standardization": False,
        "tol": 1e-4,
    }
    estimator = (
        LogisticRegression(family="binomial", **params)
        if is_classification
        else LinearRegression(solver="l-bfgs", **params)
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, estimator]).fit(train_df)


def score(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability or the regression prediction as ``output_col``."""
    scored = model.transform(df)
    is_classification = "probability" in scored.columns
    prediction = (
        vector_to_array(col("probability"))[1]
        if is_classification
        else col("prediction")
    )
    return scored.select(*df.columns, prediction.alias(output_col))


def publish_model(
    store: Store, name: str, model: PipelineModel, metrics: Mapping[str, float | None]
) -> None:
    """Save a new model version and record its path and evaluation metrics."""
    version = uuid.uuid4().hex
    path = f"{store.folder}/models/{name}/{version}"
    model.save(path)
    log.info("%s: %s", name, dict(metrics))
    rows = [
        (name, path, metric, None if v is None else float(v))
        for metric, v in metrics.items()
    ]
    schema = "model string, path string, metric string, value double"
    store.append(MODEL_QUALITY, create_literal_df(store.spark, rows, schema), version)


def with_target_encoding(
    df: DataFrame, category_col: str, label_col: str, row_key: str, output_col: str
) -> DataFrame:
    """Add an out-of-fold target encoding: the smoothed log-odds of ``label_col`` per category.

    This avoids fitting one weight per category, as there may be millions. ``label_col`` must be
    null for rows outside the training set. Each training row is encoded using only the other folds
    to prevent target leakage.
    """
    fold = when(
        isnotnull(label_col), pmod(xxhash64(row_key), lit(_NUM_FOLDS)).cast("int")
    )

    def compute_log_odds(excluded_fold: int) -> Column:
        is_included = fold != excluded_fold
        positives = count_if(is_included & col(label_col))
        negatives = count_if(is_included & ~col(label_col))
        return F.log((positives + 2) / (negatives + 2))

    log_odds_by_fold = array(*map(compute_log_odds, range(_NUM_FOLDS + 1))).alias(
        "_odds"
    )
    encodings = (
        df.filter(isnotnull(label_col)).groupBy(category_col).agg(log_odds_by_fold)
    )
    row_encoding = get("_odds", coalesce(fold, lit(_NUM_FOLDS)))
    return (
        lookup_join(df, encodings, [category_col])
        .withColumn(output_col, row_encoding)
        .drop("_odds")
    )


def compute_classification_metrics(
    scored: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Compute the row count, ROC AUC and Brier score over rows with a non-null label."""
    labeled = scored.filter(isnotnull(label_col))
    error = col(probability_col) - col(label_col).cast("double")
    # Bin probabilities to three decimals to limit the number of rows collected to the driver.
    bins = labeled.groupBy(F.round(probability_col, 3)).agg(
        count_if(label_col), count_if(~col(label_col)), F.sum(error * error)
    )
    positives = negatives = concordant_pairs = squared_error = 0
    for _, bin_positives, bin_negatives, bin_squared_error in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        squared_error += bin_squared_error
    row_count = positives + negatives
    pair_count = positives * negatives
    return {
        "known_outcomes": row_count,
        "area_under_roc": concordant_pairs / pair_count if pair_count else None,
        "brier_score": squared_error / row_count if row_count else None,
    }
