"""Classify transactions as credit or debit from the amount's magnitude and roundness and the day of month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    dayofmonth,
    element_at,
    exp,
    least,
    lit,
    log1p,
    rint,
    when,
)

from tallyhouse.folders import checkpoint
from tallyhouse.models.ledger import CREDIT, DATE, DEBIT, TRANSACTION_TYPES

DAYS_OF_MONTH = range(1, 32)
SIZE_STEP = 0.25
# Cap on the natural log of the amount; larger values add no predictive signal.
MAX_SIZE = 9.0
REGULARIZATION = 0.001
NEWTON_STEPS = 8


def is_labelled() -> Column:
    """Return whether the transaction type is exactly credit or debit. The result is never null."""
    return coalesce(col("transaction_type").isin(*TRANSACTION_TYPES), lit(False))


def fit(labelled: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression and return a function that adds its predictions to transactions.

    There are at most a few thousand feature combinations. Rows are counted per combination in one
    pass and the counts serve as sample weights, so training uses every row but reads each only once.
    """
    label = (col("transaction_type") == CREDIT).cast("double")
    feature_counts = (
        _with_features(labelled)
        .groupBy("size", "is_round", "day_of_month", label.alias("label"))
        .count()
    )
    day_indicators = [
        (col("day_of_month") == day).cast("double") for day in DAYS_OF_MONTH
    ]
    terms = [*_numeric_terms(), *day_indicators]
    # One all-zero row per class keeps the fit defined when a class is missing or the input is empty.
    prior = labelled.sparkSession.range(0, 2, numPartitions=1).select(
        array_repeat(lit(0.0), len(terms)), col("id").cast("double"), lit(1)
    )
    # A deterministic row order makes the fitted coefficients bit-for-bit reproducible.
    training = feature_counts.select(
        array(*terms).alias("features"), "label", "count"
    ).union(prior)
    training = training.repartition(1).sortWithinPartitions("features", "label")
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="count",
        regParam=REGULARIZATION,
        maxIter=NEWTON_STEPS,
    )
    model = estimator.fit(
        checkpoint(training.withColumn("features", array_to_vector(col("features"))))
    )
    weights = model.coefficients.toArray().tolist()

    def predict(transactions: DataFrame) -> DataFrame:
        logit = model.intercept + element_at(
            lit(weights[-len(DAYS_OF_MONTH) :]), col("day_of_month")
        )
        logit = sum(
            (weight * term for weight, term in zip(weights, _numeric_terms())), logit
        )
        probability = 1 / (1 + exp(-logit))
        return _with_features(transactions).select(
            *transactions.columns,
            when(probability >= 0.5, CREDIT).otherwise(DEBIT).alias("predicted_type"),
            probability.alias("credit_probability"),
        )

    return predict


def _with_features(transactions: DataFrame) -> DataFrame:
    log_amount = least(log1p(F.abs(col("amount").cast("double"))), lit(MAX_SIZE))
    return transactions.withColumns(
        {
            "size": rint(log_amount / SIZE_STEP) * SIZE_STEP,
            "is_round": (col("amount").cast("double") % 10 == 0).cast("double"),
            "day_of_month": dayofmonth(DATE),
        }
    )


def _numeric_terms() -> list[Column]:
    return [col("size"), col("is_round"), col("size") * col("is_round")]
