"""Predict which objects are about to become idle."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.functions.times import moment, seconds_between
from waveplan.operators.access import OBJECT_KEY
from waveplan.session import checkpoint_to_storage

HISTORY_DAYS = 90
SECONDS_PER_DAY = 86_400


def predict_idle(accesses: DataFrame, cutoff: datetime, horizon_days: int) -> DataFrame:
    """Predict the probability that each object used in the 90 days before ``cutoff`` goes unread for the horizon.

    The model is trained on examples from one horizon earlier, whose labels were all known at the cutoff.
    ``went_idle`` is the actual outcome, returned for evaluation only; it does not affect the prediction.
    """
    horizon = timedelta(days=horizon_days)
    start_time = F.col("query_start_time")
    history_start = cutoff - horizon - timedelta(days=HISTORY_DAYS)
    accesses_with_age = accesses.where(
        (start_time >= moment(history_start)) & (start_time < moment(cutoff + horizon))
    ).withColumn(
        "age",
        seconds_between(start_time, moment(cutoff)).cast("double") / SECONDS_PER_DAY,
    )
    age = F.col("age")
    examples = checkpoint_to_storage(
        accesses_with_age.groupBy(*OBJECT_KEY).agg(
            F.count_distinct(
                F.when(_is_in_history_window(age), F.col("query_id"))
            ).alias("prior_queries"),
            _build_training_example(age, horizon_days).alias("now"),
            _build_training_example(age - horizon_days, horizon_days).alias("earlier"),
        )
    )
    training_data = examples.where("earlier.was_used").select(
        array_to_vector(F.col("earlier.features")).alias("features"),
        F.col("earlier.went_idle").cast("double").alias("label"),
    )
    probability = _fit_logistic_regression(training_data, F.col("now.features")).alias(
        "idle_probability"
    )
    return examples.where("now.was_used").select(
        *OBJECT_KEY, "prior_queries", "now.went_idle", probability
    )


def _fit_logistic_regression(training_data: DataFrame, features: Column) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over ``features``.

    Falls back to the Laplace-smoothed base rate if either class is missing from the training data.
    """
    example_count, idle_count = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if idle_count in (0, example_count):
        return F.lit((idle_count + 1) / (example_count + 2))
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training_data)
    weights = model.coefficients.toArray().tolist()
    return 1 / (
        1
        + F.exp(
            -sum(
                (features[i] * weight for i, weight in enumerate(weights)),
                model.intercept,
            )
        )
    )


def _is_in_history_window(age: Column, days: int = HISTORY_DAYS) -> Column:
    return (age > 0) & (age <= days)


def _build_training_example(age: Column, horizon_days: int) -> Column:
    """Build an aggregate expression for an object's features and label, as of the time when ``age`` (in days) is 0."""
    past_age = F.when(_is_in_history_window(age), age)
    active_weeks_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1), (past_age / 7).cast("int"))
    )
    features = F.array(
        *(
            F.log1p(F.count_if(_is_in_history_window(age, days)))
            for days in (7, 30, HISTORY_DAYS)
        ),
        F.bit_count(active_weeks_mask).cast("double"),
        F.min(past_age),
        F.max(past_age),
    )
    return F.struct(
        (F.count(past_age) > 0).alias("was_used"),
        features.alias("features"),
        (F.count_if((age <= 0) & (age > -horizon_days)) == 0).alias("went_idle"),
    )
