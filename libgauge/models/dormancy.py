"""Predicting which libraries will go quiet, by logistic regression on their own earlier history."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_and,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    date_sub,
    exp,
    explode,
    isnull,
    lit,
    struct,
    transform,
    trunc,
    unix_date,
    when,
)

from libgauge.functions import dates
from libgauge.models.features import indicator, log1p_or_zero
from libgauge.plans.history import dated
from libgauge.session import materialize_with_metrics

# The outcome is that of the third month after a cut-off, so the newest cut-off with a known one is three back.
MONTHS_AHEAD = 2
RECENT_DAYS = 61
REGULARIZATION = 0.005
TOLERANCE = 1e-4


def predict_dormancy(repo_snapshots: DataFrame, cutoff: date) -> DataFrame:
    """The `probability` that each library has no commits in the third month from `cutoff`, a first of a month.

    The model learns from all earlier cut-offs whose outcome was known by then, so nothing later can leak into it.
    `went_idle` is what really happened, where the snapshots already tell.
    """
    known = dated(repo_snapshots).filter(dates.is_before_date("collected_at", cutoff))
    with_outcome = add_months(dates.utc_month_start("collected_at"), -MONTHS_AHEAD)
    earlier = sorted(
        day for (day,) in known.select(unix_date(with_outcome)).distinct().collect()
    )
    is_example = (col("cutoff") < cutoff) & col("went_idle").isNotNull()
    cases, counted = materialize_with_metrics(
        _build_labeled_examples(repo_snapshots, [dates.epoch_day(cutoff), *earlier]),
        idle=count_if(is_example & col("went_idle")),
        active=count_if(is_example & ~col("went_idle")),
    )
    # With only one kind of outcome there is nothing to learn but the base rate.
    log_odds = lit(math.log((counted["idle"] + 1) / (counted["active"] + 1)))
    if counted["idle"] and counted["active"]:
        log_odds = _fit_logistic_regression(cases.filter(is_example))
    probability = 1 / (1 + exp(-log_odds))
    return cases.filter(col("cutoff") == cutoff).select(
        "name", "went_idle", probability.alias("probability")
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """The trained model as a plain column expression, which scores in generated code."""
    features = _build_feature_columns()
    training = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col("went_idle").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=TOLERANCE).fit(training)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(model.intercept))


def _build_labeled_examples(repo_snapshots: DataFrame, cutoffs: list[int]) -> DataFrame:
    """One row per library and cut-off, given in days since 1970: what was known before it, and the outcome."""
    day = dates.to_utc_date("collected_at")
    cutoff = col("cutoff")
    is_known = day < cutoff
    is_recent = is_known & (day >= date_sub(cutoff, RECENT_DAYS))
    is_outcome = trunc(day, "month") == add_months(cutoff, MONTHS_AHEAD)
    monthly = col("commits_last_month")

    def last_known(column: str) -> Column:
        return F.max(
            when(is_known & (col(column) >= 0), struct("collected_at", column))
        )[column]

    return (
        dated(repo_snapshots)
        .withColumn("cutoff", explode(transform(lit(cutoffs), date_from_unix_date)))
        .filter(is_known | is_outcome)
        .groupBy("name", "cutoff")
        .agg(
            F.max(is_known).alias("is_known"),
            last_known("commits_last_month").alias("last_month"),
            last_known("commits_last_year").alias("last_year"),
            avg(when(is_recent & (monthly >= 0), monthly)).alias("recent_mean"),
            avg(when(is_recent, (monthly == 0).cast("int"))).alias("recent_idle_share"),
            bool_and(when(is_outcome, monthly == 0)).alias("went_idle"),
        )
        .filter("is_known")
    )


def _build_feature_columns() -> list[Column]:
    return [
        log1p_or_zero("last_month"),
        log1p_or_zero("last_year"),
        log1p_or_zero("recent_mean"),
        coalesce("recent_idle_share", lit(0.0)),
        indicator(col("last_month") == 0),
        indicator(isnull("last_month")),
    ]
