"""Impute yearly commits with cross-fitted ridge regression where the commit activity request failed."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    expm1,
    flatten,
    get,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from libgauge.functions import dates
from libgauge.functions.arrays import array_literal, array_sum_float
from libgauge.models.features import indicator, log1p_or_zero
from libgauge.plans.history import dated, latest_snapshot
from libgauge.session import materialize

NUM_FOLDS = 10
RIDGE_PENALTY = 1.0
MIN_OBSERVED_DAYS = 14
MAX_LOG_COMMITS = 40.0


def estimate_yearly_commits(repo_snapshots: DataFrame) -> DataFrame:
    """Return a `commits_estimate` for every library, along with `commits_last_year` where available.

    Libraries are hashed into folds, and each fold is scored by a model trained on the other folds. This prevents
    target leakage, so the error on observed values is a fair estimate of the error on missing ones.
    """
    features = _build_features()
    libraries = materialize(
        _summarize_libraries(repo_snapshots).select(
            "name",
            "commits_last_year",
            pmod(xxhash64("name"), lit(NUM_FOLDS)).cast("int").alias("fold"),
            array(*features).alias("features"),
        )
    )
    models = array_literal(
        _fit_out_of_fold_weights(libraries, len(features)).tolist(), "array<double>"
    )
    log_commits = array_sum_float(
        zip_with(
            "features", get(models, "fold"), lambda feature, weight: feature * weight
        )
    )
    estimate = expm1(least(greatest(log_commits, lit(0.0)), lit(MAX_LOG_COMMITS)))
    return libraries.select(
        "name", "commits_last_year", estimate.alias("commits_estimate")
    )


def _summarize_libraries(repo_snapshots: DataFrame) -> DataFrame:
    """Return each library's latest snapshot with its first and last positive `total_commits` observations."""
    observation = when(
        col("total_commits") > 0, struct("collected_at", "total_commits")
    )
    yearly_commits = col("commits_last_year")
    return (
        dated(repo_snapshots)
        .groupBy("name")
        .agg(
            latest_snapshot().alias("latest"),
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
        )
        .select("name", "latest.*", "first", "last")
        .withColumn("commits_last_year", when(yearly_commits >= 0, yearly_commits))
    )


def _build_features() -> list[Column]:
    def days_between(start: str, end: str) -> Column:
        return dates.micros_between(start, end) / dates.MICROS_PER_DAY

    observed_days = days_between("first.collected_at", "last.collected_at")
    commit_delta = col("last.total_commits") - col("first.total_commits")
    annualized_commits = when(
        observed_days >= MIN_OBSERVED_DAYS, 365.0 * commit_delta / observed_days
    )
    return [
        lit(1.0),
        log1p_or_zero("stars"),
        log1p_or_zero("total_contributors"),
        log1p_or_zero("last.total_commits"),
        log1p_or_zero(days_between("created_at", "collected_at")),
        log1p_or_zero(days_between("updated_at", "collected_at")),
        log1p_or_zero(annualized_commits),
        indicator(annualized_commits.isNull()),
        indicator(annualized_commits <= 0),
    ]


def _fit_out_of_fold_weights(libraries: DataFrame, num_features: int) -> np.ndarray:
    """Fit one weight vector per fold. All normal equations are summed in one pass, and only the sums are collected."""
    augmented_row = array_append("features", log1p("commits_last_year"))
    products = flatten(
        transform("features", lambda left: transform("row", lambda right: left * right))
    )
    sums = (
        libraries.filter("commits_last_year IS NOT NULL")
        .withColumn("row", augmented_row)
        .select("fold", posexplode(products).alias("cell", "product"))
        .groupBy("fold", "cell")
        .sum("product")
    )
    equations = np.zeros((NUM_FOLDS, num_features * (num_features + 1)))
    for fold, cell, total in sums.collect():
        equations[fold, cell] = total
    train_equations = [
        np.delete(equations, fold, axis=0)
        .sum(axis=0)
        .reshape(num_features, num_features + 1)
        for fold in range(NUM_FOLDS)
    ]
    return np.array(
        [
            np.linalg.solve(
                eq[:, :-1] + RIDGE_PENALTY * np.eye(num_features), eq[:, -1]
            )
            for eq in train_equations
        ]
    )
