"""Test model quality on held-out data and check for target leakage."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from libgauge import schemas
from libgauge.functions import dates
from libgauge.models.commit_estimates import estimate_yearly_commits
from libgauge.models.communities import find_communities
from libgauge.models.dormancy import predict_dormancy
from libgauge.models.forecast import forecast_downloads
from libgauge.models.segments import METRICS, segment_libraries
from libgauge.plans.contributors import extract_memberships
from libgauge.queries import estimates, estimates_sql
from libgauge.sources.inputs import Dataset
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    download,
    entry,
    make_df,
    collect_records,
    snapshot,
)


@pytest.mark.parametrize("dataset, allowed", [("regular", 1.0), ("large", 0.9)])
def test_forecast_beats_last_week_baseline(spark, request, dataset, allowed):
    pdf = estimates.download_forecast(
        spark, request.getfixturevalue(dataset)
    ).toPandas()
    assert (pdf.forecast - pdf.actual).abs().sum() < allowed * (
        pdf.baseline - pdf.actual
    ).abs().sum()


def test_forecast_reports_actuals_without_target_leakage(spark, odd):
    forecast_df = estimates.download_forecast(spark, odd)
    dataset = Dataset(spark, odd)
    assert_matches_sql(
        forecast_df.drop("forecast"), odd, estimates_sql.FORECAST_ACTUALS
    )
    first_week = date(2025, 6, 2)
    columns = ("pypi_name", "week_start", "forecast")
    history_df = dataset.downloads.where(dates.is_before_date("timestamp", first_week))
    backtest_df = forecast_downloads(history_df, dataset.registry, first_week, 4)
    assert collect_multiset(backtest_df, *columns) == collect_multiset(
        forecast_df, *columns
    )
    assert all(
        0 <= value < float("inf")
        for (value,) in collect_multiset(forecast_df, "forecast")
    )


def test_forecast_tracks_new_and_sustained_levels_but_ignores_isolated_spikes(spark):
    histories = {
        "new": [7_000] * 6,
        "first week": [700],
        "risen": [700] * 6 + [5] * 20,
        "spike": [5, 700] + [5] * 20,
        "once large": [0] * 27 + [300] * 3,
    }
    first_week = date(2025, 6, 2)
    events = [
        download(name, str(dates.days_before(first_week, 7 * weeks_ago)))
        for name, weekly_counts in histories.items()
        for weeks_ago, count in enumerate(weekly_counts, start=1)
        for _ in range(count)
    ]
    registry_df = make_df(
        spark, schemas.REGISTRY, [entry(1, name, name) for name in histories]
    )
    forecast_df = forecast_downloads(
        make_df(spark, schemas.FILE_DOWNLOADS, events), registry_df, first_week, 1
    )
    forecasts = dict(list(collect_multiset(forecast_df, "pypi_name", "forecast")))
    assert (forecasts["new"], forecasts["first week"]) == (7_000, 700)
    assert (
        650 < forecasts["risen"] <= 700
        and 5 <= forecasts["spike"] <= 8
        and forecasts["once large"] > 0
    )


@pytest.mark.parametrize("dataset", ["regular", "large"])
def test_dormancy_prediction_meets_auc_and_brier_score_thresholds(
    spark, request, dataset
):
    pdf = (
        estimates.dormancy_prediction(spark, request.getfixturevalue(dataset))
        .toPandas()
        .dropna()
    )
    is_idle = pdf.went_idle.astype(bool)
    roc_auc = (pdf.probability.rank()[is_idle].mean() - (is_idle.sum() + 1) / 2) / (
        ~is_idle
    ).sum()
    assert roc_auc >= 0.8
    assert ((pdf.probability - is_idle) ** 2).mean() <= 0.75 * is_idle.var(ddof=0)


def test_dormancy_prediction_reports_outcomes_without_target_leakage(spark, odd):
    predictions_df = estimates.dormancy_prediction(spark, odd)
    cutoff = date(2025, 3, 1)
    assert_matches_sql(
        predictions_df.drop("probability"), odd, estimates_sql.DORMANCY_OUTCOMES
    )
    backtest_df = predict_dormancy(
        Dataset(spark, odd).repo_snapshots.where(
            dates.is_before_date("collected_at", cutoff)
        ),
        cutoff,
    )
    probabilities = dict(list(collect_multiset(predictions_df, "name", "probability")))
    assert dict(
        list(collect_multiset(backtest_df, "name", "probability"))
    ) == pytest.approx(probabilities, abs=1e-9)
    assert all(0 <= probability <= 1 for probability in probabilities.values())


@pytest.mark.parametrize("dataset", ["regular", "large"])
def test_commit_estimates_beat_median_baseline(spark, request, dataset):
    pdf = (
        estimates.missing_commits_estimate(spark, request.getfixturevalue(dataset))
        .toPandas()
        .dropna()
    )
    log_actual = np.log1p(pdf.commits_last_year)
    log_estimated = np.log1p(pdf.commits_estimate)
    assert (log_estimated - log_actual).abs().mean() <= 0.5 * (
        log_actual - log_actual.median()
    ).abs().mean()


def test_estimates_and_segments_cover_expected_libraries(spark, odd):
    estimates_df = estimates.missing_commits_estimate(spark, odd)
    segments_df = estimates.library_segments(spark, odd)
    assert_matches_sql(
        estimates_df.drop("commits_estimate"), odd, estimates_sql.KNOWN_YEARLY_COMMITS
    )
    assert_matches_sql(
        segments_df.drop("segment"), odd, estimates_sql.SEGMENTED_LIBRARIES
    )


def test_commit_estimates_have_no_target_leakage(spark, odd):
    snapshots_df = Dataset(spark, odd).repo_snapshots
    is_target = col("name") == "alpha"
    overrides = {
        column: when(is_target, 10**9).otherwise(col(column))
        for column in schemas.REPO_COUNTS[-2:]
    }
    baseline, perturbed = (
        dict(
            list(
                collect_multiset(
                    estimate_yearly_commits(df), "name", "commits_estimate"
                )
            )
        )
        for df in (snapshots_df, snapshots_df.withColumns(overrides))
    )
    assert perturbed["alpha"] == pytest.approx(
        baseline["alpha"]
    ) and perturbed != pytest.approx(baseline)
    assert all(0 <= estimate < float("inf") for estimate in baseline.values())


@pytest.mark.parametrize("dataset", ["regular", "large"])
def test_segments_are_compact(spark, request, dataset):
    pdf = estimates.library_segments(spark, request.getfixturevalue(dataset)).toPandas()
    points = np.log1p(pdf[list(METRICS)].to_numpy(float))
    points, segments = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    buckets = np.array_split(points[points.sum(axis=1).argsort()], 5)
    assert ((points - centroids[segments]) ** 2).sum() <= sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in buckets
    )


def test_segmentation_groups_identical_libraries_and_drops_invalid_ones(spark):
    metrics = dict.fromkeys(METRICS, 3)
    rows = [snapshot(name, "2025-01-01", **metrics) for name in ("a", "b", "outdated")]
    rows += [
        snapshot("outdated", "2025-02-01"),
        snapshot("negative", "2025-01-01", **metrics | {"forks": -1}),
    ]
    segments_df = segment_libraries(make_df(spark, schemas.REPO_SNAPSHOTS, rows), 5)
    assert collect_multiset(segments_df, "name", "segment") == Counter(
        [("a", 0), ("b", 0)]
    )


def test_recovers_planted_communities_despite_bridges_and_hub_contributor(spark):
    rng = random.Random(2)
    planted = {f"{group}/{i}": group for group in range(8) for i in range(15)}
    members = {
        (name, 100 * group + person)
        for name, group in planted.items()
        for person in rng.sample(range(9), 5)
    }
    members |= {
        (name, 100 * rng.randrange(8)) for name in rng.sample(sorted(planted), 20)
    }
    members |= {(name, -1) for name in planted} | {
        ("loner", 9_999),
        ("loner", -1),
        ("deserted", None),
    }
    records = collect_records(
        find_communities(
            make_df(spark, "name string, person bigint", sorted(members, key=str))
        )
    )

    communities = defaultdict(set)
    for row in records:
        communities[row["community"]].add(row["name"])
    expected = [
        {name for name in planted if planted[name] == group} for group in range(8)
    ] + [{"loner"}, {"deserted"}]
    assert communities == {min(names): names for names in expected}
    assert all(
        row["community_size"] == len(communities[row["community"]]) for row in records
    )


def test_libraries_sharing_one_contributor_form_one_community_at_any_size(spark):
    members = [
        (f"{size}/{i}", size) for size in (2, 50, 51, 1_000) for i in range(size)
    ]
    communities_df = find_communities(
        make_df(spark, "name string, person bigint", members)
    )
    assert collect_multiset(communities_df, "community_size") == {
        (size,): size for size in (2, 50, 51, 1_000)
    }


def test_disconnected_libraries_do_not_affect_existing_communities(spark, regular):
    members_df = extract_memberships(Dataset(spark, regular).responses).select(
        "name", "person"
    )
    disconnected_df = spark.range(20_000).selectExpr(
        "'stranger ' || id", "-1 - id DIV 2"
    )
    communities_df = find_communities(members_df.union(disconnected_df)).where(
        "name NOT LIKE 'stranger %'"
    )
    assert collect_multiset(communities_df) == collect_multiset(
        find_communities(members_df)
    )


def test_most_shared_contributors_are_intra_community(spark, large):
    pdf = estimates.library_communities(spark, large).toPandas()
    assert pdf.people_at_home.sum() >= 0.8 * pdf.shared_people.sum()
    assert pdf.community_size.max() <= 0.1 * len(pdf)
