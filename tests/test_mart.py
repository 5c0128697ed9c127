"""Tests for publishing the mart and maintaining its upstream staging tables."""

from collections import Counter
from datetime import date

import pytest

from libgauge import schemas
from libgauge.jobs import mart as jobs
from libgauge.jobs.staging import (
    StagingArea,
    DownsampleResult,
    thin_repo_snapshots,
    validate_repo_snapshots,
)
from libgauge.plans import history
from libgauge.plans import mart as plans
from libgauge.queries.common import create_staging_copy
from libgauge.sources.table import Table
from tests.support import (
    collect_multiset,
    with_task_failure,
    make_df,
    collect_records,
    snapshot,
)

COMPARED_COLUMNS = ("name", "stars", "downloads_last_year")


@pytest.fixture
def staging(spark, tmp_path) -> StagingArea:
    staging_area = StagingArea(spark, str(tmp_path / "staging"))
    repos = [snapshot("b", "2025-01-01", stars=1), snapshot("b", "2025-02-01", stars=2)]
    repos += [snapshot("a", "2025-01-01", stars=3)]
    downloads = [("b", "pb", 100, 9, 100)] * 2 + [
        ("b", "pb", 150, 5, 90),
        ("no repo", "pc", 1, 1, 1),
    ]
    staging_area.repo_snapshots.append(make_df(spark, schemas.REPO_SNAPSHOTS, repos))
    staging_area.download_snapshots.append(
        make_df(spark, schemas.DOWNLOAD_SNAPSHOTS, downloads)
    )
    return staging_area


@pytest.fixture
def mart(spark, tmp_path) -> Table:
    return jobs.mart_table(spark, str(tmp_path / "mart"))


def test_rebuild_selects_highest_yearly_count_and_keeps_ties(spark, staging, mart):
    assert jobs.rebuild_mart(spark, staging.folder, mart.location).rows == 3
    actual = [
        tuple(row.values())
        for row in collect_records(mart.read().select(*COMPARED_COLUMNS))
    ]
    assert actual == [("a", 3, None), ("b", 2, 100), ("b", 2, 100)]


def test_one_row_per_library_selects_latest_count(spark, staging, mart):
    jobs.rebuild_mart(spark, staging.folder, mart.location)
    jobs.rebuild_mart(spark, staging.folder, mart.location, one_row_per_library=True)
    assert collect_multiset(mart.read(), *COMPARED_COLUMNS) == Counter(
        [("a", 3, None), ("b", 2, 90)]
    )


def test_failed_rebuild_or_merge_leaves_mart_unchanged(
    spark, staging, mart, monkeypatch
):
    jobs.rebuild_mart(spark, staging.folder, mart.location, before=date(2025, 2, 1))
    rows_before = collect_multiset(mart.read())
    original_plan = plans.mart_rows
    monkeypatch.setattr(
        plans, "mart_rows", lambda *dfs: with_task_failure(original_plan(*dfs))
    )
    with pytest.raises(Exception, match="a made-up failure"):
        jobs.rebuild_mart(spark, staging.folder, mart.location)
    with pytest.raises(Exception, match="a made-up failure"):
        jobs.merge_into_mart(spark, staging.folder, mart.location, date(2025, 2, 1))
    assert collect_multiset(mart.read()) == rows_before


def test_missing_staging_location_does_not_truncate_mart(spark, staging, mart):
    jobs.rebuild_mart(spark, staging.folder, mart.location)
    with pytest.raises(FileNotFoundError):
        jobs.rebuild_mart(spark, staging.folder + "-typo", mart.location)
    assert mart.read().count() == 3


def test_history_and_merge_jobs_raise_on_missing_location(
    spark, staging, mart, tmp_path
):
    with pytest.raises(FileNotFoundError, match="Nothing has been staged"):
        jobs.write_attribute_history(
            spark, staging.folder + "-typo", str(tmp_path / "history")
        )
    with pytest.raises(FileNotFoundError, match="no mart"):
        jobs.merge_into_mart(spark, staging.folder, mart.location, date(2025, 2, 1))


def test_merge_matches_full_rebuild_and_is_idempotent(spark, odd, mart):
    staging = create_staging_copy(spark, odd)
    since = date(2025, 3, 1)
    expected = collect_multiset(
        plans.mart_rows(
            staging.repo_snapshots.read(), staging.download_snapshots.read()
        )
    )
    jobs.rebuild_mart(spark, staging.folder, mart.location, before=since)
    assert collect_multiset(mart.read()) != expected
    for _ in range(2):
        jobs.merge_into_mart(spark, staging.folder, mart.location, since)
        assert collect_multiset(mart.read()) == expected


def test_downsampling_reports_row_counts_and_is_idempotent(spark, staging):
    extra_rows = [snapshot("b", "2025-01-20")] * 2 + [
        snapshot("b", "2025-02-02"),
        snapshot(None, "2025-01-01"),
    ]
    staging.repo_snapshots.append(make_df(spark, schemas.REPO_SNAPSHOTS, extra_rows))
    results = [
        thin_repo_snapshots(spark, staging.folder, date(2025, 2, 1)) for _ in range(2)
    ]
    assert results == [
        DownsampleResult(kept=5, removed=2),
        DownsampleResult(kept=5, removed=0),
    ]


def test_failed_downsampling_leaves_staging_unchanged(spark, staging, monkeypatch):
    monkeypatch.setattr(history, "retained", lambda df, _: with_task_failure(df))
    with pytest.raises(Exception, match="a made-up failure"):
        thin_repo_snapshots(spark, staging.folder, date(2025, 2, 1))
    assert staging.repo_snapshots.read().count() == 3


def test_validation_quarantines_invalid_rows_and_counts_violations_per_rule(
    spark, staging, tmp_path
):
    invalid_rows = [
        snapshot("", None, stars=-1),
        snapshot("c", "2025-01-01", commits_last_month=1, forks=-2),
    ]
    staging.repo_snapshots.append(make_df(spark, schemas.REPO_SNAPSHOTS, invalid_rows))
    clean = Table(spark, str(tmp_path / "clean"))
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    violation_counts = validate_repo_snapshots(
        spark, staging.folder, clean.location, quarantine.location
    )
    assert +Counter(violation_counts) == {
        "no_name": 1,
        "no_time": 1,
        "negative_count": 2,
        "half_pair": 1,
    }
    expected_reasons = [
        ("no_name,no_time,negative_count",),
        ("negative_count,half_pair",),
    ]
    assert collect_multiset(quarantine.read(), "reasons") == Counter(expected_reasons)
    assert clean.read().count() == 3
