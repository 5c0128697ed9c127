"""End-to-end tests for the refresh job: phase ordering, failure handling, restarts and the CLI."""

import json
from dataclasses import replace
from datetime import date

import pytest

from libgauge import cli, schemas
from libgauge.functions.text import is_null_or_empty
from libgauge.jobs import refresh
from libgauge.jobs.mart import mart_table
from libgauge.jobs.staging import StagingArea
from libgauge.queries import refresh_sql
from libgauge.queries.refresh import full_refresh_source_down
from libgauge.sources.table import Table
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    download,
    entry,
    make_response,
    write_parquet,
)


@pytest.fixture
def settings(tmp_path) -> refresh.RefreshSettings:
    return refresh.RefreshSettings(
        registry=write_parquet(
            tmp_path / "registry.parquet", schemas.REGISTRY, [entry(1, "lib", "p")]
        ),
        responses=write_parquet(
            tmp_path / "responses.parquet",
            schemas.API_RESPONSES,
            [make_response("lib", "repo", {})],
        ),
        downloads=write_parquet(
            tmp_path / "downloads.parquet",
            schemas.FILE_DOWNLOADS,
            [download("p", "2025-06-30")],
        ),
        staging=str(tmp_path / "staging"),
        mart=str(tmp_path / "mart"),
        as_of=date(2025, 6, 30),
    )


def outcome(summary: refresh.RefreshSummary) -> list[tuple]:
    return [(phase.status, phase.rows_written) for phase in summary.phases]


def build_refresh_args(settings: refresh.RefreshSettings) -> list[str]:
    names = ("registry", "responses", "downloads", "staging", "mart", "as_of")
    return [
        "refresh",
        *(f"--{name.replace('_', '-')}={getattr(settings, name)}" for name in names),
    ]


def test_refresh_is_idempotent_per_run_id(spark, settings):
    assert outcome(refresh.run_refresh(spark, settings)) == [("SUCCESS", 1)] * 3
    assert outcome(refresh.run_refresh(spark, settings)) == [("SUCCESS", 0)] * 3
    assert outcome(refresh.run_refresh(spark, replace(settings, run_id="again")))[
        -1
    ] == ("SUCCESS", 4)


def test_refresh_accepts_single_document_registry(spark, settings, tmp_path):
    library = {
        "name": "lib",
        "github_owner": "acme",
        "github_repo": "lib",
        "pypi_package": "p",
    }
    (tmp_path / "libraries.json").write_text(
        json.dumps({"libraries": [library]}, indent=2)
    )
    refresh.run_refresh(
        spark, replace(settings, registry=str(tmp_path / "libraries.json"))
    )
    assert collect_multiset(
        mart_table(spark, settings.mart).read(), "name", "downloads_last_month"
    ) == {("lib", 1): 1}


@pytest.mark.parametrize(
    "change", [{"mart": ""}, {"downloads": None}, {"mart": "same", "staging": "same/"}]
)
def test_invalid_settings_are_rejected_before_any_write(
    spark, settings, tmp_path, change
):
    with pytest.raises(refresh.InvalidSettingsError):
        refresh.run_refresh(spark, replace(settings, **change))
    assert not (tmp_path / "staging").exists()


def test_phase_failure_is_isolated_and_recovered_on_retry(spark, settings):
    with pytest.raises(refresh.RefreshFailedError, match="PARTIAL/FAILED") as exc_info:
        refresh.run_refresh(
            spark, replace(settings, downloads=settings.downloads + "-down")
        )
    assert outcome(exc_info.value.summary) == [
        ("SUCCESS", 1),
        ("FAILED", 0),
        ("SUCCESS", 1),
    ]
    assert collect_multiset(
        mart_table(spark, settings.mart).read(), "name", "pypi_name"
    ) == {("lib", None): 1}

    assert outcome(refresh.run_refresh(spark, settings)) == [
        ("SUCCESS", 0),
        ("SUCCESS", 1),
        ("SUCCESS", 1),
    ]
    assert collect_multiset(
        mart_table(spark, settings.mart).read(), "name", "pypi_name"
    ) == {("lib", "p"): 1}


def test_crash_before_commit_causes_no_data_loss_or_duplicates(
    spark, settings, monkeypatch
):
    original_publish = Table._publish
    staging = StagingArea(spark, settings.staging)

    def crash_on_downloads_commit(table, commit):
        if table.location == staging.download_snapshots.location:
            raise KeyboardInterrupt
        original_publish(table, commit)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_publish", crash_on_downloads_commit)
        refresh.run_refresh(spark, settings)
    assert staging.download_snapshots.read().count() == 0

    assert outcome(refresh.run_refresh(spark, settings)) == [
        ("SUCCESS", 0),
        ("SUCCESS", 1),
        ("SUCCESS", 1),
    ]
    assert (
        staging.repo_snapshots.read().count(),
        staging.download_snapshots.read().count(),
    ) == (1, 1)


def test_outage_summary_matches_sql(spark, odd):
    summary_df = full_refresh_source_down(spark, odd)
    assert_matches_sql(
        summary_df.withColumn("error", ~is_null_or_empty("error")),
        odd,
        refresh_sql.OUTAGE_SUMMARY,
    )


def test_exit_code_is_zero_only_when_all_phases_succeed(spark, settings, tmp_path):
    assert (
        cli.main(
            build_refresh_args(
                replace(settings, responses=settings.responses + "-down")
            )
        )
        == 1
    )
    assert cli.main(build_refresh_args(settings)) == 0
    assert (
        cli.main(
            ["export", "--table", settings.mart, "--output", str(tmp_path / "copy")]
        )
        == 0
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "copy")), "name", "downloads_last_month"
    ) == {("lib", 1): 1}


def test_collect_option_requires_token(spark, settings, monkeypatch, caplog):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    assert cli.main([*build_refresh_args(settings), "--collect"]) == 1
    assert cli.TOKEN_ENV_VAR in caplog.text


def test_cli_updates_mart_view_and_writes_log_file(spark, settings, tmp_path):
    for run_id, expected_count in (("first", 1), ("second", 4)):
        options = [f"--run-id={run_id}", "--view=tech_metrics"]
        assert (
            cli.main(
                [
                    f"--log-file={tmp_path}/refresh.log",
                    *build_refresh_args(settings),
                    *options,
                ]
            )
            == 0
        )
        assert spark.table("tech_metrics").count() == expected_count
    assert (tmp_path / "refresh.log").read_text().count("SUCCESS after") == 2
