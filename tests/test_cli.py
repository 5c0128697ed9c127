"""Tests that CLI commands run and that all commands and queries are documented."""

from pathlib import Path

import pytest

from libgauge import cli
from libgauge.queries.catalog import get_all_queries
from libgauge.sources.table import COMMITS_DIR, Table

PROJECT_ROOT = Path(__file__).resolve().parent.parent

# These commands are covered in test_catalog_tables.py.
CATALOG_COMMANDS = ("refresh-catalog", "republish-mart")
# These tables only track progress and may be empty.
METADATA_TABLES = ("refresh_runs", "open_loads")

# One command per line, in dependency order. `{work}` is a fresh temporary directory.
CLI_SCRIPT = """
    adopt-staging {repo_snapshots} {download_snapshots} {staging}
    stage-repos-strictly {clean_responses} {staging}
    stage-repos {responses} {staging} --run-date=2025-06-09
    stage-downloads {registry} {downloads} {staging} --as-of=2025-06-30
    compact --table={work}/staging/github_repo_metrics
    thin-staging {staging} --keep-from=2025-04-01
    validate-staging {staging} --clean={work}/clean --quarantine={work}/unclean
    build-mart {staging} --mart={work}/mart --before=2025-05-01
    merge-mart {staging} --mart={work}/mart --since=2025-05-01
    refresh {registry} {responses} {downloads} {staging} --mart={work}/mart --run-date=2025-06-30
    build-mart-by-id {registry} {staging} --mart={work}/mart_by_id
    archive-retired {registry} {staging} --mart={work}/mart
    propose-moves {registry} --lookups={dataset}/repo_lookups.parquet --output={work}/moves
    publish-view --table={work}/mart --view=mart
    export --table={work}/mart --output=csv::{work}/mart_as_csv
    list-unused --table={work}/mart --keep-versions=1
    month-end-history {staging} {registry} {downloads} --output={work}/months --first=2025-05-01 --last=2025-06-01
    attribute-history {staging} --output={work}/attributes
    quarantine-responses {responses} --quarantine={work}/malformed
    refetch-worklist {registry} {responses} --worklist={work}/worklist
    merge-commit-weeks {responses} --series={work}/weeks
    load-registry {documents} --entries={work}/entries --quarantine={work}/rejected
    merge-registry {documents} --registry={work}/registry --quarantine={work}/rejected
    assign-ids --registry={work}/registry {staging} --output={work}/keyed
    update-rollup {downloads} --rollup={work}/rollup --loaded-through=2025-01-01
    rebuild-rollup {downloads} --rollup={work}/rollup
    snapshot-incrementally {registry} {downloads} --ledger={work}/ledger --snapshots={work}/dated --as-of=2025-06-09
    backfill-downloads {registry} {downloads} --snapshots={work}/dated --first=2025-01-01 --last=2025-02-01
    stream-counts {downloads} {registry} --folder={work}/counts --as-of=2025-06-30
    stream-windows {downloads} {registry} --folder={work}/windows
    stream-bursts {downloads} --folder={work}/bursts
    stream-snapshots {responses} --folder={work}/snapshots
    stream-alerts {responses} --folder={work}/alerts
    stream-mart --repo-snapshots={work}/staging/github_repo_metrics {download_snapshots} --folder={work}/live
    list-queries
    query --name=source_coverage --dataset={dataset} --output={work}/coverage
"""


def test_offline_commands_run_end_to_end(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/api_responses.parquet").filter(
        "request_id = 'lonely'"
    ).write.parquet(f"{tmp_path}/in")
    options = {
        "work": tmp_path,
        "dataset": odd,
        "staging": f"--staging={tmp_path}/staging",
        "registry": f"--registry={odd}/library_registry.parquet",
        "documents": f"--documents={odd}/registry_files.parquet",
        "responses": f"--responses={odd}/api_responses.parquet",
        "clean_responses": f"--responses={tmp_path}/in",
        "downloads": f"--downloads={odd}/file_downloads.parquet",
        "repo_snapshots": f"--repo-snapshots={odd}/github_repo_metrics.parquet",
        "download_snapshots": f"--download-snapshots={odd}/pypi_download_stats.parquet",
    }
    commands = [
        [arg.format(**options) for arg in line.split()]
        for line in CLI_SCRIPT.strip().splitlines()
    ]
    assert {command[0] for command in commands} == set(cli.COMMANDS) - {
        "collect",
        *CATALOG_COMMANDS,
    }
    for command in commands:
        assert cli.main(command) == 0, command
    tables = [
        Table(spark, str(commits_dir.parent))
        for commits_dir in tmp_path.rglob(COMMITS_DIR)
    ]
    tables = [table for table in tables if not table.location.endswith(METADATA_TABLES)]
    assert [table.location for table in tables if not table.commit().folders] == []


def test_strict_staging_fails_on_malformed_run(spark, odd, tmp_path, caplog):
    assert (
        cli.main(
            [
                "stage-repos-strictly",
                f"--responses={odd}/api_responses.parquet",
                f"--staging={tmp_path}",
            ]
        )
        == 1
    )
    assert "These runs were not staged: 2025-06-09" in caplog.text


def test_query_command_accepts_as_of_date_and_rejects_unknown_name(spark, odd, capsys):
    assert (
        cli.main(
            [
                "query",
                "--name",
                "trending_packages",
                "--dataset",
                odd,
                "--as-of",
                "2024-03-01",
            ]
        )
        == 0
    )
    assert "recent_downloads" in capsys.readouterr().out
    assert cli.main(["query", "--name", "no_such_query", "--dataset", odd]) == 1


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"libgauge {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "page, names", [("README.md", cli.COMMANDS), ("docs/queries.md", get_all_queries())]
)
def test_all_commands_and_queries_are_documented(page, names):
    text = (PROJECT_ROOT / page).read_text()
    assert [name for name in names if f"`{name}`" not in text] == []
