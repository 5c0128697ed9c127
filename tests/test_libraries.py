"""Tests for library renames: the mart keyed by library ID and the archive of retired libraries."""

from collections import Counter

import pytest

from libgauge import schemas
from libgauge.jobs.libraries import (
    ArchiveResult,
    LibraryMart,
    archive_retired_libraries,
    read_archived_rows,
)
from libgauge.jobs.staging import StagingArea
from libgauge.queries import registry_sql
from libgauge.queries.registry import mart_by_library_id
from libgauge.sources.table import Table
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    crashing_before_commit,
    entry,
    make_df,
    collect_records,
    snapshot,
    write_parquet,
)


def make_repo_snapshot(
    name: str | None, repo: str, timestamp: str | None = "2025-01-01"
) -> dict:
    return snapshot(name, timestamp, github_owner="acme", github_repository_name=repo)


@pytest.mark.parametrize("dataset", ["regular", "odd"])
def test_mart_by_library_id_has_one_row_per_identity_group(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    mart_df = mart_by_library_id(spark, folder)
    assert_matches_sql(
        mart_df.drop("library_id", "first_load_id"),
        folder,
        registry_sql.MART_BY_IDENTITY_GROUP,
    )
    rows = collect_records(mart_df)
    assert len({row["library_id"] for row in rows} - {None}) == len(rows)
    assert all(
        row["first_load_id"] == (row["library_id"] if row["earlier_ids"] else None)
        for row in rows
    )


def test_library_ids_are_stable_across_renames_merges_failures_and_reruns(
    spark, tmp_path
):
    mart = LibraryMart(spark, str(tmp_path))

    def load(*snapshots: dict) -> dict[str, int]:
        empty_dfs = make_df(spark, schemas.REGISTRY, []), make_df(
            spark, schemas.DOWNLOAD_SNAPSHOTS, []
        )
        mart.load(
            empty_dfs[0],
            make_df(spark, schemas.REPO_SNAPSHOTS, snapshots),
            empty_dfs[1],
        )
        return dict(list(collect_multiset(mart.ids())))

    initial_ids = load(
        *(
            make_repo_snapshot(name, repo)
            for name, repo in (("a", "x"), ("a0", "x"), ("b", "y"), ("b0", "y"))
        )
    )
    merged_snapshots = [
        make_repo_snapshot("a", "x"),
        make_repo_snapshot("b", "x"),
        make_repo_snapshot("renamed", "x", "2025-02-01"),
    ]
    merged_snapshots.append(make_repo_snapshot("new", "z"))
    with crashing_before_commit(mart.table):
        load(*merged_snapshots)
    assert (
        dict(list(collect_multiset(mart.ids()))) == initial_ids
        and mart.table.read().count() == 2
    )

    updated_ids = load(*merged_snapshots)
    surviving_id = min(initial_ids.values())
    assert updated_ids == dict.fromkeys([*initial_ids, "renamed"], surviving_id) | {
        "new": updated_ids["new"]
    }
    assert (
        updated_ids["new"] > max(initial_ids.values())
        and load(*merged_snapshots) == updated_ids
    )
    assert collect_multiset(mart.table.read(), "library_id", "name") == {
        (surviving_id, "renamed"): 1,
        (updated_ids["new"], "new"): 1,
    }


def test_interrupted_archiving_does_not_lose_or_duplicate_rows(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path / "staging"))
    mart = Table(spark, str(tmp_path / "mart"))
    repos, downloads = staging.snapshot_tables
    snapshots = [
        make_repo_snapshot("former", "x"),
        make_repo_snapshot(None, "y"),
        make_repo_snapshot("soon", "z"),
    ]
    repos.append(
        make_df(
            spark,
            repos.schema,
            snapshots + [make_repo_snapshot("retired", "y", None)] * 2,
        )
    )
    downloads.append(
        make_df(
            spark,
            downloads.schema,
            [("retired", "gone", 1, 1, 1), ("older", "p", 1, 1, 1)],
        )
    )

    def archive(*entries: dict) -> list[ArchiveResult]:
        registry = write_parquet(
            tmp_path / f"registry{len(entries)}.parquet", schemas.REGISTRY, entries
        )
        return archive_retired_libraries(spark, registry, staging.folder, mart.location)

    entries = entry(1, "present", "p", repo="x"), entry(2, "soon", None)
    for table in (repos, downloads):
        with crashing_before_commit(table):
            archive(*entries)
        assert read_archived_rows(table).count() == 0
    assert archive(*entries) == [
        ArchiveResult(kept=3, archived=0),
        ArchiveResult(kept=1, archived=1),
    ]
    assert archive(entries[0]) == [
        ArchiveResult(kept=2, archived=1),
        ArchiveResult(kept=1, archived=0),
    ]
    assert collect_multiset(read_archived_rows(repos), "name") == Counter(
        [("retired",), ("retired",), ("soon",)]
    )
    assert collect_multiset(mart.read(), "name") == {("former",): 1}
