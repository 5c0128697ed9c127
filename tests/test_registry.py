"""Test registry documents, the registry table and library ID assignment. The malformed documents are synthetic."""

import json
from collections import Counter

import pytest

from libgauge import schemas
from libgauge.jobs import registry as jobs
from libgauge.plans.registry import ENTRY_FIELDS, map_packages_to_names
from libgauge.queries import registry as queries
from libgauge.queries.common import create_staging_copy
from libgauge.queries.common_sql import ACCEPTED_ENTRIES
from libgauge.queries.registry_sql import NAMES_BY_LOAD
from libgauge.sources.table import Table
from tests.support import (
    SOURCE_SCHEMAS,
    assert_matches_sql,
    collect_multiset,
    entry,
    make_df,
    collect_records,
    utc,
    write_dataset,
    write_parquet,
)


def library(name: str, package: str = "p", **overrides) -> dict:
    return {
        "name": name,
        "github_owner": "acme",
        "github_repo": name,
        "pypi_package": package,
        **overrides,
    }


def document(*libraries) -> str:
    return json.dumps({"libraries": list(libraries)}, indent=2)


def test_loads_document_directory_and_quarantines_rejects_with_reasons(spark, tmp_path):
    files = {
        "good.json": document(
            5,
            library("a", notes=7),
            library("b", github_owner=None),
            library("c", pypi_package=1),
        ),
        "team/nested.json": document(library("d", notes="ü")),
        "none.json": "{}",
        "cut.json": document(library("e"))[:-3],
        "notes.txt": "not a document",
    }
    (tmp_path / "in" / "team").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    entries = Table(spark, str(tmp_path / "entries"))
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    jobs.load_registry_documents(
        spark, f"documents::{tmp_path}/in", entries.location, quarantine.location
    )
    assert collect_multiset(entries.read(), "entry_pos", "name", "notes") == Counter(
        [(1, "a", None), (0, "d", "ü")]
    )
    assert collect_multiset(quarantine.read(), "entry_pos", "reason") == Counter(
        [
            (0, "entry_not_an_object"),
            (2, "missing_github_owner"),
            (3, "mistyped_pypi_package"),
            (None, "invalid_json"),
        ]
    )


def test_entries_loaded_from_document_table_match_sql(spark, odd, tmp_path):
    entries = Table(spark, str(tmp_path / "entries"))
    jobs.load_registry_documents(
        spark,
        f"{odd}/registry_files.parquet",
        entries.location,
        str(tmp_path / "quarantine"),
    )
    assert_matches_sql(
        entries.read(),
        odd,
        f"SELECT * EXCLUDE (submitted_at) FROM ({ACCEPTED_ENTRIES})",
    )


def test_missing_documents_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Input not found"):
        jobs.load_registry_documents(
            spark, f"documents::{tmp_path}/nowhere", f"{tmp_path}/e", f"{tmp_path}/q"
        )


def test_single_document_registry_is_accepted_only_if_fully_valid(spark, tmp_path):
    (tmp_path / "good.json").write_text(document(library("first"), library("last")))
    (tmp_path / "bad.json").write_text(
        document(library("first"), {"name": "incomplete"})
    )
    assert collect_multiset(
        map_packages_to_names(jobs.read_registry(spark, str(tmp_path / "good.json")))
    ) == {("p", "last"): 1}
    with pytest.raises(
        jobs.InvalidRegistryError, match="missing_github_owner in entry 1"
    ):
        jobs.read_registry(spark, str(tmp_path / "bad.json"))
    (tmp_path / "truncated.json").touch()
    with pytest.raises(jobs.InvalidRegistryError, match="empty"):
        jobs.read_registry(spark, str(tmp_path / "truncated.json"))


def test_json_lines_registry_is_not_parsed_as_document(spark, tmp_path):
    (tmp_path / "lines.json").write_text(json.dumps(entry(1, "lib", "p")))
    assert collect_multiset(
        map_packages_to_names(jobs.read_registry(spark, f"json::{tmp_path}/lines.json"))
    ) == {("p", "lib"): 1}


def test_merge_orders_upserted_entries_last_and_is_idempotent(spark, tmp_path):
    table = jobs.registry_table(spark, str(tmp_path / "registry"))
    initial_entries = [entry(8, "moved", "old"), entry(9, "kept", "p")]
    table.adopt(
        write_parquet(tmp_path / "given.parquet", schemas.REGISTRY, initial_entries)
    )
    submissions = [
        (2, utc("2025-06-01"), document(library("new"))),
        (1, utc("2025-06-02"), document(library("moved"))),
    ]
    documents_path = write_parquet(
        tmp_path / "documents.parquet", schemas.REGISTRY_SUBMISSIONS, submissions
    )

    jobs.merge_registry_documents(
        spark, documents_path, table.location, str(tmp_path / "quarantine")
    )
    merged = collect_records(table.read().orderBy("entry_no"))
    changes = [(row["name"], row["change_type"]) for row in merged]
    assert changes == [("kept", "unchanged"), ("new", "inserted"), ("moved", "updated")]
    assert collect_multiset(
        map_packages_to_names(jobs.read_registry(spark, table.location))
    ) == {("p", "moved"): 1}

    before = collect_multiset(table.read(), "entry_no", *ENTRY_FIELDS)
    jobs.merge_registry_documents(
        spark, documents_path, table.location, str(tmp_path / "quarantine")
    )
    assert collect_multiset(table.read(), "entry_no", *ENTRY_FIELDS) == before


def test_assigns_unique_id_to_each_library_and_its_staged_rows(spark, odd):
    result_df = queries.library_id_assignment(spark, odd)
    assert_matches_sql(
        result_df.drop("library_id", "first_load_id"), odd, NAMES_BY_LOAD
    )
    records = collect_records(result_df)
    assert len({row["library_id"] for row in records} - {None}) == len(records)
    assert all(
        row["first_load_id"] == (row["library_id"] if row["load_no"] == 1 else None)
        for row in records
    )


def test_first_load_is_counted_when_staging_is_empty(spark, tmp_path):
    dataset = write_dataset(
        tmp_path,
        dict.fromkeys(SOURCE_SCHEMAS, [])
        | {"library_registry": [entry(1, "lib", "p")]},
    )
    assert collect_multiset(
        queries.library_id_assignment(spark, dataset), "load_no", "first_load_id"
    ) == {(2, None): 1}


def test_subsequent_loads_do_not_change_or_reuse_ids(spark, odd, tmp_path):
    staging = create_staging_copy(spark, odd)
    registry_path = f"{odd}/library_registry.parquet"
    before = collect_multiset(
        jobs.key_staging_by_id(
            spark, registry_path, staging.folder, str(tmp_path)
        ).ids.read()
    )
    staging.repo_snapshots.replace(
        make_df(spark, schemas.REPO_SNAPSHOTS, [{"name": "brand new"}])
    )
    after = collect_multiset(
        jobs.key_staging_by_id(
            spark, registry_path, staging.folder, str(tmp_path)
        ).ids.read()
    )
    [(name, library_id, _)] = after - before
    assert (
        before <= after
        and name == "brand new"
        and library_id > max(row[1] for row in before)
    )
