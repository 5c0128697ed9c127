"""Tests for staging and mart tables in the Spark catalog."""

import uuid
from datetime import date

import pytest

from libgauge import cli, schemas
from libgauge.jobs import refresh
from libgauge.queries.warehouse import catalog_refresh_run
from libgauge.sources.catalog import CatalogTable, InvalidTableError
from tests.support import (
    collect_multiset,
    download,
    entry,
    with_task_failure,
    make_df,
    make_response,
    snapshot,
    write_dataset,
    write_parquet,
)

SCHEMA = schemas.build_struct(name=schemas.TEXT, stars=schemas.COUNT)


@pytest.fixture
def create(spark):
    namespace = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")

    def create_table(name: str, columns: str, using_clause: str = "parquet") -> str:
        spark.sql(f"CREATE TABLE {namespace}.{name} ({columns}) USING {using_clause}")
        return f"{namespace}.{name}"

    return create_table


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    return [
        write_parquet(
            tmp_path / "registry.parquet", schemas.REGISTRY, [entry(1, "lib", "p")]
        ),
        write_parquet(
            tmp_path / "responses.parquet",
            schemas.API_RESPONSES,
            [make_response("lib", "repo", {})],
        ),
        write_parquet(
            tmp_path / "downloads.parquet",
            schemas.FILE_DOWNLOADS,
            [download("p", "2025-06-30")],
        ),
    ]


@pytest.fixture
def tables(create) -> list[str]:
    table_schemas = {
        "repos": schemas.REPO_SNAPSHOTS,
        "downloads": schemas.DOWNLOAD_SNAPSHOTS,
        "mart": schemas.MART,
    }
    return [create(name, schema.toDDL()) for name, schema in table_schemas.items()]


@pytest.mark.parametrize("how", ["parquet", "csv OPTIONS (sep ';')"])
def test_writes_resolve_columns_by_name_and_leave_table_unchanged_on_failure(
    spark, create, how
):
    name = create("t", "Stars bigint, note string, name string", how)
    table = CatalogTable(spark, name, SCHEMA)
    df = make_df(spark, SCHEMA, [("a", 1), ("b", 2)])
    assert [table.append(df).rows for _ in range(2)] == [2, 2]
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="a made-up failure"):
            write(df.union(with_task_failure(df.repartition(2))))
        assert collect_multiset(spark.table(name)) == {
            (1, None, "a"): 2,
            (2, None, "b"): 2,
        }

    for _ in range(2):
        assert table.replace(table.read().distinct()).rows == 2
        assert collect_multiset(spark.table(name)) == {
            (1, None, "a"): 1,
            (2, None, "b"): 1,
        }
    assert table.replace(df.limit(0)).rows == spark.table(name).count() == 0
    assert [
        (info.name, info.tableType)
        for info in spark.catalog.listTables(name.split(".")[0])
    ] == [("t", "MANAGED")]


def test_replace_rejects_partitioned_table(spark, create):
    name = create("t", "stars bigint, name string", "parquet PARTITIONED BY (name)")
    with pytest.raises(InvalidTableError, match="partitioned"):
        CatalogTable(spark, name, SCHEMA).replace(make_df(spark, SCHEMA, []))


def test_missing_table_or_column_fails_only_dependent_phases(
    spark, create, inputs, tables
):
    with pytest.raises(refresh.RefreshFailedError) as exc_info:
        refresh.refresh_catalog_tables(
            spark, *inputs, create("narrow", "name string"), *tables[1:]
        )
    summary = exc_info.value.summary
    assert [phase.status for phase in summary.phases] == ["FAILED", "SUCCESS", "FAILED"]
    assert "lacks the columns github_owner" in summary.phases[0].error
    assert (
        summary.started_at < summary.ended_at
        and f"{summary.ended_at:%Y-%m-%dT%H:%M:%S}" in str(summary)
    )

    with pytest.raises(
        refresh.RefreshFailedError, match="There is no table nowhere.mart"
    ):
        refresh.refresh_catalog_tables(
            spark, *inputs, *tables[:2], "nowhere.mart", date(2025, 6, 30)
        )
    assert [spark.table(name).count() for name in tables] == [1, 2, 0]


def test_commands_build_mart_including_rows_from_external_writers(
    spark, inputs, tables
):
    options = (
        "registry",
        "responses",
        "downloads",
        "repo-table",
        "download-table",
        "mart-table",
    )
    assert (
        cli.main(
            [
                "refresh-catalog",
                *(f"--{name}={value}" for name, value in zip(options, inputs + tables)),
            ]
        )
        == 0
    )
    assert collect_multiset(
        spark.table(tables[2]), "name", "total_downloads_alltime"
    ) == {("lib", 1): 1}

    spark.sql(f"INSERT INTO {tables[0]} (name, collected_at) VALUES ('foreign', now())")
    staging_args = [
        f"--repo-snapshots=table::{tables[0]}",
        f"--download-snapshots=table::{tables[1]}",
    ]
    assert cli.main(["republish-mart", *staging_args, f"--mart-table={tables[2]}"]) == 0
    assert collect_multiset(spark.table(tables[2]), "name") == {
        ("lib",): 1,
        ("foreign",): 1,
    }


def test_table_counts_use_one_query_per_run_and_handle_nulls_duplicates_and_empty_tables(
    spark, tmp_path, monkeypatch
):
    empty_tables = dict.fromkeys(
        ["library_registry", "file_downloads", "pypi_download_stats"], []
    )
    snapshots = [snapshot(None, "2025-06-01"), snapshot("undated", None)] * 2
    responses = [make_response("lib", "repo", {}, run="2025-06-30")] * 2
    dataset_dir = write_dataset(
        tmp_path,
        {**empty_tables, "github_repo_metrics": snapshots, "api_responses": responses},
    )
    df_class = type(spark.range(0))
    plans, original_collect = [], df_class.collect

    def record_and_collect(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", record_and_collect)
    assert sorted(
        collect_multiset(
            catalog_refresh_run(spark, dataset_dir).drop("status")
        ).elements()
    ) == [
        (1, "COMBINE", 0, 0, 0),
        (1, "GITHUB", 0, 4, 1),
        (1, "PYPI", 0, 0, 0),
        (2, "COMBINE", 1, 1, 1),
        (2, "GITHUB", 1, 5, 2),
        (2, "PYPI", 0, 0, 0),
    ]
    assert sum("count(distinct name" in plan for plan in plans) == 2
