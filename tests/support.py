"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from libgauge import schemas
from libgauge.sources.table import Table

SOURCE_SCHEMAS = {
    "library_registry": schemas.REGISTRY,
    "registry_files": schemas.REGISTRY_SUBMISSIONS,
    "api_responses": schemas.API_RESPONSES,
    "file_downloads": schemas.FILE_DOWNLOADS,
    "github_repo_metrics": schemas.REPO_SNAPSHOTS,
    "pypi_download_stats": schemas.DOWNLOAD_SNAPSHOTS,
    "repo_lookups": schemas.REPO_LOOKUPS,
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def entry(
    entry_no: int,
    name: str | None,
    package: str | None,
    owner: str = "acme",
    repo: str | None = None,
) -> dict:
    repository = {"github_owner": owner, "github_repo": repo or name}
    return {"entry_no": entry_no, "name": name, **repository, "pypi_package": package}


def download(
    project: str | None,
    event_time: str | None,
    loaded_at: str = "2025-07-01",
    **overrides,
) -> dict:
    return {
        "file": {"project": project},
        "timestamp": event_time and utc(event_time),
        "loaded_at": utc(loaded_at),
        **overrides,
    }


def snapshot(name: str | None, snapshot_time: str | None, **values) -> dict:
    return {
        "name": name,
        "collected_at": snapshot_time and utc(snapshot_time),
        **values,
    }


def make_response(
    request_id: str,
    endpoint: str,
    body,
    status: int | None = 200,
    run: str = "2025-06-09",
    **overrides,
) -> dict:
    """Build an API response row for the landing table. Bodies other than strings and None are JSON-encoded."""
    return {
        "request_id": request_id,
        "library_name": request_id,
        "owner": "acme",
        "repo": request_id,
        "endpoint": endpoint,
        "status_code": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "collected_at": utc(f"{run}T03:00"),
        "run_date": date.fromisoformat(run),
        **overrides,
    }


def make_arrow_table(schema: StructType | str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet(path: Path, schema: StructType, rows: list) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_dataset(dataset_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        write_parquet(dataset_dir / f"{name}.parquet", SOURCE_SCHEMAS[name], rows)
    return str(dataset_dir)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples for order-independent comparison."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def with_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that causes a task failure when the DataFrame is evaluated."""
    return df.where(assert_true(rand() > 1, "a made-up failure").isNull())


@contextmanager
def crashing_before_commit(table: Table) -> Iterator[None]:
    """Simulate a process crash just before a commit to the table. Fail if the block never attempts one."""
    original_publish = Table._publish

    def publish_or_crash(self, commit):
        if self.location == table.location:
            raise KeyboardInterrupt
        original_publish(self, commit)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_publish", publish_or_crash)
        yield


def connect_duckdb(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for table in Path(dataset_dir).glob("*.parquet"):
        connection.read_parquet(str(table)).create_view(table.stem)
    return connection


def fetch_sql_rows(dataset_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(dataset_dir).sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, dataset_dir: str, sql: str) -> None:
    """Assert that columns and rows, including duplicates, match the DuckDB query. Compare floats to nine decimals."""
    connection = connect_duckdb(dataset_dir)
    actual = df.toArrow()
    connection.register("actual", actual)
    connection.sql(f"CREATE TABLE expected AS {sql}")
    assert actual.column_names == connection.table("expected").columns
    # The small arbitrary offset moves values such as 0.0000000005 off the rounding boundary.
    columns = ", ".join(
        (
            f'round("{field.name}" + 1.234e-12, 9)'
            if pa.types.is_floating(field.type)
            else f'"{field.name}"'
        )
        for field in actual.schema
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        extra_rows = connection.sql(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        ).fetchall()
        assert (
            not extra_rows
        ), f"{len(extra_rows)} rows only in {left}, such as {extra_rows[:3]}"
