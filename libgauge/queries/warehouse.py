"""Queries for refreshing tables in the user's catalog. Each runs against new tables in temporary namespaces."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, raise_error

from libgauge import schemas
from libgauge.functions import dates
from libgauge.jobs.mart import republish_mart
from libgauge.jobs.refresh import refresh_catalog_tables
from libgauge.plans.mart import mart_rows
from libgauge.queries.common import AS_OF
from libgauge.session import create_literal_df, materialize, make_scratch_path
from libgauge.sources.catalog import CatalogTable, quote_literal
from libgauge.sources.inputs import Dataset

SIMULATED_FAILURE_MESSAGE = "This failure is rehearsed"


@contextmanager
def _temp_catalog_table(rows: DataFrame, name: str) -> Iterator[str]:
    """Save `rows` as a managed table in a new namespace and yield its qualified name. Drop the namespace on exit."""
    spark = rows.sparkSession
    namespace = f"rehearsal_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION {quote_literal(make_scratch_path(spark, 'namespace'))}"
    )
    try:
        rows.write.saveAsTable(f"{namespace}.{name}", format="parquet")
        yield f"{namespace}.{name}"
    finally:
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def _create_empty_mart(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, [], schemas.MART.toDDL())


def _sort_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*sorted(rows.columns))


def _count_rows_and_names(
    spark: SparkSession, tables: Sequence[str]
) -> list[tuple[int, int]]:
    """Count the rows and distinct names of each table in a single query."""
    name_dfs = [
        spark.table(table).select(lit(i).alias("table_no"), "name")
        for i, table in enumerate(tables)
    ]
    counts_df = (
        reduce(DataFrame.union, name_dfs)
        .groupBy("table_no")
        .agg(count("*"), count_distinct("name"))
    )
    counts_by_table = {
        i: (row_count, name_count) for i, row_count, name_count in counts_df.collect()
    }
    return [counts_by_table.get(i, (0, 0)) for i in range(len(tables))]


def catalog_refresh_run(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Run two weekly refreshes on catalog tables and report the rows written and table counts per run and phase.

    For teams with existing staging and mart tables, whose columns may be in any order. The first run is a week
    before `as_of` and stages the collection runs up to that date; the second stages the rest.
    """
    dataset = Dataset(spark, folder)
    week_before = dates.days_before(as_of, 7)
    report_rows = []
    input_paths = [
        dataset.location(name)
        for name in ("library_registry", "api_responses", "file_downloads")
    ]
    runs = {"as_of": week_before, "last_run": week_before}, {
        "as_of": as_of,
        "first_run": dates.days_before(as_of, 6),
    }
    with (
        _temp_catalog_table(
            _sort_columns(dataset.repo_snapshots), "github_repo_metrics"
        ) as repo_table,
        _temp_catalog_table(
            _sort_columns(dataset.download_snapshots), "pypi_download_stats"
        ) as download_table,
        _temp_catalog_table(
            _sort_columns(_create_empty_mart(spark)), "tech_metrics"
        ) as mart_table,
    ):
        tables = repo_table, download_table, mart_table
        for run_no, run_kwargs in enumerate(runs, start=1):
            summary = refresh_catalog_tables(spark, *input_paths, *tables, **run_kwargs)
            for phase, counts in zip(
                summary.phases, _count_rows_and_names(spark, tables)
            ):
                report_rows.append(
                    (run_no, phase.phase, phase.status, phase.rows_written, *counts)
                )
    schema = "run_no int, phase string, status string, rows_written bigint, table_rows bigint, table_names bigint"
    return create_literal_df(spark, report_rows, schema)


def mart_table_republish(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the contents of the mart table after each of three refreshes, the second of which fails.

    The first refresh uses only repository snapshots from before last month; the others use all of them. The failure
    occurs mid-write and must leave the output of the first refresh intact.
    """
    dataset = Dataset(spark, folder)
    snapshot_paths = dataset.location("github_repo_metrics"), dataset.location(
        "pypi_download_stats"
    )
    with _temp_catalog_table(_create_empty_mart(spark), "tech_metrics") as table:

        def capture_mart_state(refresh_no: int) -> DataFrame:
            return materialize(
                spark.table(table).select(lit(refresh_no).alias("refresh_no"), "*")
            )

        republish_mart(
            spark, *snapshot_paths, table, before=dates.month_start(as_of, -1)
        )
        state_dfs = [capture_mart_state(1)]
        _simulate_failed_republish(
            mart_rows(dataset.repo_snapshots, dataset.download_snapshots), table
        )
        state_dfs.append(capture_mart_state(2))
        republish_mart(spark, *snapshot_paths, table)
        return reduce(DataFrame.union, [*state_dfs, capture_mart_state(3)])


def _simulate_failed_republish(rows: DataFrame, table: str) -> None:
    """Attempt to overwrite the table with `rows` followed by an extra row whose task raises an error."""
    spark = rows.sparkSession
    error_expr = raise_error(lit(SIMULATED_FAILURE_MESSAGE)).cast("string")
    failing_df = spark.range(1, numPartitions=1).select(error_expr.alias("name"))
    try:
        CatalogTable(spark, table, schemas.MART).replace(
            rows.unionByName(failing_df, allowMissingColumns=True)
        )
    except SparkRuntimeException as error:
        if SIMULATED_FAILURE_MESSAGE not in str(error):
            raise
