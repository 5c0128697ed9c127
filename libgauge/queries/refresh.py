"""Queries for the refresh and its three jobs, including simulated outage and restart scenarios."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from libgauge.functions import dates
from libgauge.jobs import download_snapshots, mart, refresh, repo_snapshots
from libgauge.jobs.staging import StagingArea
from libgauge.plans import download_counts
from libgauge.plans import mart as mart_plans
from libgauge.queries.common import AS_OF, create_staging_copy
from libgauge.session import create_literal_df, make_scratch_path
from libgauge.sources.inputs import Dataset
from libgauge.sources.table import Table


def repo_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all landed API responses and return the appended snapshots.

    Parses raw API responses into the typed rows that the mart is built from. A request produces one snapshot if its
    repository call returned an object with status 200. A failed or malformed statistics call leaves only its own
    two columns null, and malformed responses are quarantined.
    """
    responses_path = Dataset(spark, folder).location("api_responses")
    staging = create_staging_copy(spark, folder)
    written = repo_snapshots.stage_repo_snapshots(spark, responses_path, staging.folder)
    return staging.repo_snapshots.read_written(written)


def repo_snapshot_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each collection run in strict mode, where any malformed payload fails the run.

    For teams that prefer missing data to unreliable data. Returns one row per run, with counts of the requests whose
    repository call succeeded, their malformed responses, and the rows appended to staging.
    """
    responses_path = Dataset(spark, folder).location("api_responses")
    outcomes = repo_snapshots.stage_runs_strictly(
        spark, responses_path, create_staging_copy(spark, folder).folder
    )
    return create_literal_df(
        spark,
        [
            (
                run.run_date,
                run.live_requests,
                run.malformed_responses,
                run.status,
                run.rows_appended,
            )
            for run in outcomes
        ],
        "run_date date, live_requests bigint, malformed_responses bigint, status string, rows_appended bigint",
    )


def download_snapshot_job(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate all downloads into staging and return the appended snapshots.

    Returns one row per registered package with at least one download, with counts for all time, the 29 UTC dates
    ending on `as_of`, and the year ending on `as_of`. Downloads with a null timestamp or after `as_of` count only
    toward the all-time total. If a package has several registry entries, the last one provides the display name.
    """
    dataset = Dataset(spark, folder)
    staging = create_staging_copy(spark, folder)
    input_paths = dataset.location("library_registry"), dataset.location(
        "file_downloads"
    )
    written = download_snapshots.stage_download_snapshots(
        spark, *input_paths, staging.folder, as_of
    )
    return staging.download_snapshots.read_written(written)


def tech_metrics_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the mart from the staged snapshots and return it.

    Gives analysts both sources in one wide table. Each name's latest repository snapshots are joined to its
    download snapshots with the highest yearly count. Ties are kept on both sides and fan out in the join. A library
    without download snapshots has null download columns.
    """
    mart_path = make_scratch_path(spark, "mart")
    mart.rebuild_mart(spark, create_staging_copy(spark, folder).folder, mart_path)
    return mart.mart_table(spark, mart_path).read()


def mart_one_row_per_library(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart deduplicated to one row per library, using the latest snapshot from each source.

    Unlike the standard mart, this is safe to sum and join. Download snapshots have no timestamp, so the one with the
    highest all-time count is treated as the latest.
    """
    mart_path = make_scratch_path(spark, "mart")
    mart.rebuild_mart(
        spark,
        create_staging_copy(spark, folder).folder,
        mart_path,
        one_row_per_library=True,
    )
    return mart.mart_table(spark, mart_path).read()


def mart_incremental_upsert(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the mart from snapshots before last month, upsert the later ones, and return it with change types.

    Avoids scanning the full history when only some libraries have new snapshots. The rows match a full rebuild,
    and `change_type` records whether the merge inserted, updated or kept each library.
    """
    staging_path = create_staging_copy(spark, folder).folder
    mart_path = make_scratch_path(spark, "mart")
    table = mart.mart_table(spark, mart_path)
    cutoff = dates.month_start(as_of, -1)
    mart.rebuild_mart(spark, staging_path, mart_path, before=cutoff)
    pre_merge_df = table.read()
    mart.merge_into_mart(spark, staging_path, mart_path, cutoff)
    return mart_plans.add_change_type(
        table.read(),
        pre_merge_df,
        mart.read_snapshots_since(spark, staging_path, cutoff),
    )


def _build_settings(
    spark: SparkSession, folder: str, as_of: date
) -> refresh.RefreshSettings:
    dataset = Dataset(spark, folder)
    return refresh.RefreshSettings(
        registry=dataset.location("library_registry"),
        responses=dataset.location("api_responses"),
        downloads=dataset.location("file_downloads"),
        staging=create_staging_copy(spark, folder).folder,
        mart=make_scratch_path(spark, "mart"),
        as_of=as_of,
    )


def _get_target_tables(
    spark: SparkSession, settings: refresh.RefreshSettings
) -> dict[str, Table]:
    staging = StagingArea(spark, settings.staging)
    return {
        refresh.REPOSITORIES: staging.repo_snapshots,
        refresh.DOWNLOADS: staging.download_snapshots,
        refresh.MART: mart.mart_table(spark, settings.mart),
    }


def _build_summary_df(
    spark: SparkSession,
    settings: refresh.RefreshSettings,
    summary: refresh.RefreshSummary,
) -> DataFrame:
    row_counts = {
        phase: table.read().count()
        for phase, table in _get_target_tables(spark, settings).items()
    }
    return create_literal_df(
        spark,
        [
            (
                p.phase,
                p.status,
                p.rows_written,
                row_counts[p.phase],
                summary.status,
                p.error,
            )
            for p in summary.phases
        ],
        "phase string, status string, rows_written bigint, table_rows bigint, overall_status string, error string",
    )


def full_refresh_run(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a full refresh and return the mart.

    Runs the scheduled pipeline end to end: stages the landed responses, stages the download counts as of the given
    date, and publishes the mart from both existing and new snapshots.
    """
    settings = _build_settings(spark, folder, as_of)
    refresh.run_refresh(spark, settings)
    return mart.mart_table(spark, settings.mart).read()


def full_refresh_summary(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a full refresh and return the number of rows written and the final table row count for each phase.

    Use this for post-run alerting. Written rows are counted during the write, without a second pass.
    """
    settings = _build_settings(spark, folder, as_of)
    return _build_summary_df(spark, settings, refresh.run_refresh(spark, settings))


def full_refresh_source_down(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize a refresh that cannot read the API responses but still stages downloads and publishes the mart.

    Simulates an outage of the repository source. Returns one row per phase with its status, row counts and error.
    """
    settings = replace(
        _build_settings(spark, folder, as_of),
        responses=make_scratch_path(spark, "unreachable"),
    )
    try:
        summary = refresh.run_refresh(spark, settings)
    except refresh.RefreshFailedError as error:
        summary = error.summary
    return _build_summary_df(spark, settings, summary)


def full_refresh_resume(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return row counts per name in the three tables after interrupting a refresh and rerunning it twice.

    Simulates the worst-case interruption: the download snapshots have been written but not committed.
    """
    dataset = Dataset(spark, folder)
    settings = _build_settings(spark, folder, as_of)
    tables = _get_target_tables(spark, settings)
    next(refresh.run_phases(spark, settings))
    tables[refresh.DOWNLOADS].write_files(
        download_counts.download_snapshots(dataset.downloads, dataset.registry, as_of)
    )

    refresh.run_refresh(spark, settings)
    refresh.run_refresh(spark, settings)

    column_by_phase = dict(zip(tables, ("repo_rows", "download_rows", "mart_rows")))
    name_dfs = [
        table.read().select("name", lit(phase).alias("phase"))
        for phase, table in tables.items()
    ]
    count_exprs = [
        count_if(col("phase") == phase).alias(column)
        for phase, column in column_by_phase.items()
    ]
    return reduce(DataFrame.union, name_dfs).groupBy("name").agg(*count_exprs)
