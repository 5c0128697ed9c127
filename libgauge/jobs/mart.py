"""Jobs that publish the mart and its history. Readers see the previous version until the new one is committed."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from libgauge import schemas
from libgauge.functions import dates
from libgauge.jobs.download_snapshots import read_downloads
from libgauge.jobs.registry import read_registry
from libgauge.jobs.staging import open_staging
from libgauge.operators.extremes import filter_not_null
from libgauge.plans import history
from libgauge.plans import mart as plans
from libgauge.session import materialize
from libgauge.sources.catalog import CatalogTable
from libgauge.sources.inputs import read_input
from libgauge.sources.table import (
    UNPARTITIONED,
    Commit,
    Table,
    WriteResult,
    partition_by_day,
    partition_by_hash,
    every_partition,
    only,
)

log = logging.getLogger(__name__)

# Mart commits record the source versions and the build rule, so that a merge can detect new data.
STAGING_VERSION_KEYS = ("repository staging version", "download staging version")
ONE_ROW_PER_LIBRARY = "one row per library"
CUTOFF_DAY_KEY = "left out from day"
NO_CUTOFF = 0


def mart_table(spark: SparkSession, location: str) -> Table:
    """Return the wide mart table that analysts query."""
    return Table(spark, location, schemas.MART)


def _select_mart_rule(one_row_per_library: bool) -> plans.MartRule:
    return plans.one_row_per_library if one_row_per_library else plans.mart_rows


def _build_commit_markers(
    mart: Commit, staging_commits: list[Commit], before: date | None = None
) -> dict[str, int]:
    """Build the markers for the next mart commit. The last one always advances, so the write is never skipped."""
    return {
        **{
            key: commit.version
            for key, commit in zip(STAGING_VERSION_KEYS, staging_commits)
        },
        CUTOFF_DAY_KEY: before.toordinal() if before else NO_CUTOFF,
        "built as version": mart.version + 1,
    }


def _filter_collected_before(
    repo_snapshots: DataFrame, before: date | None
) -> DataFrame:
    return (
        repo_snapshots.filter(dates.is_before_date("collected_at", before))
        if before
        else repo_snapshots
    )


def rebuild_mart(
    spark: SparkSession,
    staging: str,
    mart: str,
    one_row_per_library: bool = False,
    before: date | None = None,
    run_id: str | None = None,
) -> WriteResult:
    """Fully rebuild the mart from staging, optionally limiting repository snapshots to those `before` a date.

    The rebuild is skipped if `run_id` has already published a mart from the current staging versions.
    """
    sources = open_staging(spark, staging).snapshot_tables
    table = mart_table(spark, mart)
    staging_commits = [source.commit() for source in sources]
    mart_commit = table.commit()
    run_markers = (
        {f"run {run_id}": sum(commit.version for commit in staging_commits)}
        if run_id
        else {}
    )
    if mart_commit.has_reached(run_markers):
        log.info("The mart of run %s is already published", run_id)
        return WriteResult()

    repo_df, download_df = (
        source.read(commit=commit) for source, commit in zip(sources, staging_commits)
    )
    markers = {
        **run_markers,
        **_build_commit_markers(mart_commit, staging_commits, before),
        ONE_ROW_PER_LIBRARY: int(one_row_per_library),
    }
    mart_df = _select_mart_rule(one_row_per_library)(
        _filter_collected_before(repo_df, before), download_df
    )
    result = table.replace(mart_df, marks=markers)
    log.info("Wrote %d mart rows", result.rows)
    return result


def read_snapshots_since(spark: SparkSession, staging: str, since: date) -> DataFrame:
    """Read the staged repository snapshots collected on or after a UTC date."""
    return (
        open_staging(spark, staging)
        .repo_snapshots.read()
        .filter(dates.is_on_or_after_date("collected_at", since))
    )


def merge_into_mart(
    spark: SparkSession, staging: str, mart: str, since: date | None = None
) -> WriteResult:
    """Incrementally rebuild the mart rows of libraries with unprocessed snapshots, including late-arriving ones.

    Libraries with repository snapshots on or after `since` are also rebuilt. The first merge hash-partitions the mart
    by name, and later merges rewrite only the affected partitions.
    """
    sources = open_staging(spark, staging).snapshot_tables
    table = Table(spark, mart, schemas.MART, partition_by_hash("name"))
    staging_commits = [source.commit() for source in sources]
    mart_commit = table.commit()
    if not mart_commit.version:
        raise FileNotFoundError(f"There is no mart at {mart} to merge into")

    changed_dfs = [
        _get_changed_rows(source, mart_commit.marks.get(key, 0), commit, table)
        for source, key, commit in zip(sources, STAGING_VERSION_KEYS, staging_commits)
    ]
    cutoff_day = mart_commit.marks.get(CUTOFF_DAY_KEY, NO_CUTOFF)
    changed_dfs += [
        read_snapshots_since(spark, staging, day)
        for day in (since, cutoff_day and date.fromordinal(cutoff_day))
        if day
    ]
    names = reduce(
        DataFrame.union,
        (filter_not_null(df, "name").select("name") for df in changed_dfs),
    )
    names = materialize(names.distinct())

    affected_partitions = (
        every_partition
        if UNPARTITIONED in mart_commit.folders
        else table.layout.partitions_of(names)
    )
    snapshots = (
        source.read(commit=commit) for source, commit in zip(sources, staging_commits)
    )
    rule = _select_mart_rule(bool(mart_commit.marks.get(ONE_ROW_PER_LIBRARY)))
    mart_df = plans.rebuild_rows_for_names(
        table.read(affected_partitions, mart_commit), names, *snapshots, rule
    )
    result = table.replace(
        mart_df,
        affected_partitions,
        _build_commit_markers(mart_commit, staging_commits),
    )
    log.info("Rewrote %d mart rows in %d partitions", result.rows, len(result.folders))
    return result


def _get_changed_rows(
    source: Table, processed_version: int, latest_commit: Commit, mart: Table
) -> DataFrame:
    """Return rows covering every name that has changed in a staging table since `processed_version`.

    A rewrite, such as downsampling, may have changed or removed any name, so all names are returned in that case.
    """
    if set(source.commit(processed_version).folders_of()) <= set(
        latest_commit.folders_of()
    ):
        return source.read_appended(
            range(processed_version + 1, latest_commit.version + 1)
        )
    return (
        source.read(commit=latest_commit)
        .select("name")
        .union(mart.read().select("name"))
    )


def republish_mart(
    spark: SparkSession,
    repo_snapshots: str,
    download_snapshots: str,
    mart_table: str,
    before: date | None = None,
) -> WriteResult:
    """Overwrite an existing catalog table with the mart. On failure, the table keeps its previous rows."""
    repo_df = _filter_collected_before(
        read_input(spark, repo_snapshots, schemas.REPO_SNAPSHOTS), before
    )
    mart_df = plans.mart_rows(
        repo_df, read_input(spark, download_snapshots, schemas.DOWNLOAD_SNAPSHOTS)
    )
    result = CatalogTable(spark, mart_table, schemas.MART).replace(mart_df)
    log.info("%s now has %d rows", mart_table, result.rows)
    return result


def month_end_table(spark: SparkSession, location: str) -> Table:
    """Return the table of each library's month-end state, partitioned by month."""
    return Table(spark, location, layout=partition_by_day(col("month_end"), "name"))


def write_month_end_history(
    spark: SparkSession,
    staging: str,
    registry: str,
    downloads: str,
    output: str,
    first: date,
    last: date,
) -> WriteResult:
    """Write each library's month-end state for the months from `first` to `last`, overwriting only those partitions."""
    month_ends = dates.month_ends(first, last)
    history_df = history.month_end_history(
        open_staging(spark, staging).repo_snapshots.read(),
        read_registry(spark, registry),
        read_downloads(spark, downloads),
        month_ends[0],
        month_ends[-1],
    )
    return month_end_table(spark, output).replace(history_df, only(*month_ends))


def write_attribute_history(
    spark: SparkSession, staging: str, output: str
) -> WriteResult:
    """Overwrite the table of validity intervals for each library's owner, repository and language."""
    return Table(spark, output).replace(
        history.attribute_history(open_staging(spark, staging).repo_snapshots.read())
    )
