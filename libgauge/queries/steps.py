"""Queries for the individual refresh steps, used to trace the lineage of a value in the mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from libgauge.jobs.download_snapshots import stage_download_snapshots
from libgauge.operators.extremes import max_per_key, filter_not_null
from libgauge.plans import download_counts, mart, payloads, registry
from libgauge.queries.common import AS_OF, create_staging_copy
from libgauge.sources.inputs import Dataset


def registry_document_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each element of the submitted registry documents, with any entry- or document-level rejection reason."""
    parsed_df = registry.parse_documents(Dataset(spark, folder).submissions)
    return parsed_df.select("file_id", "entry_pos", *registry.ENTRY_FIELDS, "reason")


def answered_repository_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that reach the parsing step because their repository call returned status 200."""
    successful_df = payloads.filter_successful_responses(
        Dataset(spark, folder).responses, "repo"
    )
    return successful_df.select(
        "request_id", "library_name", "owner", "repo", "collected_at"
    ).distinct()


def _get_parsed_endpoint_fields(
    spark: SparkSession, folder: str, endpoint: str
) -> DataFrame:
    parsed_df = payloads.parse_responses(
        payloads.filter_successful_responses(Dataset(spark, folder).responses, endpoint)
    )
    return (
        parsed_df.filter(isnotnull(endpoint))
        .select("request_id", f"{endpoint}.*")
        .distinct()
    )


def repository_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed fields of each valid repository payload, defaulting missing counts to 0."""
    return _get_parsed_endpoint_fields(spark, folder, "repo")


def contributor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contributor count and total commits for each valid contributor payload."""
    return _get_parsed_endpoint_fields(spark, folder, "contributors")


def commit_activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return commit totals over all weeks and the last four weeks for each valid activity payload."""
    return _get_parsed_endpoint_fields(spark, folder, "commit_activity")


def snapshots_lacking_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests whose snapshot has null statistics due to a failed call or an invalid payload."""
    parts_df = payloads.extract_valid_parts(
        payloads.parse_responses(Dataset(spark, folder).responses)
    )
    incomplete_df = payloads.assemble_requests(parts_df).filter(
        "contributors IS NULL OR commit_activity IS NULL"
    )
    return payloads.snapshots(incomplete_df).select(
        "request_id",
        "name",
        "total_contributors",
        "total_commits",
        "commits_last_year",
        "commits_last_month",
    )


def counted_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the download events for registered packages, which feed the snapshot counts."""
    dataset = Dataset(spark, folder)
    return download_counts.get_registered_downloads(dataset.downloads, dataset.registry)


def package_download_counts(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return all-time, yearly and monthly download counts per registered package, without display names."""
    dataset = Dataset(spark, folder)
    return (
        download_counts.download_snapshots(dataset.downloads, dataset.registry, as_of)
        .drop("name")
        .orderBy("pypi_name")
    )


def package_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the display name that each registered package's counts are staged under."""
    return registry.map_packages_to_names(Dataset(spark, folder).registry)


def download_staging_after_run(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Append one more run to the download staging table and return the full table."""
    dataset = Dataset(spark, folder)
    staging = create_staging_copy(spark, folder)
    input_paths = dataset.location("library_registry"), dataset.location(
        "file_downloads"
    )
    stage_download_snapshots(spark, *input_paths, staging.folder, as_of)
    return staging.download_snapshots.read()


def selection_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each name's latest collection time and maximum yearly downloads, used to select snapshots for the mart."""
    dataset = Dataset(spark, folder)
    max_collected_at_df = max_per_key(
        filter_not_null(dataset.repo_snapshots, "name"), ["name"], "collected_at"
    )
    max_downloads_df = max_per_key(
        filter_not_null(dataset.download_snapshots, "name"),
        ["name"],
        "downloads_last_year",
    )
    return max_collected_at_df.join(max_downloads_df, "name", "full")


def newest_repo_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest repository snapshots selected for the mart, including ties."""
    return mart.get_latest_repo_rows(Dataset(spark, folder).repo_snapshots)


def highest_download_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the download snapshots eligible for the mart, including ties."""
    return mart.get_max_download_rows(Dataset(spark, folder).download_snapshots)


def mart_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mart that a rebuild would publish, without writing anything."""
    dataset = Dataset(spark, folder)
    return mart.mart_rows(dataset.repo_snapshots, dataset.download_snapshots)
