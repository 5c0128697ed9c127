"""Command-line interface. Each command maps to a job function, whose parameters define the command's options."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from libgauge.functions import dates
from libgauge.jobs import (
    collection,
    download_snapshots,
    libraries,
    mart,
    refresh,
    registry,
    repo_snapshots,
)
from libgauge.jobs import staging as staging_jobs
from libgauge.queries.catalog import get_all_queries
from libgauge.session import build_session
from libgauge.sources import outputs
from libgauge.sources.api import PUBLIC_API, RepositoryApiClient
from libgauge.sources.table import CommitConflictError, Table
from libgauge.streaming.downloads import (
    BurstStream,
    DownloadCountStream,
    FourWeekStream,
)
from libgauge.streaming.repositories import (
    FailureAlertStream,
    MartStream,
    RepoSnapshotStream,
)
from libgauge.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

TOKEN_ENV_VAR = "GITHUB_TOKEN"

# Help text is keyed by parameter name, which has the same meaning in every job.
OPTION_HELP = {
    "api_tasks": "how many Spark tasks call the repository API at a time",
    "api_url": "base address of the repository API",
    "append": "add to an existing target instead of refusing it",
    "as_of": "last day of the download windows",
    "before": "use only the repository snapshots from before this day",
    "clean": "folder of the table of clean rows",
    "collect": f"call the repository API first, with the token in {TOKEN_ENV_VAR}",
    "dataset": "folder that holds the source tables as <table>.parquet",
    "documents": "documents::<folder of JSON files>, or the location of a table of submissions",
    "download_snapshots": "location of the download snapshots",
    "download_table": "name of the catalog table of download snapshots",
    "downloads": "location of the download events",
    "entries": "folder of the table of accepted entries",
    "first": "a day in the first month",
    "first_run": "first day of the collection runs to stage",
    "folder": "folder for the stream's tables and checkpoint",
    "interval": "keep running and look for new input this often, such as '5 minutes'",
    "keep_from": "first day whose snapshots all stay",
    "keep_versions": "how many of the newest versions must stay readable",
    "landing": "folder of the table of raw responses",
    "last": "a day in the last month",
    "last_run": "last day of the collection runs to stage",
    "ledger": "folder of the counts that are kept between runs",
    "loaded_through": "take in only the loads through this day",
    "lookups": "location of the answers to the address checks",
    "mart": "folder of the mart",
    "mart_table": "name of the mart's catalog table, such as public.tech_metrics",
    "name": "name of the query, as list-queries prints it",
    "one_row_per_library": "break ties, and show the newest download snapshot instead of the highest",
    "output": "where to write the result",
    "quarantine": "folder of the table of rejected rows",
    "registry": "a .json document, or the location of a table of entries",
    "repo_snapshots": "location of the repository snapshots",
    "repo_table": "name of the catalog table of repository snapshots",
    "responses": "location of the raw API responses",
    "resume_days": "for how many days a start goes on with a run that has not finished",
    "rollup": "folder of the table of daily counts",
    "run_date": "day of the collection run",
    "run_id": "name of the run; what a run has written is not written again",
    "series": "folder of the table of weekly commits",
    "since": "also rebuild the libraries with snapshots from this day on",
    "snapshots": "folder of the table of dated download snapshots",
    "staging": "folder of the staging tables",
    "table": "folder of a table that a job has written",
    "view": "name of a view in Spark's catalog that shows the table's newest version",
    "worklist": "folder of the table of calls to make again",
}


def _create_api_client(base_url: str, num_tasks: int) -> RepositoryApiClient:
    if not os.environ.get(TOKEN_ENV_VAR):
        raise refresh.InvalidSettingsError(
            f"Set {TOKEN_ENV_VAR} to call the repository API"
        )
    return RepositoryApiClient(os.environ[TOKEN_ENV_VAR], base_url, num_tasks)


def run_refresh(
    spark: SparkSession,
    registry: str,
    responses: str,
    downloads: str,
    staging: str,
    mart: str,
    as_of: date | None = None,
    run_date: date | None = None,
    run_id: str | None = None,
    collect: bool = False,
    api_url: str = PUBLIC_API,
    api_tasks: int = RepositoryApiClient.tasks,
    view: str | None = None,
    resume_days: int = refresh.RefreshSettings.resume_days,
) -> None:
    """Stage both sources and rebuild the mart, as of today by default. Later phases still run if one fails."""
    settings = refresh.RefreshSettings(
        registry=registry,
        responses=responses,
        downloads=downloads,
        staging=staging,
        mart=mart,
        as_of=as_of or dates.today(),
        run_date=run_date,
        run_id=run_id,
        api=_create_api_client(api_url, api_tasks) if collect else None,
        view=view,
        resume_days=resume_days,
    )
    refresh.run_refresh(spark, settings)


def collect(
    spark: SparkSession,
    registry: str,
    landing: str,
    run_date: date | None = None,
    worklist: str | None = None,
    api_url: str = PUBLIC_API,
    api_tasks: int = RepositoryApiClient.tasks,
) -> None:
    """Ingest repository API responses into the landing table for all registry entries, or only those on a worklist."""
    api_client = _create_api_client(api_url, api_tasks)
    collection.collect_responses(
        spark, registry, landing, api_client, run_date or dates.today(), worklist
    )


def stage_strictly(spark: SparkSession, responses: str, staging: str) -> None:
    """Stage each collection run atomically, and fail at the end if any run had malformed responses."""
    results = repo_snapshots.stage_runs_strictly(spark, responses, staging)
    if failed_dates := [
        str(result.run_date) for result in results if result.malformed_responses
    ]:
        raise ValueError(f"These runs were not staged: {', '.join(failed_dates)}")


def stream_counts(
    spark: SparkSession,
    downloads: str,
    registry: str,
    folder: str,
    as_of: date,
    interval: str | None = None,
) -> None:
    """Run a streaming query that maintains the three download counts for each package."""
    DownloadCountStream(spark, folder).start(
        downloads, registry, as_of, TriggerConfig(interval)
    ).awaitTermination()


def stream_windows(
    spark: SparkSession,
    downloads: str,
    registry: str,
    folder: str,
    interval: str | None = None,
) -> None:
    """Run a streaming query that counts downloads over sliding four-week windows."""
    FourWeekStream(spark, folder).start(
        downloads, registry, TriggerConfig(interval)
    ).awaitTermination()


def stream_bursts(
    spark: SparkSession, downloads: str, folder: str, interval: str | None = None
) -> None:
    """Run a streaming query that tracks bursts of automated downloads."""
    BurstStream(spark, folder).start(
        downloads, TriggerConfig(interval)
    ).awaitTermination()


def stream_snapshots(
    spark: SparkSession, responses: str, folder: str, interval: str | None = None
) -> None:
    """Build repository snapshots as API responses arrive."""
    RepoSnapshotStream(spark, folder).start(
        responses, TriggerConfig(interval)
    ).awaitTermination()


def stream_alerts(
    spark: SparkSession, responses: str, folder: str, interval: str | None = None
) -> None:
    """Raise and resolve alerts for repositories with repeated API failures."""
    FailureAlertStream(spark, folder).start(
        responses, TriggerConfig(interval)
    ).awaitTermination()


def stream_mart(
    spark: SparkSession,
    repo_snapshots: str,
    download_snapshots: str,
    folder: str,
    interval: str | None = None,
) -> None:
    """Run a streaming query that maintains a mart with one row per library."""
    MartStream(spark, folder).start(
        repo_snapshots, download_snapshots, TriggerConfig(interval)
    ).awaitTermination()


def query(
    spark: SparkSession,
    name: str,
    dataset: str,
    as_of: date | None = None,
    output: str | None = None,
) -> None:
    """Run a built-in query on a dataset directory, and show the first rows or write the full result to --output."""
    queries = get_all_queries()
    if name not in queries:
        raise ValueError(f"There is no query {name}; list-queries prints all of them")
    if as_of and "as_of" not in inspect.signature(queries[name]).parameters:
        raise ValueError(f"{name} does not depend on a date")
    result_df = (
        queries[name](spark, dataset, as_of) if as_of else queries[name](spark, dataset)
    )
    if output:
        outputs.export(result_df, output)
    else:
        result_df.show()


def list_queries() -> None:
    """List the built-in queries and their descriptions."""
    for name, query_func in sorted(get_all_queries().items()):
        print(f"{name:<32} {_get_docstring_summary(query_func)}")


def export(spark: SparkSession, table: str, output: str, append: bool = False) -> None:
    """Copy the newest version of a table to a path, a catalog table or a warehouse."""
    outputs.export(Table(spark, table).read(), output, append)


def publish_view(spark: SparkSession, table: str, view: str) -> None:
    """Point a view in Spark's catalog at the newest version of a table."""
    outputs.publish_view(Table(spark, table), view)


def compact(spark: SparkSession, table: str) -> None:
    """Compact the small files created by repeated appends to a table."""
    Table(spark, table).compact()


def list_unused(spark: SparkSession, table: str, keep_versions: int = 2) -> None:
    """Print the folders of a table that its newest versions no longer read."""
    for folder in Table(spark, table).unused_folders(keep_versions):
        print(folder)


COMMANDS: dict[str, Callable[..., object]] = {
    "refresh": run_refresh,
    "refresh-catalog": refresh.refresh_catalog_tables,
    "collect": collect,
    "stage-repos": repo_snapshots.stage_repo_snapshots,
    "stage-repos-strictly": stage_strictly,
    "stage-downloads": download_snapshots.stage_download_snapshots,
    "build-mart": mart.rebuild_mart,
    "merge-mart": mart.merge_into_mart,
    "republish-mart": mart.republish_mart,
    "build-mart-by-id": libraries.build_mart_by_id,
    "month-end-history": mart.write_month_end_history,
    "attribute-history": mart.write_attribute_history,
    "adopt-staging": staging_jobs.adopt_staging,
    "thin-staging": staging_jobs.thin_repo_snapshots,
    "archive-retired": libraries.archive_retired_libraries,
    "validate-staging": staging_jobs.validate_repo_snapshots,
    "quarantine-responses": repo_snapshots.quarantine_responses,
    "refetch-worklist": collection.write_refetch_worklist,
    "merge-commit-weeks": repo_snapshots.merge_commit_weeks,
    "load-registry": registry.load_registry_documents,
    "merge-registry": registry.merge_registry_documents,
    "assign-ids": registry.key_staging_by_id,
    "propose-moves": registry.propose_moves,
    "rebuild-rollup": download_snapshots.rebuild_rollup,
    "update-rollup": download_snapshots.update_rollup,
    "snapshot-incrementally": download_snapshots.snapshot_incrementally,
    "backfill-downloads": download_snapshots.backfill_snapshots,
    "stream-counts": stream_counts,
    "stream-windows": stream_windows,
    "stream-bursts": stream_bursts,
    "stream-snapshots": stream_snapshots,
    "stream-alerts": stream_alerts,
    "stream-mart": stream_mart,
    "query": query,
    "list-queries": list_queries,
    "export": export,
    "publish-view": publish_view,
    "compact": compact,
    "list-unused": list_unused,
}


def _get_docstring_summary(func: Callable[..., object]) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    help_text = OPTION_HELP[parameter.name]
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return
    type_kwargs = (
        {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
        if arg_type is date
        else {"type": arg_type}
    )
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        required=is_required,
        default=parameter.default,
        help=help_text,
        **type_kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "libgauge", description="Metrics about software libraries, on Apache Spark."
    )
    parser.add_argument("--log-file", help="also append the log to this file")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_option(subparser, parameter)
    return parser


@contextmanager
def _configure_logging(log_file: str | None) -> Iterator[None]:
    """Temporarily send libgauge logs to the console, and to `log_file` if given."""
    logger = logging.getLogger("libgauge")
    logger.setLevel(logging.INFO)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(log_file)] if log_file else []),
    ]
    for handler in handlers:
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
        logger.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            logger.removeHandler(handler)
            handler.close()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 0 only if the whole command succeeded."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    if "spark" in inspect.signature(job).parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session()
    with _configure_logging(options.pop("log_file")):
        try:
            job(**options)
        except (
            ValueError,
            FileNotFoundError,
            CommitConflictError,
            refresh.RefreshFailedError,
        ) as error:
            log.error("%s", error)
            return 1
    return 0
