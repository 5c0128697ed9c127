"""The end-to-end refresh: stage repository snapshots, stage download snapshots, then rebuild the mart.

An outage in one source must not block the other source's data, so a failed phase is recorded
and later phases still run. Progress is checkpointed in each table's commits: restarting a run performs
only the remaining work, even if the date has changed.
"""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from libgauge import schemas
from libgauge.functions import dates
from libgauge.jobs.collection import collect_responses
from libgauge.jobs.download_snapshots import read_downloads, stage_download_snapshots
from libgauge.jobs.mart import mart_table, rebuild_mart
from libgauge.jobs.registry import read_registry
from libgauge.jobs.repo_snapshots import (
    checked_requests,
    read_responses,
    stage_repo_snapshots,
)
from libgauge.plans import download_counts, payloads
from libgauge.plans.mart import mart_rows
from libgauge.sources.api import RepositoryApiClient
from libgauge.sources.catalog import CatalogTable
from libgauge.sources.outputs import publish_view
from libgauge.sources.table import Table, WriteResult

log = logging.getLogger(__name__)

PHASES = REPOSITORIES, DOWNLOADS, MART = "GITHUB", "PYPI", "COMBINE"
NEWEST_RUN = "newest run"
FINISHED_RUN = "finished run"


class InvalidSettingsError(ValueError):
    """Raised for invalid settings, before the refresh starts or writes anything."""


@dataclass(frozen=True)
class RefreshSettings:
    """Input locations, output locations and options for a refresh.

    If `api` is set, the run first lands its own responses in `responses` and stages those. Otherwise it stages the
    existing responses, filtered by `run_date` if given. Runs are identified by `run_id`, which defaults to the date.
    Without a `run_id`, an interrupted or failed run at most `resume_days` old is resumed under its original date;
    keep `resume_days` below the scheduling interval. If `view` is set, that Spark catalog view is updated to point to
    each new mart version.
    """

    registry: str
    responses: str
    downloads: str
    staging: str
    mart: str
    as_of: date = field(default_factory=dates.today)
    run_date: date | None = None
    run_id: str | None = None
    api: RepositoryApiClient | None = None
    view: str | None = None
    resume_days: int = 6

    def check(self) -> None:
        """Raise `InvalidSettingsError` if the settings would fail the run or corrupt a table."""
        names = ("registry", "responses", "downloads", "staging", "mart")
        locations = {name: (getattr(self, name) or "").rstrip("/") for name in names}
        if missing := [name for name, location in locations.items() if not location]:
            raise InvalidSettingsError(f"Missing settings: {', '.join(missing)}")
        if len(set(locations.values())) < len(locations):
            raise InvalidSettingsError(
                "The inputs, the staging area and the mart each need a location of their own"
            )
        if self.api and not self.api.token:
            raise InvalidSettingsError("Calling the repository API needs a token")


@dataclass(frozen=True)
class PhaseResult:
    """The result of one phase. `error` is set if it failed."""

    phase: str
    rows_written: int
    seconds: float
    error: str | None = None

    @property
    def status(self) -> str:
        return "FAILED" if self.error else "SUCCESS"

    def __str__(self) -> str:
        line = f"{self.phase:<8} {self.status:<8} {self.rows_written:>12,} rows {self.seconds:8.1f} s"
        return f"{line}  {self.error}" if self.error else line


@dataclass(frozen=True)
class RefreshSummary:
    """The results of all phases. `str()` formats them as a table for logging."""

    phases: list[PhaseResult]
    started_at: datetime
    ended_at: datetime

    @property
    def seconds(self) -> float:
        return (self.ended_at - self.started_at).total_seconds()

    @property
    def succeeded(self) -> bool:
        return not any(phase.error for phase in self.phases)

    @property
    def status(self) -> str:
        return "SUCCESS" if self.succeeded else "PARTIAL/FAILED"

    def __str__(self) -> str:
        start, end = (
            timestamp.isoformat(timespec="seconds")
            for timestamp in (self.started_at, self.ended_at)
        )
        summary_line = (
            f"{self.status} after {self.seconds:.1f} s, from {start} to {end}"
        )
        return "\n".join([*map(str, self.phases), summary_line])


class RefreshFailedError(RuntimeError):
    """Raised when at least one phase fails. `summary` holds the result of every phase."""

    def __init__(self, summary: RefreshSummary):
        super().__init__(str(summary))
        self.summary = summary


def run_refresh(spark: SparkSession, settings: RefreshSettings) -> RefreshSummary:
    """Run all phases, then raise `RefreshFailedError` if any of them failed."""
    return _summarize(run_phases(spark, settings))


def _summarize(phases: Iterator[PhaseResult]) -> RefreshSummary:
    started_at = datetime.now(timezone.utc)
    summary = RefreshSummary(list(phases), started_at, datetime.now(timezone.utc))
    if not summary.succeeded:
        raise RefreshFailedError(summary)
    log.info("Refresh finished\n%s", summary)
    return summary


def run_phases(spark: SparkSession, settings: RefreshSettings) -> Iterator[PhaseResult]:
    """Run the phases in order, yielding each result before the next phase starts."""
    settings.check()
    run_log = Table(spark, f"{settings.staging}/refresh_runs")
    as_of = (
        settings.as_of
        if settings.run_id
        else _resolve_run_date(run_log, settings.as_of, settings.resume_days)
    )
    run_id = settings.run_id or str(as_of)

    def stage_repositories() -> WriteResult:
        run_date = settings.run_date
        if settings.api:
            run_date = run_date or as_of
            collect_responses(
                spark, settings.registry, settings.responses, settings.api, run_date
            )
        return stage_repo_snapshots(
            spark, settings.responses, settings.staging, run_date, run_id
        )

    def stage_downloads() -> WriteResult:
        inputs = (settings.registry, settings.downloads)
        return stage_download_snapshots(spark, *inputs, settings.staging, as_of, run_id)

    def publish_mart() -> WriteResult:
        write_result = rebuild_mart(
            spark, settings.staging, settings.mart, run_id=run_id
        )
        if settings.view:
            publish_view(mart_table(spark, settings.mart), settings.view)
        return write_result

    succeeded = True
    for result in map(
        _run_phase, PHASES, (stage_repositories, stage_downloads, publish_mart)
    ):
        succeeded &= not result.error
        yield result
    if succeeded and not settings.run_id:
        run_log.mark({FINISHED_RUN: as_of.toordinal()})


def _resolve_run_date(run_log: Table, day: date, resume_days: int) -> date:
    """Return the date of the run to start or resume on `day`. It is persisted so that same-day retries reuse it."""
    markers = run_log.commit().marks
    start_key = f"start on {day}"
    if start_key not in markers:
        latest_run = markers.get(NEWEST_RUN, 0)
        is_resumable = (
            latest_run > markers.get(FINISHED_RUN, 0)
            and 0 < day.toordinal() - latest_run <= resume_days
        )
        markers = {start_key: latest_run if is_resumable else day.toordinal()}
        run_log.mark({**markers, NEWEST_RUN: max(latest_run, markers[start_key])})
    if (run_date := date.fromordinal(markers[start_key])) != day:
        log.warning(
            "Going on with the run of %s; name a run id to start another", run_date
        )
    return run_date


def refresh_catalog_tables(
    spark: SparkSession,
    registry: str,
    responses: str,
    downloads: str,
    repo_table: str,
    download_table: str,
    mart_table: str,
    as_of: date | None = None,
    first_run: date = date.min,
    last_run: date = date.max,
) -> RefreshSummary:
    """Run the refresh against existing staging and mart tables in the catalog. `as_of` defaults to today.

    Stages the responses of the collection runs from `first_run` through `last_run`. The mart is built from all staged
    rows, including those from other writers. Not idempotent: catalog tables do not track runs, so every call appends.
    Raises `RefreshFailedError` at the end if any phase failed.
    """
    repo_staging = CatalogTable(spark, repo_table, schemas.REPO_SNAPSHOTS)
    download_staging = CatalogTable(spark, download_table, schemas.DOWNLOAD_SNAPSHOTS)

    def stage_repositories() -> WriteResult:
        responses_df = read_responses(spark, responses).filter(
            col("run_date").between(str(first_run), str(last_run))
        )
        with checked_requests(payloads.parse_responses(responses_df)) as requests:
            return repo_staging.append(payloads.snapshots(requests))

    def stage_downloads() -> WriteResult:
        inputs = read_downloads(spark, downloads), read_registry(spark, registry)
        return download_staging.append(
            download_counts.download_snapshots(*inputs, as_of or dates.today())
        )

    def publish_mart() -> WriteResult:
        mart_df = mart_rows(repo_staging.read(), download_staging.read())
        return CatalogTable(spark, mart_table, schemas.MART).replace(mart_df)

    return _summarize(
        map(_run_phase, PHASES, (stage_repositories, stage_downloads, publish_mart))
    )


def _run_phase(phase: str, work: Callable[[], WriteResult]) -> PhaseResult:
    log.info("Phase %s starts", phase)
    start_time = time.monotonic()
    try:
        return PhaseResult(phase, work().rows, time.monotonic() - start_time)
    except Exception as error:
        log.exception("Phase %s failed", phase)
        first_line = str(error).strip().partition("\n")[0]
        return PhaseResult(
            phase,
            0,
            time.monotonic() - start_time,
            f"{type(error).__name__}: {first_line}",
        )
