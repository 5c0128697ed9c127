"""Jobs that stage landed API responses as repository snapshots and weekly commit series."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from libgauge import schemas
from libgauge.jobs.staging import StagingArea, quarantine_table
from libgauge.operators.skew import skew_join_lookup
from libgauge.plans import commits, payloads
from libgauge.session import cached, materialize
from libgauge.sources.inputs import read_input
from libgauge.sources.receipts import ReceiptStore
from libgauge.sources.table import Table, WriteResult, partition_by_month

log = logging.getLogger(__name__)

STAGED_KEY = ["run_id", "request_id"]

# Markers committed with a run's snapshots: the checksum of its input responses and its receipt batch number.
RUN_CHECKSUM_KEY = "checksum of run {}"
RUN_RECEIPTS_KEY = "receipts of run {}"


class ConflictingResponsesError(ValueError):
    """Raised when one API call has conflicting responses, so the correct one cannot be determined."""


def read_responses(
    spark: SparkSession, location: str, run_date: date | None = None
) -> DataFrame:
    """Read the landed responses, optionally filtered to one `run_date`."""
    responses = read_input(spark, location, schemas.API_RESPONSES)
    return responses.filter(col("run_date") == run_date) if run_date else responses


def _filter_by_runs(df: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    return df.filter(col("run_id").isin(list(run_ids)))


@contextmanager
def checked_requests(parsed: DataFrame) -> Iterator[DataFrame]:
    """Yield parsed responses grouped by request and cached for reuse, or raise `ConflictingResponsesError`."""
    with cached(payloads.validate_requests(parsed)) as requests:
        (conflict_row,) = (
            requests.filter("conflict IS NOT NULL")
            .select(F.min(struct("request_id", "conflict")))
            .first()
        )
        if conflict_row:
            raise ConflictingResponsesError(
                f"Request {conflict_row.request_id} has differing '{conflict_row.conflict}' responses"
            )
        yield requests


def stage_repo_snapshots(
    spark: SparkSession,
    responses: str,
    staging: str,
    run_date: date | None = None,
    run_id: str | None = None,
) -> WriteResult:
    """Append one snapshot per answered request to repository staging, and quarantine malformed responses.

    `run_date` filters the landed responses to one run. Staging is idempotent per `run_id`: a rerun appends only newly
    landed requests and replaces snapshots updated by late-arriving statistics. Parsing is skipped if the responses
    have not changed since the run staged them.
    """
    tables = StagingArea(spark, staging)
    responses_df = read_responses(spark, responses, run_date)
    if run_id and _is_up_to_date(tables.repo_snapshots, responses_df, run_id):
        log.info("Repository snapshots of run %s are already staged", run_id)
        return WriteResult()
    parsed = payloads.parse_responses(responses_df)
    with cached(parsed), checked_requests(parsed) as requests:
        tables.quarantine.upsert(
            payloads.get_quarantined_responses(parsed), payloads.RESPONSE_KEY
        )
        if run_id:
            tagged_df = requests.withColumns(
                {"run_id": lit(run_id), "is_strict": lit(False)}
            )
            result = _stage_idempotently(
                tables.repo_snapshots,
                tagged_df,
                [run_id],
                checksum=_compute_checksum(parsed),
            )
        else:
            result = tables.repo_snapshots.append(payloads.snapshots(requests))
    log.info("Staged %d repository snapshots", result.rows)
    return result


def _is_up_to_date(table: Table, responses_df: DataFrame, run_id: str) -> bool:
    """Return whether the run has staged exactly these responses, and no run has staged or deleted snapshots since."""
    markers = table.commit().marks
    if (
        markers.get(RUN_RECEIPTS_KEY.format(run_id))
        != _staged_request_receipts(table).issued
    ):
        return False
    return markers[RUN_CHECKSUM_KEY.format(run_id)] == _compute_checksum(
        payloads.compute_fingerprints(responses_df)
    )


def _compute_checksum(responses_df: DataFrame) -> int:
    """Sum the response fingerprints into a checksum that is independent of row order and file layout."""
    (total,) = responses_df.select(
        F.sum(col("fingerprint").cast("decimal(38, 0)"))
    ).first()
    return int(total or 0)


@dataclass(frozen=True)
class RunOutcome:
    """The result of staging one collection run in strict mode."""

    run_date: date
    live_requests: int
    malformed_responses: int
    status: str
    rows_appended: int
    offender: str | None


def stage_runs_strictly(
    spark: SparkSession, responses: str, staging: str
) -> list[RunOutcome]:
    """Stage each collection run on an all-or-nothing basis: one malformed payload rejects the whole run.

    Other runs are unaffected. A run that lands in several batches gives the same result as a single batch: late
    requests are appended, snapshots updated by late statistics are replaced, and a late malformed payload rolls back
    its run. The run date is the run id; rows staged under it in non-strict mode are retained and not duplicated.
    """
    table = StagingArea(spark, staging).repo_snapshots
    responses_df = read_responses(spark, responses)
    with checked_requests(payloads.parse_responses(responses_df)) as requests:
        run_summaries = sorted(
            payloads.summarize_run_validation(responses_df, requests).collect()
        )
        valid_run_ids = [
            str(run.run_date) for run in run_summaries if not run.malformed_responses
        ]
        failed_run_ids = [
            str(run.run_date) for run in run_summaries if run.malformed_responses
        ]
        tagged_df = requests.withColumns(
            {"run_id": col("run_date").cast("string"), "is_strict": lit(True)}
        )
        result = _stage_idempotently(table, tagged_df, valid_run_ids, failed_run_ids)

    outcomes = []
    for run_date, live_requests, malformed_count, malformed_example in run_summaries:
        if malformed_count:
            log.error(
                "Run %s failed: %d malformed responses, such as %s",
                run_date,
                malformed_count,
                malformed_example,
            )
        status = "FAILED" if malformed_count else "SUCCESS"
        rows_appended = result.tally.get(str(run_date), 0)
        outcomes.append(
            RunOutcome(
                run_date,
                live_requests,
                malformed_count,
                status,
                rows_appended,
                malformed_example,
            )
        )
    return outcomes


def _stage_idempotently(
    table: Table,
    requests: DataFrame,
    run_ids: Sequence[str],
    failed_run_ids: Sequence[str] = (),
    checksum: int | None = None,
) -> WriteResult:
    """Upsert one snapshot per request for `run_ids`, and delete the strict-mode snapshots of `failed_run_ids`.

    The result's `tally` counts the rows written per run. If given, the response `checksum` is committed with the rows.
    """
    incoming_df = payloads.snapshots(
        _filter_by_runs(requests, run_ids), "run_id", "is_strict"
    )
    if _staged_request_receipts(table).issued:
        _delete_stale_snapshots(table, incoming_df, run_ids, failed_run_ids)
        incoming_df = incoming_df.join(
            _read_staged_snapshots(table, run_ids), STAGED_KEY, "left_anti"
        )
    receipts = _staged_request_receipts(table)
    new_df, new_count = receipts.prepare(incoming_df.withColumn("change", lit(1)))
    if not new_count:
        return WriteResult()
    markers = dict(receipts.marks)
    if checksum is not None:
        for run_id in run_ids:
            markers |= {
                RUN_CHECKSUM_KEY.format(run_id): checksum,
                RUN_RECEIPTS_KEY.format(run_id): receipts.issued + 1,
            }
    counts_by_run = Observation()
    observed_df = new_df.observe(
        counts_by_run,
        *(count_if(col("run_id") == run_id).alias(run_id) for run_id in run_ids),
    )
    return replace(table.append(observed_df, markers), tally=counts_by_run.get)


def _staged_request_receipts(table: Table) -> ReceiptStore:
    return ReceiptStore(table, "staged_requests", schemas.STAGED_REQUESTS)


def _read_staged_snapshots(table: Table, run_ids: Sequence[str]) -> DataFrame:
    """Read the snapshots staged by these runs, excluding any that were later deleted."""
    changes = _filter_by_runs(_staged_request_receipts(table).all(), run_ids)
    by_snapshot = changes.groupBy(*changes.drop("change").columns)
    return (
        by_snapshot.agg(F.sum("change").alias("change"))
        .filter("change > 0")
        .drop("change")
    )


def _delete_stale_snapshots(
    table: Table,
    incoming_df: DataFrame,
    run_ids: Sequence[str],
    failed_run_ids: Sequence[str],
) -> None:
    """Delete snapshots invalidated by late-arriving responses. The table is rewritten only if there are any."""
    current_df = incoming_df.drop("is_strict")
    matched_df = _read_staged_snapshots(table, run_ids).join(
        current_df, STAGED_KEY, "left_semi"
    )
    superseded_df = skew_join_lookup(
        matched_df, current_df, current_df.columns, "left_anti"
    )
    receipts = _staged_request_receipts(table)
    failed_df = _read_staged_snapshots(table, failed_run_ids).filter("is_strict")
    stale_df, stale_count = receipts.prepare(
        superseded_df.unionByName(failed_df).withColumn("change", lit(-1))
    )
    if stale_count:
        table.rewrite(
            lambda df: df.exceptAll(stale_df.select(*df.columns)), receipts.marks
        )
        log.warning(
            "Withdrew %d snapshots that later responses have overtaken", stale_count
        )


def quarantine_responses(
    spark: SparkSession, responses: str, quarantine: str
) -> dict[str, int]:
    """Rebuild a quarantine table from all landed responses. Returns the number of responses per reason."""
    malformed_df = payloads.get_quarantined_responses(
        payloads.parse_responses(read_responses(spark, responses))
    )
    reason_conditions = {
        reason: col("reason") == reason for reason in payloads.QUARANTINE_REASONS
    }
    result = quarantine_table(spark, quarantine).replace(
        malformed_df, tally=reason_conditions
    )
    log.info("Quarantined %d responses: %s", result.rows, result.tally)
    return dict(result.tally)


def weekly_commits_table(spark: SparkSession, location: str) -> Table:
    """Return the table of weekly commit counts per library, partitioned by month."""
    return Table(
        spark,
        location,
        schemas.WEEKLY_COMMITS,
        partition_by_month(col("week_start"), *commits.WEEK_KEY),
    )


def merge_commit_weeks(spark: SparkSession, responses: str, series: str) -> WriteResult:
    """Merge unprocessed commit activity responses into the weekly commit table.

    The table tracks processed requests, so late, partial and duplicate deliveries of a run are safe.
    """
    table = weekly_commits_table(spark, series)
    receipts = ReceiptStore(table, "merged_requests", schemas.MERGED_REQUESTS)
    reports = commits.parse_activity_reports(read_responses(spark, responses))
    new_reports = materialize(reports.join(receipts.all(), "request_id", "left_anti"))
    _, new_count = receipts.prepare(new_reports)
    if not new_count:
        return WriteResult()
    result = table.merge(
        commits.merge_weekly_commits(commits.explode_report_weeks(new_reports)),
        commits.add_weeks,
        receipts.marks,
    )
    log.info("Merged %d responses into the weekly commits", new_count)
    return result
