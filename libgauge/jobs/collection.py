"""Jobs that ingest repository API responses for the registry and track the requests that need a retry."""

import logging
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from libgauge import schemas
from libgauge.jobs.registry import read_registry
from libgauge.jobs.staging import build_run_markers
from libgauge.plans import collection
from libgauge.session import materialize
from libgauge.sources.api import RepositoryApiClient
from libgauge.sources.inputs import read_input
from libgauge.sources.table import Table, WriteResult, partition_by_day

log = logging.getLogger(__name__)


def landing_table(spark: SparkSession, location: str) -> Table:
    """Return the landing table of raw API responses, partitioned by run date."""
    return Table(
        spark,
        location,
        schemas.API_RESPONSES,
        partition_by_day(col("run_date"), "endpoint"),
    )


def collect_responses(
    spark: SparkSession,
    registry: str,
    landing: str,
    api: RepositoryApiClient,
    run_date: date,
    worklist: str | None = None,
) -> WriteResult:
    """Fetch API responses for every registry entry into the landing table, unless the run is already committed.

    If `worklist` is given, fetch only the repositories on it that are due for a retry, to save API quota.
    """
    table = landing_table(spark, landing)
    markers = build_run_markers(str(run_date))
    if table.commit().has_reached(markers):
        log.info("The run of %s has already landed", run_date)
        return WriteResult()
    requests_df = collection.plan_requests(read_registry(spark, registry), run_date)
    if worklist:
        requests_df = collection.filter_refetch_requests(
            requests_df, Table(spark, worklist).read()
        )
    # Materialize the responses so that recomputation after an executor loss does not consume API quota again.
    responses_df = materialize(api.call(requests_df.select("owner", "repo").distinct()))
    is_failed = ~col("status_code").eqNullSafe(200)
    result = table.append(
        collection.fan_out_responses(requests_df, responses_df),
        markers,
        tally={"failed": is_failed},
    )
    log.info(
        "Landed %d responses, %d of them failures", result.rows, result.tally["failed"]
    )
    return result


def write_refetch_worklist(
    spark: SparkSession, registry: str, responses: str, worklist: str
) -> WriteResult:
    """Overwrite the worklist of API requests that the collector needs to retry."""
    responses_df = read_input(spark, responses, schemas.API_RESPONSES)
    result = Table(spark, worklist).replace(
        collection.refetch_worklist(read_registry(spark, registry), responses_df)
    )
    log.info("%d calls have to be made again", result.rows)
    return result
