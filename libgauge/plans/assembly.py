"""Assemble snapshots from out-of-order responses while keeping minimal state.

A request is evicted from state as soon as no more responses are expected. A response redelivered after eviction
is treated as the start of a new request, and produces a snapshot that only duplicates part of the stored one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, isnull, least, lit

from libgauge import schemas
from libgauge.plans import payloads
from libgauge.schemas import ENDPOINTS

RECEIVED_FLAG_COLUMNS = {endpoint: f"{endpoint}_has_come" for endpoint in ENDPOINTS}


def build_request_updates(parsed_responses: DataFrame) -> DataFrame:
    """Convert each parsed response to a request update: a received flag for its endpoint, plus its payload if valid."""
    flags = [
        (col("endpoint") == endpoint).alias(flag)
        for endpoint, flag in RECEIVED_FLAG_COLUMNS.items()
    ]
    return parsed_responses.filter(col("endpoint").isin(*ENDPOINTS)).select(
        "request_id", *ENDPOINTS, *flags
    )


def merge_request_updates(pending: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates with pending state into one row per request. `is_touched` marks requests that received an update."""
    combined = updates.withColumn("is_touched", lit(True)).unionByName(
        pending, allowMissingColumns=True
    )
    return payloads.assemble_requests(
        combined,
        *(
            F.max(flag).alias(flag)
            for flag in (*RECEIVED_FLAG_COLUMNS.values(), "is_touched")
        ),
    )


def filter_pending_requests(requests: DataFrame) -> DataFrame:
    """Return requests that are still missing a response, excluding those whose repository call has already failed."""
    has_failed = col(RECEIVED_FLAG_COLUMNS["repo"]) & isnull("repo")
    return requests.filter(~has_failed & ~least(*RECEIVED_FLAG_COLUMNS.values())).drop(
        "is_touched"
    )


def add_snapshots(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Merge snapshots by request ID. A request's snapshots never conflict, so any non-null value can be used."""
    merged_columns = [
        any_value(column, ignoreNulls=True).alias(column)
        for column in schemas.REPO_SNAPSHOTS.names
    ]
    return stored.unionByName(more).groupBy("request_id").agg(*merged_columns)
