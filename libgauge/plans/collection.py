"""Repository API collection: request planning, response monitoring and retry selection."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    every,
    explode,
    inline,
    lit,
    map_entries,
    struct,
    transform_values,
    when,
)

from libgauge import schemas
from libgauge.functions import json
from libgauge.operators.extremes import max_struct, deduplicate_by_max, filter_not_null
from libgauge.operators.skew import skew_join_lookup
from libgauge.plans import payloads
from libgauge.session import materialize

CALL_KEY = ("owner", "repo", "endpoint")
ATTEMPT_ORDER = ("collected_at", "request_id")
MOVED_OR_GONE = (301, 404)


def plan_requests(registry: DataFrame, run_date: date) -> DataFrame:
    """Build one request per registry entry that specifies a repository."""
    return registry.filter("github_owner <> '' AND github_repo <> ''").select(
        concat(lit(f"{run_date}/"), col("entry_no").cast("string")).alias("request_id"),
        col("name").alias("library_name"),
        col("github_owner").alias("owner"),
        col("github_repo").alias("repo"),
        lit(run_date).alias("run_date"),
    )


def filter_refetch_requests(requests: DataFrame, worklist: DataFrame) -> DataFrame:
    """Return the requests for repositories on a `refetch_worklist`, excluding moved or missing repositories."""
    by_repository = worklist.groupBy(
        col("github_owner").alias("owner"), col("github_repo").alias("repo")
    )
    repos_to_refetch = by_repository.agg(
        every(col("next_action") != "check_registry").alias("is_due")
    ).filter("is_due")
    return skew_join_lookup(requests, repos_to_refetch, ["owner", "repo"], "left_semi")


def fan_out_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each request to its repository's responses, which are fetched once for all entries that reference it."""
    return requests.join(responses, ["owner", "repo"]).select(
        *schemas.API_RESPONSES.names
    )


def replay_responses(requests: DataFrame, recorded_responses: DataFrame) -> DataFrame:
    """Join each request to the latest recorded response per endpoint for its repository, without calling the API.

    As in a live run, statistics endpoints are included only if the repository response has status 200. A call with
    no recorded response keeps its row, with a null status, body and timestamp.
    """
    responses = recorded_responses.select(
        *CALL_KEY, *ATTEMPT_ORDER, "status_code", "body"
    )
    latest_responses = materialize(
        deduplicate_by_max(responses, CALL_KEY, "collected_at").drop("request_id")
    )
    found_repos = latest_responses.filter(
        "endpoint = 'repo' AND status_code = 200"
    ).select("owner", "repo", lit(True).alias("found"))
    endpoints = when(col("found"), lit(list(schemas.ENDPOINTS))).otherwise(
        lit(["repo"])
    )
    calls = skew_join_lookup(
        requests, found_repos, ["owner", "repo"], "left"
    ).withColumn("endpoint", explode(endpoints))
    return skew_join_lookup(
        calls, latest_responses.hint("merge"), CALL_KEY, "left"
    ).select(*schemas.API_RESPONSES.names)


def attempts(responses: DataFrame) -> DataFrame:
    """Return the API calls with a non-null owner and repo, without response bodies. Duplicate deliveries are kept."""
    return filter_not_null(responses, "owner", "repo").select(
        *CALL_KEY, *ATTEMPT_ORDER, "status_code"
    )


def build_status_report(responses: DataFrame) -> DataFrame:
    """Count distinct responses and total deliveries (including duplicates) per run, endpoint and status code."""
    status_counts = responses.groupBy("run_date", "endpoint", "status_code").agg(
        count("*").alias("deliveries"),
        count_distinct("request_id").alias("responses"),
        count_distinct("library_name").alias("libraries"),
        F.min("collected_at").alias("first_at"),
        F.max("collected_at").alias("last_at"),
    )
    share = col("responses") / F.sum("responses").over(
        Window.partitionBy("run_date", "endpoint")
    )
    return status_counts.select(
        *status_counts.columns[:-2],
        share.alias("response_share"),
        "first_at",
        "last_at",
    )


def refetch_worklist(registry: DataFrame, responses: DataFrame) -> DataFrame:
    """List the next action for each registered repository endpoint that was never called or whose last call failed."""
    calls = attempts(responses)
    is_success = col("status_code").eqNullSafe(200)
    latest_successes = (
        calls.filter(is_success)
        .groupBy(*CALL_KEY)
        .agg(max_struct(ATTEMPT_ORDER).alias("success"))
    )
    unresolved_failures = (
        skew_join_lookup(
            calls.filter(~is_success).distinct(), latest_successes, CALL_KEY, "left"
        )
        .filter(col("success").isNull() | (struct(*ATTEMPT_ORDER) > col("success")))
        .groupBy(*CALL_KEY)
        .agg(
            max_struct([*ATTEMPT_ORDER, "status_code"]).alias("last"),
            count("*").alias("failures"),
        )
    )

    repo_columns = ("github_owner", "github_repo")
    repositories = (
        filter_not_null(registry, *repo_columns).select(*repo_columns).distinct()
    )
    expected_calls = repositories.toDF("owner", "repo").withColumn(
        "endpoint", explode(lit(list(schemas.ENDPOINTS)))
    )
    next_action = (
        when(col("last").isNull(), "first_call")
        .when(col("last.status_code").isin(*MOVED_OR_GONE), "check_registry")
        .otherwise("retry")
    )
    return (
        expected_calls.join(latest_successes, list(CALL_KEY), "left")
        .join(unresolved_failures, list(CALL_KEY), "left")
        .filter("last IS NOT NULL OR success IS NULL")
        .select(
            col("owner").alias("github_owner"),
            col("repo").alias("github_repo"),
            "endpoint",
            col("last.status_code").alias("last_status"),
            col("last.collected_at").alias("last_attempt_at"),
            col("success.collected_at").alias("last_success_at"),
            coalesce("failures", lit(0)).alias("failures"),
            next_action.alias("next_action"),
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count repository payloads per run, top-level key and JSON type, and flag new key/type combinations."""
    payload_schema = map_entries(
        transform_values(
            json.entries("document"), lambda _, value: json.type_name(value)
        )
    )
    schema_counts = materialize(
        payloads.parse_repo_documents(responses)
        .select("run_date", "request_id", payload_schema.alias("shape"))
        .groupBy("run_date", "shape")
        .agg(count_distinct("request_id").alias("responses"))
    ).filter("shape IS NOT NULL")

    run_totals = schema_counts.groupBy("run_date").agg(
        F.sum("responses").alias("run_responses")
    )
    first_run = schema_counts.select(F.min("run_date")).scalar()
    first_seen = F.min("run_date").over(Window.partitionBy("json_key", "json_type"))
    return (
        schema_counts.select(
            "run_date", "responses", inline("shape").alias("json_key", "json_type")
        )
        .groupBy("run_date", "json_key", "json_type")
        .agg(F.sum("responses").alias("responses"))
        .join(run_totals, "run_date")
        .withColumn("response_share", col("responses") / col("run_responses"))
        .withColumn(
            "is_new", (col("run_date") == first_seen) & (col("run_date") > first_run)
        )
        .drop("run_responses")
    )
