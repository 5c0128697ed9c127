"""Parse landed API responses into repository snapshots.

Each body is parsed once and reduced to a few metrics map-side, so only those metrics are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    forall,
    get,
    greatest,
    is_variant_null,
    isnotnull,
    isnull,
    max_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from libgauge import schemas
from libgauge.functions import json
from libgauge.functions.arrays import array_sum, last_elements
from libgauge.functions.text import is_null_or_empty
from libgauge.operators.extremes import filter_not_null
from libgauge.schemas import ENDPOINTS
from libgauge.session import computed_once

# Map snapshot columns to their source keys in the repository payload.
COUNT_KEYS = {
    "stars": "stargazers_count",
    "forks": "forks_count",
    "watchers": "watchers_count",
    "open_issues": "open_issues_count",
    "size_kb": "size",
}
TEXT_KEYS = {"language": "language"}
TIMESTAMP_KEYS = {"created_at": "created_at", "updated_at": "updated_at"}
REPO_KEYS = COUNT_KEYS | TEXT_KEYS | TIMESTAMP_KEYS

STATISTICS_ITEM_SCHEMA = schemas.build_struct(total=schemas.COUNT)
WEEKS_IN_LAST_MONTH = 4
QUARANTINE_REASONS = ("empty", "invalid_json", "wrong_shape", "wrong_type")
RESPONSE_KEY = ("request_id", "endpoint")


def filter_successful_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the responses from `endpoint` that have status 200."""
    return responses.filter((col("endpoint") == endpoint) & (col("status_code") == 200))


def parse_repo_documents(responses: DataFrame) -> DataFrame:
    """Parse the body of each successful repository response into `document`."""
    return json.with_document(
        filter_successful_responses(responses, "repo"), col("body")
    )


def parse_statistics_arrays(
    responses: DataFrame, endpoint: str, element_schema: StructType
) -> DataFrame:
    """Parse each successful response from a statistics endpoint into `items`; null if the body is not an array."""
    return json.parse_array_permissive(
        filter_successful_responses(responses, endpoint), col("body"), element_schema
    )


def get_latest_per_library(responses: DataFrame, value: Column) -> DataFrame:
    """Return the `latest` non-null value for each library `name`, breaking ties by the greatest request id."""
    values = computed_once(
        filter_not_null(responses, "library_name"), "value", value
    ).filter("value IS NOT NULL")
    latest = max_by("value", struct("collected_at", "request_id"))
    return values.groupBy(col("library_name").alias("name")).agg(latest.alias("latest"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into one narrow row with the fields needed for snapshots, quarantine and validation.

    A usable response populates the struct named after its endpoint. `reason` explains why a successful response
    is malformed, and `body` is kept only in that case. `is_fatal` flags the responses that the strict job rejects.
    """
    is_successful = col("answers")
    is_repo = col("endpoint") == "repo"
    body = col("body")
    df = responses.withColumn(
        "answers", col("status_code").eqNullSafe(200) & col("endpoint").isin(*ENDPOINTS)
    )

    # Fast path: nearly all statistics are plain arrays of integer totals. Only the other bodies need full validation.
    df = json.parse_array_strict(
        df, when(is_successful & ~is_repo, body), STATISTICS_ITEM_SCHEMA
    )
    df = df.withColumn("is_plain", forall("fitting.total", isnotnull).eqNullSafe(True))
    needs_validation = is_successful & ~col("is_plain")
    validated = (
        json.with_document(df, when(needs_validation, body))
        .withColumns(
            {
                "fields": when(is_repo, _extract_repo_fields()),
                "items": when(~is_repo, _extract_statistics_items()),
            }
        )
        .withColumns({"values": _cast_repo_values(), "totals": _extract_totals()})
        .transform(
            computed_once, "reason", when(needs_validation, _quarantine_reason())
        )
    )

    is_malformed = isnotnull("reason")
    has_null_total = exists("items", lambda item: is_variant_null(item["total"]))
    is_fatal = when(is_repo, isnull("fields")).otherwise(is_malformed | has_null_total)
    return validated.select(
        *RESPONSE_KEY,
        "run_date",
        "library_name",
        "collected_at",
        "answers",
        _hash_row(schemas.API_RESPONSES.names).alias("fingerprint"),
        "reason",
        when(is_malformed, body).alias("body"),
        (needs_validation & is_fatal).alias("is_fatal"),
        *_build_snapshot_parts(),
    )


def _extract_repo_fields() -> Column:
    return json.members("document", *REPO_KEYS.values())


def _extract_statistics_items() -> Column:
    """Extract the elements of a statistics array. The API returns `{}` when it has no data yet; treat that as empty."""
    return when(size(json.entries("document")) == 0, array()).otherwise(
        json.elements("document", "total")
    )


def _cast_repo_values() -> Column:
    """Cast repository fields to their column types. Missing counts default to 0; null or mistyped values yield null."""
    fields = col("fields")
    return struct(
        *(
            when(fields[key].isNull(), 0)
            .otherwise(json.as_integer(fields[key]))
            .alias(column)
            for column, key in COUNT_KEYS.items()
        ),
        *(json.as_text(fields[key]).alias(column) for column, key in TEXT_KEYS.items()),
        *(
            json.as_instant(fields[key]).alias(column)
            for column, key in TIMESTAMP_KEYS.items()
        ),
    )


def _extract_totals() -> Column:
    return coalesce(
        "fitting.total", transform("items", lambda item: json.as_integer(item["total"]))
    )


def _quarantine_reason() -> Column:
    fields, values = col("fields"), col("values")
    field_cast_failures = [
        json.is_present(fields[key]) & values[column].isNull()
        for column, key in REPO_KEYS.items()
    ]
    total_cast_failed = exists(
        "items.total",
        lambda total: json.is_present(total) & json.as_integer(total).isNull(),
    )
    return (
        when(is_null_or_empty("body"), "empty")
        .when(isnull("document"), "invalid_json")
        .when(
            (fields.isNull() & isnull("items")) | exists("items", isnull), "wrong_shape"
        )
        .when(greatest(total_cast_failed, *field_cast_failures), "wrong_type")
    )


def _build_snapshot_parts() -> list[Column]:
    totals = col("totals")
    repo = struct(
        col("library_name").alias("name"),
        col("owner").alias("github_owner"),
        col("repo").alias("github_repository_name"),
        "collected_at",
        "values.*",
    )
    contributors = struct(
        size(totals).cast("bigint").alias("total_contributors"),
        array_sum(totals).alias("total_commits"),
    )
    commit_activity = struct(
        array_sum(totals).alias("commits_last_year"),
        array_sum(last_elements(totals, WEEKS_IN_LAST_MONTH)).alias(
            "commits_last_month"
        ),
    )
    has_valid_totals = totals.isNotNull() & col("reason").isNull()
    return [
        when(col("fields").isNotNull(), repo).alias("repo"),
        when(
            has_valid_totals & (col("endpoint") == "contributors"), contributors
        ).alias("contributors"),
        when(
            has_valid_totals & (col("endpoint") == "commit_activity"), commit_activity
        ).alias("commit_activity"),
    ]


def _hash_row(columns: list[str]) -> Column:
    """Hash the whole row. Spark's hash functions skip nulls, so a null flag for each column is included."""
    return xxhash64(*columns, *map(isnull, columns))


def compute_fingerprints(responses: DataFrame) -> DataFrame:
    """Compute the same `fingerprint` as `parse_responses` for each response, without parsing its body."""
    return responses.select(_hash_row(schemas.API_RESPONSES.names).alias("fingerprint"))


def get_quarantined_responses(parsed: DataFrame) -> DataFrame:
    """Return the distinct malformed responses with their quarantine reason and original body."""
    columns = [
        *RESPONSE_KEY,
        "library_name",
        "collected_at",
        "reason",
        "body",
        "run_date",
    ]
    return parsed.filter("reason IS NOT NULL").select(*columns).distinct()


def extract_valid_parts(parsed: DataFrame) -> DataFrame:
    """Select the request id and endpoint structs of the responses that contribute to a snapshot."""
    has_part = " OR ".join(f"{endpoint} IS NOT NULL" for endpoint in ENDPOINTS)
    return parsed.filter(has_part).select("request_id", *ENDPOINTS)


def assemble_requests(parts: DataFrame, *aggregates: Column) -> DataFrame:
    """Combine the three endpoint structs into one row per request. Duplicates collapse map-side and have no effect."""
    return parts.groupBy("request_id").agg(
        *(F.max(part).alias(part) for part in ENDPOINTS), *aggregates
    )


def snapshots(requests: DataFrame, *leading_columns: str) -> DataFrame:
    """Build a snapshot for every request with a usable `repo` struct; missing statistics stay null."""
    flattened = requests.filter("repo IS NOT NULL").select(
        *leading_columns, "request_id", *(f"{part}.*" for part in ENDPOINTS)
    )
    return flattened.select(*leading_columns, *schemas.REQUEST_SNAPSHOTS.names)


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Run `assemble_requests` and compute the jobs' validation columns in the same shuffle.

    `conflict` names an endpoint with differing responses, although each is called only once. `run_date` comes from the
    repository response if it was successful, and `fatal` lists the endpoints whose responses the strict job rejects.
    """

    def endpoint_value(endpoint: str, column: str) -> Column:
        return when(col("endpoint") == endpoint, col(column))

    conflicts = [
        when(
            F.min(endpoint_value(name, "fingerprint"))
            != F.max(endpoint_value(name, "fingerprint")),
            name,
        )
        for name in ENDPOINTS
    ]
    fatal_endpoints = [
        when(F.max(endpoint_value(name, "is_fatal")), name) for name in ENDPOINTS
    ]
    return assemble_requests(
        parsed,
        coalesce(*conflicts).alias("conflict"),
        F.max(when(col("answers"), endpoint_value("repo", "run_date"))).alias(
            "run_date"
        ),
        array_compact(array(*fatal_endpoints)).alias("fatal"),
    )


def summarize_run_validation(
    responses: DataFrame, validated_requests: DataFrame
) -> DataFrame:
    """Count each run's successful requests and their malformed responses, with one example `offender` if any."""
    successful_requests = filter_not_null(validated_requests, "run_date")
    offender = when(size("fatal") > 0, concat_ws(" ", "request_id", get("fatal", 0)))
    run_summaries = successful_requests.groupBy("run_date").agg(
        count("*").alias("live_requests"),
        F.sum(size("fatal")).alias("malformed_responses"),
        F.min(offender).alias("offender"),
    )
    run_dates = responses.select("run_date").distinct()
    return run_dates.join(run_summaries, "run_date", "left").fillna(
        0, ["live_requests", "malformed_responses"]
    )
