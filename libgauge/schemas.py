"""Explicit schemas for the inputs and the tables that jobs write. Schemas are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
COUNT = LongType()
INSTANT = TimestampType()
DAY = DateType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_column_types(schema: StructType, *names: str) -> dict[str, DataType]:
    """Map the named columns (all by default) to their types, for deriving one schema from another."""
    return {name: schema[name].dataType for name in names or schema.names}


def get_columns_of_type(schema: StructType, data_type: DataType) -> list[str]:
    """Return the names of the columns with the given data type."""
    return [field.name for field in schema if field.dataType == data_type]


REGISTRY = build_struct(
    entry_no=LongType(),
    name=TEXT,
    github_owner=TEXT,
    github_repo=TEXT,
    pypi_package=TEXT,
    notes=TEXT,
)
REQUIRED_REGISTRY_FIELDS = ("name", "github_owner", "github_repo", "pypi_package")

REGISTRY_SUBMISSIONS = build_struct(file_id=LongType(), submitted_at=INSTANT, body=TEXT)

API_RESPONSES = build_struct(
    request_id=TEXT,
    library_name=TEXT,
    owner=TEXT,
    repo=TEXT,
    endpoint=TEXT,
    status_code=IntegerType(),
    body=TEXT,
    collected_at=INSTANT,
    run_date=DAY,
)
ENDPOINTS = ("repo", "contributors", "commit_activity")

REPO_LOOKUPS = build_struct(
    lookup_id=LongType(),
    **get_column_types(
        API_RESPONSES, "owner", "repo", "status_code", "body", "collected_at"
    ),
)

FILE_DOWNLOADS = build_struct(
    timestamp=INSTANT,
    country_code=TEXT,
    file=build_struct(project=TEXT, version=TEXT, type=TEXT),
    details=build_struct(
        installer=build_struct(name=TEXT),
        python=TEXT,
        system=build_struct(name=TEXT),
        ci=BooleanType(),
    ),
    loaded_at=INSTANT,
)

REPO_SNAPSHOTS = build_struct(
    name=TEXT,
    github_owner=TEXT,
    github_repository_name=TEXT,
    stars=COUNT,
    forks=COUNT,
    watchers=COUNT,
    open_issues=COUNT,
    language=TEXT,
    size_kb=COUNT,
    created_at=INSTANT,
    updated_at=INSTANT,
    collected_at=INSTANT,
    total_contributors=COUNT,
    total_commits=COUNT,
    commits_last_year=COUNT,
    commits_last_month=COUNT,
)
REPO_COUNTS = tuple(get_columns_of_type(REPO_SNAPSHOTS, COUNT))

DOWNLOAD_SNAPSHOTS = build_struct(
    name=TEXT,
    pypi_name=TEXT,
    total_downloads_alltime=COUNT,
    downloads_last_month=COUNT,
    downloads_last_year=COUNT,
)
DOWNLOAD_COUNTS = tuple(get_columns_of_type(DOWNLOAD_SNAPSHOTS, COUNT))

MART = build_struct(
    name=TEXT,
    github_owner=TEXT,
    github_repository_name=TEXT,
    pypi_name=TEXT,
    language=TEXT,
    stars=COUNT,
    forks=COUNT,
    watchers=COUNT,
    open_issues=COUNT,
    size_kb=COUNT,
    created_at=INSTANT,
    updated_at=INSTANT,
    total_contributors=COUNT,
    total_commits=COUNT,
    total_downloads_alltime=COUNT,
    commits_last_year=COUNT,
    downloads_last_year=COUNT,
    commits_last_month=COUNT,
    downloads_last_month=COUNT,
)

MERGED_REGISTRY = build_struct(
    **get_column_types(REGISTRY), change_type=TEXT, source_file_id=LongType()
)
LIBRARY_IDS = build_struct(name=TEXT, library_id=LongType(), load_no=IntegerType())
NAME_ID_MAPPING = build_struct(**get_column_types(LIBRARY_IDS, "name", "library_id"))
LIBRARY_MART = build_struct(
    library_id=LongType(), group_name=TEXT, group_size=COUNT, **get_column_types(MART)
)

QUARANTINED_RESPONSES = build_struct(
    **get_column_types(
        API_RESPONSES, "request_id", "endpoint", "library_name", "collected_at"
    ),
    reason=TEXT,
    body=TEXT,
    run_date=DAY,
)
REQUEST_SNAPSHOTS = build_struct(request_id=TEXT, **get_column_types(REPO_SNAPSHOTS))
STAGED_REQUESTS = build_struct(
    run_id=TEXT,
    is_strict=BooleanType(),
    **get_column_types(REQUEST_SNAPSHOTS),
    change=IntegerType(),
)
MERGED_REQUESTS = build_struct(request_id=TEXT)
FAILURE_ALERTS = build_struct(
    **get_column_types(API_RESPONSES, "owner", "repo", "endpoint"),
    first_request_id=TEXT,
    started_at=INSTANT,
    last_failed_at=INSTANT,
    last_status=IntegerType(),
    failures=COUNT,
    recovered_at=INSTANT,
)
CALL_ATTEMPTS = build_struct(
    **get_column_types(
        API_RESPONSES,
        "owner",
        "repo",
        "endpoint",
        "collected_at",
        "request_id",
        "status_code",
    )
)
WEEKLY_COMMITS = build_struct(
    name=TEXT,
    week_start=DAY,
    commits=COUNT,
    reported_at=INSTANT,
    reports=COUNT,
    least_commits=COUNT,
    most_commits=COUNT,
)

DAILY_DOWNLOADS = build_struct(pypi_name=TEXT, download_day=DAY, downloads=COUNT)
DATED_DOWNLOAD_SNAPSHOTS = build_struct(
    as_of=DAY, **get_column_types(DOWNLOAD_SNAPSHOTS)
)
DOWNLOAD_WINDOWS = build_struct(
    pypi_name=TEXT, window_start=DAY, downloads=COUNT, late_downloads=COUNT
)
LATE_DOWNLOADS = build_struct(pypi_name=TEXT, timestamp=INSTANT, loaded_at=INSTANT)
BUILD_BURSTS = build_struct(
    pypi_name=TEXT,
    country_code=TEXT,
    started_at=INSTANT,
    ended_at=INSTANT,
    downloads=COUNT,
)

LIVE_MART = build_struct(
    **get_column_types(REPO_SNAPSHOTS), downloads_last_year=COUNT, snapshots_seen=COUNT
)
