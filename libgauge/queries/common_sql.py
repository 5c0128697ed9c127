"""DuckDB SQL fragments over the six source tables, shared by the reference queries."""

REPO_VALUE_COLUMNS = (
    "github_owner, github_repository_name, stars, forks, watchers, open_issues, language, size_kb, created_at, "
    "updated_at, total_contributors, total_commits, commits_last_year, commits_last_month"
)
NEWEST_FIRST = ", ".join(
    f"{column} DESC NULLS LAST"
    for column in ["collected_at", *REPO_VALUE_COLUMNS.split(", ")]
)

MART_COLUMNS = """
    name, github_owner, github_repository_name, pypi_name, language, stars, forks, watchers, open_issues, size_kb,
    created_at, updated_at, total_contributors, total_commits, total_downloads_alltime, commits_last_year,
    downloads_last_year, commits_last_month, downloads_last_month
"""


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"timezone('UTC', {timestamp})::DATE"


def integer(value: str, path: str) -> str:
    """Return SQL that extracts a 64-bit integer at a JSON path, or null for any other value."""
    is_integer = f"json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({value} ->> '{path}' AS BIGINT) END"


def text(value: str, path: str) -> str:
    """Return SQL that extracts a string at a JSON path, or null for any other value."""
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN {value} ->> '{path}' END"


def instant(value: str, path: str) -> str:
    """Return SQL that extracts an ISO 8601 timestamp with time zone at a JSON path, or null for any other value."""
    has_zone = rf"regexp_full_match({text(value, path)}, '\d+-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')"
    return (
        f"CASE WHEN {has_zone} THEN TRY_CAST({value} ->> '{path}' AS TIMESTAMPTZ) END"
    )


def is_json_present(value: str, path: str) -> str:
    """Return SQL that checks whether the value at a JSON path is present and not null."""
    return f"coalesce(json_type({value}, '{path}') <> 'NULL', false)"


def count_or_zero(key: str) -> str:
    """Return SQL for an integer field of the `doc` payload: 0 if the key is absent, null if null or mistyped."""
    return f"CASE WHEN json_type(doc, '$.{key}') IS NULL THEN 0 ELSE {integer('doc', f'$.{key}')} END"


def snapshot_count_aggregates(as_of: str = "DATE '2025-06-30'") -> str:
    """Return the SQL aggregates for a download snapshot's all-time, last-month and last-year counts."""
    return f"""
        count(*) AS total_downloads_alltime,
        count(*) FILTER (day BETWEEN {as_of} - 28 AND {as_of}) AS downloads_last_month,
        count(*) FILTER (day BETWEEN ({as_of} - INTERVAL 1 YEAR)::DATE AND {as_of}) AS downloads_last_year
    """


def select_max_rows(table: str, column: str) -> str:
    """Return SQL that selects the rows with the maximum value of `column` per name, including ties."""
    return f"""
        SELECT * FROM {table} WHERE name IS NOT NULL AND {column} IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY name ORDER BY {column} DESC) = 1
    """


def build_mart_sql(repo_table: str, download_table: str) -> str:
    """Return SQL that builds the mart from the two staging tables."""
    return f"""
        SELECT {MART_COLUMNS}
        FROM ({select_max_rows(repo_table, "collected_at")})
        LEFT JOIN ({select_max_rows(download_table, "downloads_last_year")}) USING (name)
    """


def select_latest_snapshots(condition: str = "true") -> str:
    """Return SQL that filters repository snapshots by `condition` and selects the latest one per name."""
    return f"""
        SELECT * FROM github_repo_metrics WHERE name IS NOT NULL AND collected_at IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY {NEWEST_FIRST}) = 1
    """


DATED_SNAPSHOTS = "SELECT * FROM github_repo_metrics WHERE name IS NOT NULL AND collected_at IS NOT NULL"

CURRENT_LIBRARIES = f"""
    SELECT * FROM ({select_latest_snapshots()})
    LEFT JOIN (SELECT name, max(downloads_last_year) AS downloads_last_year FROM pypi_download_stats GROUP BY name)
    USING (name)
"""

PACKAGE_NAMES = """
    SELECT pypi_package AS pypi_name, name FROM library_registry WHERE pypi_package IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pypi_package ORDER BY entry_no DESC) = 1
"""

LIBRARY_PACKAGES = """
    SELECT name, pypi_package AS pypi_name FROM library_registry WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY entry_no DESC) = 1
"""

DOWNLOADS = f"SELECT *, file.project AS pypi_name, {utc_day('timestamp')} AS day FROM file_downloads"
REGISTERED_DOWNLOADS = (
    f"SELECT * FROM ({DOWNLOADS}) JOIN ({PACKAGE_NAMES}) USING (pypi_name)"
)
DOWNLOAD_SNAPSHOTS = f"SELECT name, pypi_name, {snapshot_count_aggregates()} FROM ({REGISTERED_DOWNLOADS}) GROUP BY ALL"

DOCUMENT_ELEMENTS = f"""
    SELECT
        file_id, submitted_at, entry_pos, item,
        {text("item", "$.name")} AS name,
        {text("item", "$.github_owner")} AS github_owner,
        {text("item", "$.github_repo")} AS github_repo,
        {text("item", "$.pypi_package")} AS pypi_package,
        {text("item", "$.notes")} AS notes
    FROM (
        SELECT file_id, submitted_at, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS entry_pos
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body -> '$.libraries[*]' END AS items FROM registry_files)
    )
"""

ACCEPTED_ENTRIES = f"""
    SELECT * EXCLUDE (item) FROM ({DOCUMENT_ELEMENTS})
    WHERE name IS NOT NULL AND github_owner IS NOT NULL AND github_repo IS NOT NULL AND pypi_package IS NOT NULL
"""

SUCCESSFUL_RESPONSES = """
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM api_responses)
    WHERE status_code = 200 AND endpoint IN ('repo', 'contributors', 'commit_activity')
"""

REPO_FIELDS = f"""
    SELECT
        request_id, library_name AS name, owner AS github_owner, repo AS github_repository_name, collected_at,
        {count_or_zero("stargazers_count")} AS stars,
        {count_or_zero("forks_count")} AS forks,
        {count_or_zero("watchers_count")} AS watchers,
        {count_or_zero("open_issues_count")} AS open_issues,
        {count_or_zero("size")} AS size_kb,
        {text("doc", "$.language")} AS language,
        {instant("doc", "$.created_at")} AS created_at,
        {instant("doc", "$.updated_at")} AS updated_at
    FROM ({SUCCESSFUL_RESPONSES}) WHERE endpoint = 'repo' AND json_type(doc) = 'OBJECT'
"""

STATISTICS = f"""
    SELECT
        request_id, endpoint, len(items) AS elements,
        list_transform(items, lambda item: coalesce({integer("item", "$.total")}, 0)) AS totals,
        len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) > 0 AS has_non_object,
        len(list_filter(items, lambda item: {is_json_present("item", "$.total")} AND {integer("item", "$.total")} IS NULL))
            > 0 AS has_mistyped,
        len(list_filter(items, lambda item: json_type(item, '$.total') = 'NULL')) > 0 AS has_null
    FROM (
        SELECT *, doc -> '$[*]' AS items FROM ({SUCCESSFUL_RESPONSES})
        WHERE endpoint <> 'repo' AND (json_type(doc) = 'ARRAY' OR (json_type(doc) = 'OBJECT' AND json_keys(doc) = []))
    )
"""

CONTRIBUTOR_TOTALS = f"""
    SELECT request_id, elements AS total_contributors, coalesce(list_sum(totals), 0)::BIGINT AS total_commits
    FROM ({STATISTICS}) WHERE endpoint = 'contributors' AND NOT has_non_object AND NOT has_mistyped
"""

COMMIT_ACTIVITY_TOTALS = f"""
    SELECT
        request_id,
        coalesce(list_sum(totals), 0)::BIGINT AS commits_last_year,
        coalesce(list_sum(list_reverse(totals)[1:4]), 0)::BIGINT AS commits_last_month
    FROM ({STATISTICS}) WHERE endpoint = 'commit_activity' AND NOT has_non_object AND NOT has_mistyped
"""

REQUEST_SNAPSHOTS = f"""
    SELECT
        request_id, name, github_owner, github_repository_name, stars, forks, watchers, open_issues, language, size_kb,
        created_at, updated_at, collected_at, total_contributors, total_commits, commits_last_year, commits_last_month
    FROM ({REPO_FIELDS})
    LEFT JOIN ({CONTRIBUTOR_TOTALS}) USING (request_id)
    LEFT JOIN ({COMMIT_ACTIVITY_TOTALS}) USING (request_id)
"""

LATEST_CONTRIBUTOR_LISTS = f"""
    SELECT library_name AS name, doc FROM ({SUCCESSFUL_RESPONSES})
    WHERE endpoint = 'contributors' AND library_name IS NOT NULL AND json_type(doc) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY library_name ORDER BY collected_at DESC, request_id DESC) = 1
"""

MEMBERSHIPS = f"""
    WITH latest AS ({LATEST_CONTRIBUTOR_LISTS}), people AS (
        SELECT name, {integer("item", "$.author.id")} AS person, sum({integer("item", "$.total")})::BIGINT AS commits
        FROM (SELECT name, unnest(doc -> '$[*]') AS item FROM latest)
        WHERE {integer("item", "$.total")} > 0 AND {text("item", "$.author.type")} IS DISTINCT FROM 'Bot'
        GROUP BY ALL
    )
    SELECT name, person, commits FROM latest LEFT JOIN (SELECT * FROM people WHERE person IS NOT NULL) USING (name)
"""
