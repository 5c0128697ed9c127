"""Reference SQL for the expected results of the queries in `steps`."""

from libgauge.queries import common_sql as common
from libgauge.schemas import REQUIRED_REGISTRY_FIELDS

_FIELD_ERROR_CASES = " ".join(
    f"WHEN NOT {common.is_json_present('item', f'$.{name}')} THEN 'missing_{name}' WHEN {name} IS NULL THEN 'mistyped_{name}'"
    for name in REQUIRED_REGISTRY_FIELDS
)

REGISTRY_DOCUMENT_PARTS = f"""
    SELECT
        * EXCLUDE (submitted_at, item),
        CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'entry_not_an_object' {_FIELD_ERROR_CASES} END AS reason
    FROM ({common.DOCUMENT_ELEMENTS})
    UNION ALL BY NAME
    SELECT file_id, CASE
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object'
        WHEN json_type(doc, '$.libraries') <> 'ARRAY' THEN 'libraries_not_an_array'
    END AS reason
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM registry_files)
    WHERE reason IS NOT NULL
"""

ANSWERED_REPOSITORY_CALLS = """
    SELECT DISTINCT request_id, library_name, owner, repo, collected_at
    FROM api_responses WHERE endpoint = 'repo' AND status_code = 200
"""

REPOSITORY_FIELDS = common.REPO_FIELDS
CONTRIBUTOR_TOTALS = common.CONTRIBUTOR_TOTALS
COMMIT_ACTIVITY_TOTALS = common.COMMIT_ACTIVITY_TOTALS

SNAPSHOTS_LACKING_STATISTICS = f"""
    SELECT request_id, name, total_contributors, total_commits, commits_last_year, commits_last_month
    FROM ({common.REQUEST_SNAPSHOTS}) WHERE total_contributors IS NULL OR commits_last_year IS NULL
"""

COUNTED_DOWNLOADS = f"SELECT pypi_name, timestamp FROM ({common.REGISTERED_DOWNLOADS})"
PACKAGE_DOWNLOAD_COUNTS = f"SELECT * EXCLUDE (name) FROM ({common.DOWNLOAD_SNAPSHOTS})"
PACKAGE_NAMES = common.PACKAGE_NAMES
DOWNLOAD_STAGING_AFTER_RUN = (
    f"SELECT * FROM pypi_download_stats UNION ALL {common.DOWNLOAD_SNAPSHOTS}"
)

SELECTION_THRESHOLDS = """
    SELECT name, max(collected_at) AS collected_at, max(downloads_last_year) AS downloads_last_year
    FROM (FROM github_repo_metrics UNION ALL BY NAME FROM pypi_download_stats)
    WHERE name IS NOT NULL GROUP BY name
"""

NEWEST_REPO_SNAPSHOTS = common.select_max_rows("github_repo_metrics", "collected_at")
HIGHEST_DOWNLOAD_SNAPSHOTS = common.select_max_rows(
    "pypi_download_stats", "downloads_last_year"
)
MART_PREVIEW = common.build_mart_sql("github_repo_metrics", "pypi_download_stats")
