"""Reference SQL for the expected results of the queries in `refresh`."""

from libgauge.queries import common_sql as common

REPO_SNAPSHOT_JOB = f"SELECT * EXCLUDE (request_id) FROM ({common.REQUEST_SNAPSHOTS})"

REPO_SNAPSHOT_STRICT_JOB = f"""
    WITH answered AS ({common.SUCCESSFUL_RESPONSES}), checked AS (
        SELECT
            live.run_date, answered.endpoint = 'repo' AS is_repo,
            CASE WHEN is_repo THEN json_type(answered.doc) IS DISTINCT FROM 'OBJECT'
                 ELSE coalesce(has_non_object OR has_mistyped OR has_null, true) END AS is_malformed
        FROM answered
        JOIN answered AS live ON live.request_id = answered.request_id AND live.endpoint = 'repo'
        LEFT JOIN ({common.STATISTICS}) AS s ON s.request_id = answered.request_id AND s.endpoint = answered.endpoint
    )
    SELECT
        run_date,
        count(*) FILTER (is_repo) AS live_requests,
        count(*) FILTER (is_malformed) AS malformed_responses,
        CASE WHEN malformed_responses > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
        CASE WHEN malformed_responses > 0 THEN 0 ELSE live_requests END AS rows_appended
    FROM (SELECT DISTINCT run_date FROM api_responses) LEFT JOIN checked USING (run_date)
    GROUP BY run_date
"""

DOWNLOAD_SNAPSHOT_JOB = common.DOWNLOAD_SNAPSHOTS

TECH_METRICS_MART_JOB = common.build_mart_sql(
    "github_repo_metrics", "pypi_download_stats"
)

MART_ONE_ROW_PER_LIBRARY = f"""
    SELECT {common.MART_COLUMNS} FROM ({common.select_latest_snapshots()})
    LEFT JOIN (
        SELECT * FROM pypi_download_stats WHERE total_downloads_alltime IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY name ORDER BY total_downloads_alltime DESC,
            downloads_last_year NULLS LAST, downloads_last_month NULLS LAST, pypi_name NULLS LAST
        ) = 1
    ) USING (name)
"""

MART_INCREMENTAL_UPSERT = f"""
    SELECT mart.*, CASE WHEN first_at >= cutoff THEN 'inserted' WHEN last_at >= cutoff THEN 'updated' ELSE 'kept' END
        AS change_type
    FROM ({TECH_METRICS_MART_JOB}) AS mart
    JOIN (
        SELECT name, min(collected_at) AS first_at, max(collected_at) AS last_at,
            TIMESTAMPTZ '2025-05-01 00:00:00+00' AS cutoff
        FROM github_repo_metrics GROUP BY name
    ) USING (name)
"""

_POST_REFRESH_CTES = f"""
    WITH new_repos AS ({REPO_SNAPSHOT_JOB}),
    new_downloads AS ({DOWNLOAD_SNAPSHOT_JOB}),
    repos AS (FROM github_repo_metrics UNION ALL FROM new_repos),
    downloads AS (FROM pypi_download_stats UNION ALL FROM new_downloads),
    mart AS ({common.build_mart_sql("repos", "downloads")})
"""

FULL_REFRESH_RUN = f"{_POST_REFRESH_CTES} SELECT * FROM mart"

FULL_REFRESH_SUMMARY = f"""
    {_POST_REFRESH_CTES}
    SELECT phase, 'SUCCESS' AS status, rows_written, table_rows, 'SUCCESS' AS overall_status, NULL::VARCHAR AS error
    FROM (VALUES
        ('GITHUB', (SELECT count(*) FROM new_repos), (SELECT count(*) FROM repos)),
        ('PYPI', (SELECT count(*) FROM new_downloads), (SELECT count(*) FROM downloads)),
        ('COMBINE', (SELECT count(*) FROM mart), (SELECT count(*) FROM mart))
    ) AS phases(phase, rows_written, table_rows)
"""

FULL_REFRESH_RESUME = f"""
    {_POST_REFRESH_CTES}
    SELECT
        name,
        count(*) FILTER (source = 1) AS repo_rows,
        count(*) FILTER (source = 2) AS download_rows,
        count(*) FILTER (source = 3) AS mart_rows
    FROM (
        SELECT name, 1 AS source FROM repos UNION ALL SELECT name, 2 FROM downloads UNION ALL SELECT name, 3 FROM mart
    )
    GROUP BY name
"""

# Expected result of `full_refresh_source_down`, with a boolean flag in place of the error message.
OUTAGE_SUMMARY = f"""
    WITH new_downloads AS ({DOWNLOAD_SNAPSHOT_JOB}),
    downloads AS (FROM pypi_download_stats UNION ALL FROM new_downloads),
    mart AS ({common.build_mart_sql("github_repo_metrics", "downloads")})
    SELECT *, 'PARTIAL/FAILED' AS overall_status, status = 'FAILED' AS error
    FROM (VALUES
        ('GITHUB', 'FAILED', 0, (SELECT count(*) FROM github_repo_metrics)),
        ('PYPI', 'SUCCESS', (SELECT count(*) FROM new_downloads), (SELECT count(*) FROM downloads)),
        ('COMBINE', 'SUCCESS', (SELECT count(*) FROM mart), (SELECT count(*) FROM mart))
    ) AS phases(phase, status, rows_written, table_rows)
"""
