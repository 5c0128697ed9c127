"""Reference SQL for the expected results of the queries in `warehouse`."""

from libgauge.queries import common_sql as common


def _build_run_ctes(run_no: int, as_of: str, run_filter: str) -> str:
    """Build the CTEs that derive a run's tables from those of the previous run."""
    snapshots_sql = common.REQUEST_SNAPSHOTS.replace(
        "FROM api_responses", f"FROM api_responses WHERE {run_filter}"
    )
    return f"""
        new_repos_{run_no} AS (SELECT * EXCLUDE (request_id) FROM ({snapshots_sql})),
        new_downloads_{run_no} AS (
            SELECT name, pypi_name, {common.snapshot_count_aggregates(f"DATE '{as_of}'")}
            FROM ({common.REGISTERED_DOWNLOADS}) GROUP BY ALL
        ),
        repos_{run_no} AS (FROM repos_{run_no - 1} UNION ALL FROM new_repos_{run_no}),
        downloads_{run_no} AS (FROM downloads_{run_no - 1} UNION ALL FROM new_downloads_{run_no}),
        mart_{run_no} AS ({common.build_mart_sql(f"repos_{run_no}", f"downloads_{run_no}")}),
        new_mart_{run_no} AS (FROM mart_{run_no})
    """


_PHASES = " UNION ALL ".join(
    f"""
    SELECT
        {run_no} AS run_no, '{phase}' AS phase, 'SUCCESS' AS status,
        (SELECT count(*) FROM new_{table}_{run_no}) AS rows_written,
        count(*) AS table_rows, count(DISTINCT name) AS table_names
    FROM {table}_{run_no}
    """
    for run_no in (1, 2)
    for phase, table in {
        "GITHUB": "repos",
        "PYPI": "downloads",
        "COMBINE": "mart",
    }.items()
)

CATALOG_REFRESH_RUN = f"""
    WITH repos_0 AS (FROM github_repo_metrics), downloads_0 AS (FROM pypi_download_stats),
    {_build_run_ctes(1, "2025-06-23", "run_date <= '2025-06-23'")},
    {_build_run_ctes(2, "2025-06-30", "run_date > '2025-06-23'")}
    {_PHASES}
"""

MART_TABLE_REPUBLISH = f"""
    WITH earlier AS (FROM github_repo_metrics WHERE collected_at < TIMESTAMPTZ '2025-05-01 00:00:00+00')
    SELECT unnest([1, 2]) AS refresh_no, * FROM ({common.build_mart_sql("earlier", "pypi_download_stats")})
    UNION ALL SELECT 3, * FROM ({common.build_mart_sql("github_repo_metrics", "pypi_download_stats")})
"""
