"""Reference SQL for the expected results of the queries in `streams`."""

from libgauge.queries import common_sql as common

STREAM_DOWNLOAD_STATS = common.DOWNLOAD_SNAPSHOTS

STREAM_FOUR_WEEK_DOWNLOADS = f"""
    SELECT
        pypi_name, day - (dayofweek(day) + back)::INT AS window_start,
        count(*) FILTER (NOT is_late) AS downloads, count(*) FILTER (is_late) AS late_downloads
    FROM (
        SELECT
            *, epoch_us(loaded_at) - epoch_us(timestamp) > 168 * 3600000000 AS is_late, unnest([0, 7, 14, 21]) AS back
        FROM ({common.REGISTERED_DOWNLOADS}) WHERE day IS NOT NULL
    )
    GROUP BY ALL
"""

STREAM_DOWNLOAD_BURSTS = f"""
    SELECT pypi_name, country_code, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS downloads
    FROM (
        SELECT *, count(*) FILTER (pause >= 300000000)
            OVER (PARTITION BY pypi_name, country_code ORDER BY timestamp) AS burst
        FROM (
            SELECT *, epoch_us(timestamp)
                - lag(epoch_us(timestamp)) OVER (PARTITION BY pypi_name, country_code ORDER BY timestamp) AS pause
            FROM ({common.DOWNLOADS}) WHERE details.ci AND pypi_name IS NOT NULL AND timestamp IS NOT NULL
        )
    )
    GROUP BY pypi_name, country_code, burst HAVING count(*) >= 20
"""

STREAM_REPO_SNAPSHOTS = common.REQUEST_SNAPSHOTS

STREAM_FAILURE_STREAKS = """
    SELECT
        owner, repo, endpoint,
        first(request_id ORDER BY collected_at, request_id) AS first_request_id,
        min(collected_at) AS started_at,
        max(collected_at) FILTER (failed) AS last_failed_at,
        last(status_code ORDER BY collected_at, request_id) FILTER (failed) AS last_status,
        count(*) FILTER (failed) AS failures,
        max(collected_at) FILTER (NOT failed) AS recovered_at
    FROM (
        SELECT *, status_code IS DISTINCT FROM 200 AS failed, count(*) FILTER (status_code = 200) OVER (
            PARTITION BY owner, repo, endpoint ORDER BY collected_at, request_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS successes_before
        FROM (SELECT DISTINCT * FROM api_responses) WHERE owner IS NOT NULL AND repo IS NOT NULL
    )
    GROUP BY owner, repo, endpoint, successes_before HAVING failures >= 2
"""

STREAM_MART_UPSERT = f"""
    SELECT
        name, collected_at, github_owner, github_repository_name, language, stars, forks, open_issues,
        commits_last_year, downloads_last_year, snapshots_seen
    FROM ({common.CURRENT_LIBRARIES})
    JOIN (SELECT name, count(collected_at) AS snapshots_seen FROM github_repo_metrics GROUP BY name) USING (name)
"""
