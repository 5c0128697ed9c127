"""Reference SQL for the exact values that the queries in `estimates` approximate or are evaluated against."""

from libgauge.queries import common_sql as common

MONTHLY_PROJECT_DOWNLOADS = f"""
    SELECT
        date_trunc('month', day)::DATE AS month_start, pypi_name, count(*) AS downloads,
        sum(count(*)) OVER (PARTITION BY month_start) AS month_downloads
    FROM ({common.DOWNLOADS}) WHERE day IS NOT NULL AND pypi_name IS NOT NULL GROUP BY month_start, pypi_name
"""

DISTINCT_CONTRIBUTORS = f"""
    SELECT
        ['owner', 'all'][grouping(owner) + 1] AS group_level, owner,
        count(*) AS appearances, count(DISTINCT person) AS people
    FROM (
        SELECT owner, {common.integer("item", "$.author.id")} AS person
        FROM (SELECT owner, unnest(doc -> '$[*]') AS item FROM ({common.SUCCESSFUL_RESPONSES}) WHERE endpoint = 'contributors')
        WHERE {common.text("item", "$.author.type")} IS DISTINCT FROM 'Bot'
    )
    WHERE person IS NOT NULL GROUP BY ROLLUP (owner)
"""

SORTED_MONTHLY_PEAKS = f"""
    SELECT month_start, language, metric, list(peak ORDER BY peak) AS peaks FROM (
        UNPIVOT (
            SELECT
                date_trunc('month', {common.utc_day("collected_at")})::DATE AS month_start, language, name,
                max(COLUMNS(['stars', 'forks', 'open_issues', 'commits_last_year']))
            FROM ({common.DATED_SNAPSHOTS}) GROUP BY ALL
        ) ON stars, forks, open_issues, commits_last_year INTO NAME metric VALUE peak
    )
    GROUP BY ALL
"""

FORECAST_ACTUALS = f"""
    SELECT
        pypi_name, week_start, count(*) FILTER (day BETWEEN week_start AND week_start + 6) AS actual,
        count(*) FILTER (day BETWEEN '2025-05-26' AND '2025-06-01') AS baseline
    FROM (SELECT *, DATE '2025-06-02' + unnest([0, 7, 14, 21]) AS week_start FROM ({common.REGISTERED_DOWNLOADS}))
    GROUP BY ALL HAVING min(day) <= '2025-06-01'
"""

DORMANCY_OUTCOMES = f"""
    SELECT name, bool_and(commits_last_month = 0) FILTER (day BETWEEN '2025-05-01' AND '2025-05-31') AS went_idle
    FROM (SELECT *, {common.utc_day("collected_at")} AS day FROM ({common.DATED_SNAPSHOTS}))
    GROUP BY name HAVING min(day) < '2025-03-01'
"""

SEGMENTED_LIBRARIES = f"""
    SELECT name, stars, forks, total_contributors, commits_last_year FROM ({common.select_latest_snapshots()})
    WHERE stars >= 0 AND forks >= 0 AND total_contributors >= 0 AND commits_last_year >= 0
"""

KNOWN_YEARLY_COMMITS = f"""
    SELECT name, CASE WHEN commits_last_year >= 0 THEN commits_last_year END AS commits_last_year
    FROM ({common.select_latest_snapshots()})
"""
