"""Reference SQL defining the expected results of the queries in `history`."""

from libgauge.queries import common_sql as common
from libgauge.schemas import REPO_COUNTS

_CHANGE_FEED_COLUMNS = (
    "github_owner",
    "github_repository_name",
    "language",
    *REPO_COUNTS,
)
_STATISTICS = (
    "total_contributors",
    "total_commits",
    "commits_last_year",
    "commits_last_month",
)

REPO_CHANGE_FEED = f"""
    SELECT * FROM (
        SELECT
            after.name,
            unnest({list(_CHANGE_FEED_COLUMNS)}) AS column_name,
            CASE WHEN before.name IS NULL THEN 'added' ELSE 'changed' END AS change_type,
            unnest([{", ".join(f"before.{column}::VARCHAR" for column in _CHANGE_FEED_COLUMNS)}]) AS old_value,
            unnest([{", ".join(f"after.{column}::VARCHAR" for column in _CHANGE_FEED_COLUMNS)}]) AS new_value
        FROM ({common.select_latest_snapshots()}) AS after
        LEFT JOIN ({common.select_latest_snapshots("collected_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'")}) AS before
        ON before.name = after.name
    )
    WHERE old_value IS DISTINCT FROM new_value
"""

MART_MONTH_END_HISTORY = f"""
    WITH states AS (
        SELECT month_end, name, collected_at, stars, forks, commits_last_month
        FROM ({common.DATED_SNAPSHOTS})
        JOIN (SELECT last_day(DATE '2024-07-01' + to_months(n::INT)) AS month_end FROM range(12) AS months(n))
        ON {common.utc_day("collected_at")} <= month_end
        QUALIFY row_number() OVER (PARTITION BY name, month_end ORDER BY {common.NEWEST_FIRST}) = 1
    )
    SELECT *, CASE WHEN pypi_name IS NOT NULL THEN (
        SELECT count(*) FROM ({common.DOWNLOADS}) AS events
        WHERE events.pypi_name = packages.pypi_name AND day BETWEEN month_end - 28 AND month_end
    ) END AS downloads_last_month
    FROM states LEFT JOIN ({common.LIBRARY_PACKAGES}) AS packages USING (name)
"""

REPO_ATTRIBUTE_HISTORY = f"""
    WITH observed AS (
        SELECT *, [github_owner, github_repository_name, language] AS state FROM ({common.DATED_SNAPSHOTS})
        QUALIFY row_number() OVER (
            PARTITION BY name, collected_at
            ORDER BY github_owner DESC NULLS LAST, github_repository_name DESC NULLS LAST, language DESC NULLS LAST
        ) = 1
    ), numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY name ORDER BY collected_at)::INT AS version_no
        FROM (
            SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY name ORDER BY collected_at) AS opens
            FROM observed
        )
    )
    SELECT
        name, version_no, github_owner, github_repository_name, language, min(collected_at) AS valid_from,
        lead(min(collected_at)) OVER (PARTITION BY name ORDER BY version_no) AS valid_to, count(*) AS snapshots
    FROM numbered GROUP BY name, version_no, github_owner, github_repository_name, language
"""

SNAPSHOT_RETENTION = """
    SELECT * FROM (SELECT DISTINCT * FROM github_repo_metrics)
    QUALIFY name IS NULL OR collected_at IS NULL OR collected_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
        OR collected_at = max(collected_at) OVER (PARTITION BY name, date_trunc('month', timezone('UTC', collected_at)))
"""

_LAST_NON_NULL_VALUES = ", ".join(
    f"(max([epoch_us(collected_at), {column}]) FILTER ({column} IS NOT NULL) OVER earlier)[2] AS {column}_before"
    for column in _STATISTICS
)

SNAPSHOT_FORWARD_FILL = f"""
    SELECT
        name, collected_at,
        {", ".join(f"coalesce({column}, {column}_before) AS {column}" for column in _STATISTICS)},
        {" OR ".join(f"(known.{column} IS NULL AND {column}_before IS NOT NULL)" for column in _STATISTICS)}
            AS was_filled
    FROM (
        SELECT *, {_LAST_NON_NULL_VALUES} FROM ({common.DATED_SNAPSHOTS})
        WINDOW earlier AS (
            PARTITION BY name ORDER BY epoch_us(collected_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    ) AS known
"""

SNAPSHOT_DELTAS = f"""
    SELECT *, stars_change / ((epoch_us(collected_at) - epoch_us(previous_at)) / 86400e6) AS stars_per_day
    FROM (
        SELECT
            name, collected_at, lag(collected_at) OVER history AS previous_at,
            max(stars) - lag(max(stars)) OVER history AS stars_change,
            max(forks) - lag(max(forks)) OVER history AS forks_change,
            max(open_issues) - lag(max(open_issues)) OVER history AS open_issues_change,
            max(total_commits) - lag(max(total_commits)) OVER history AS commits_change
        FROM ({common.DATED_SNAPSHOTS}) GROUP BY name, collected_at
        WINDOW history AS (PARTITION BY name ORDER BY collected_at)
    )
"""

STAR_GROWTH_LEADERS = f"""
    SELECT
        after.language,
        row_number() OVER (PARTITION BY after.language ORDER BY after.stars - before.stars DESC, after.name)::INT
            AS place,
        after.name, before.stars AS stars_before, after.stars AS stars_after, after.stars - before.stars AS stars_gained
    FROM ({common.select_latest_snapshots("stars IS NOT NULL AND collected_at < '2025-03-01 00:00:00+00'")}) AS before
    JOIN ({common.select_latest_snapshots("stars IS NOT NULL AND collected_at >= '2025-03-01 00:00:00+00'")}) AS after
    ON before.name = after.name
    QUALIFY place <= 10
"""

WEEKLY_COMMIT_SERIES = f"""
    SELECT
        name, {common.utc_day("to_timestamp(week)")} AS week_start,
        first(total ORDER BY collected_at DESC, total DESC) AS commits, max(collected_at) AS reported_at,
        count(DISTINCT request_id) AS reports, min(total) <> max(total) AS revised
    FROM (
        SELECT *, {common.integer("item", "$.week")} AS week, {common.integer("item", "$.total")} AS total
        FROM (
            SELECT library_name AS name, request_id, collected_at, unnest(doc -> '$[*]') AS item
            FROM ({common.SUCCESSFUL_RESPONSES}) WHERE endpoint = 'commit_activity'
        )
    )
    WHERE name IS NOT NULL AND week IS NOT NULL AND total IS NOT NULL
    GROUP BY name, week_start
"""

COMMITS_AND_DOWNLOADS_WEEKLY = f"""
    SELECT name, week_start, commits, pypi_name, CASE WHEN pypi_name IS NOT NULL THEN (
        SELECT count(*) FROM ({common.DOWNLOADS}) AS events
        WHERE events.pypi_name = packages.pypi_name AND day BETWEEN week_start AND week_start + 6
    ) END AS downloads
    FROM ({WEEKLY_COMMIT_SERIES}) LEFT JOIN ({common.LIBRARY_PACKAGES}) AS packages USING (name)
"""
