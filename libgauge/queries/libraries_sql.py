"""Reference SQL defining the expected results of the queries in `libraries`."""

from libgauge.queries import common_sql as common

LANGUAGE_OWNER_ROLLUP = f"""
    SELECT
        ['language_owner', 'language', 'owner', 'all'][grouping(language, github_owner) + 1] AS group_level,
        language, github_owner, count(*) AS libraries, sum(stars)::BIGINT AS stars, sum(forks)::BIGINT AS forks,
        sum(commits_last_year)::BIGINT AS commits_last_year, sum(downloads_last_year)::BIGINT AS downloads_last_year,
        median(stars)::DOUBLE AS median_stars
    FROM ({common.CURRENT_LIBRARIES}) GROUP BY CUBE (language, github_owner)
"""


def _percentile(metric: str) -> str:
    return f"CASE WHEN {metric} IS NOT NULL THEN cume_dist() OVER (PARTITION BY {metric} IS NULL ORDER BY {metric}) END"


LIBRARY_SCORECARD = f"""
    SELECT *, list_avg([stars_pct, contributors_pct, commits_pct, downloads_pct]) AS score
    FROM (
        SELECT
            name, {_percentile("stars")} AS stars_pct, {_percentile("total_contributors")} AS contributors_pct,
            {_percentile("commits_last_year")} AS commits_pct, {_percentile("downloads_last_year")} AS downloads_pct
        FROM ({common.CURRENT_LIBRARIES})
    )
"""

_METRICS = [
    "stars",
    "forks",
    "open_issues",
    "total_contributors",
    "commits_last_year",
    "downloads_last_year",
]

METRIC_CORRELATIONS = f"""
    WITH metrics AS (SELECT unnest({_METRICS}) AS metric), cells AS (
        SELECT name, unnest({_METRICS}) AS metric, unnest([{", ".join(_METRICS)}]) AS value
        FROM ({common.CURRENT_LIBRARIES})
    ), ranked AS (
        SELECT
            a.metric AS metric_a, b.metric AS metric_b, a.value AS x, b.value AS y,
            rank() OVER (PARTITION BY metric_a, metric_b ORDER BY x)
                + (count(*) OVER (PARTITION BY metric_a, metric_b, x) - 1) / 2 AS x_rank,
            rank() OVER (PARTITION BY metric_a, metric_b ORDER BY y)
                + (count(*) OVER (PARTITION BY metric_a, metric_b, y) - 1) / 2 AS y_rank
        FROM cells AS a JOIN cells AS b ON a.name = b.name AND a.metric < b.metric
        WHERE x IS NOT NULL AND y IS NOT NULL
    )
    SELECT
        metric_a, metric_b, count(x) AS libraries,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
    FROM (SELECT a.metric AS metric_a, b.metric AS metric_b FROM metrics AS a JOIN metrics AS b ON a.metric < b.metric)
    LEFT JOIN ranked USING (metric_a, metric_b) GROUP BY metric_a, metric_b
"""

CONTRIBUTOR_CONCENTRATION = f"""
    SELECT
        name, count(*) AS people, sum(commits)::BIGINT AS commits, max(commits) / sum(commits) AS top_share,
        min(place) FILTER (2 * so_far >= overall) AS key_people
    FROM (
        SELECT
            *, row_number() OVER biggest AS place, sum(commits) OVER biggest AS so_far,
            sum(commits) OVER (PARTITION BY name) AS overall
        FROM ({common.MEMBERSHIPS}) WHERE person IS NOT NULL
        WINDOW biggest AS (PARTITION BY name ORDER BY commits DESC, person)
    )
    GROUP BY name
"""

_CONTRIBUTOR_EDGES = f"""
    SELECT *, count(person) OVER (PARTITION BY name) AS people, sum(commits) OVER (PARTITION BY person) AS all_commits
    FROM ({common.MEMBERSHIPS})
"""

CONTRIBUTOR_OVERLAP = f"""
    WITH links AS ({_CONTRIBUTOR_EDGES})
    SELECT
        a.name AS name_a, b.name AS name_b, count(*) AS shared_people, a.people AS people_a, b.people AS people_b,
        count(*) / (a.people + b.people - count(*)) AS overlap
    FROM links AS a JOIN links AS b ON a.person = b.person AND a.name < b.name
    GROUP BY a.name, b.name, a.people, b.people HAVING count(*) >= 2
"""

LIBRARY_INFLUENCE_RANK = f"""
    WITH RECURSIVE links AS ({_CONTRIBUTOR_EDGES}), flows AS (
        SELECT a.name AS giver, b.name AS taker, sum(b.commits / b.all_commits / a.people) AS share
        FROM links AS a JOIN links AS b USING (person) GROUP BY ALL
    ), scores AS (
        SELECT 0 AS iteration, name, people, 1 / count(*) OVER () AS score
        FROM (SELECT DISTINCT name, people FROM links)
        UNION ALL
        SELECT
            iteration + 1, name, people,
            (0.15 + 0.85 * sum(CASE WHEN people = 0 THEN score ELSE 0 END) OVER ()) / count(*) OVER ()
                + 0.85 * coalesce(received, 0)
        FROM scores LEFT JOIN (
            SELECT taker, sum(score * share) AS received FROM flows JOIN scores ON giver = name GROUP BY taker
        ) ON taker = name
        WHERE iteration < 20
    )
    SELECT name, people, score FROM scores WHERE iteration = 20
"""

BOT_COMMIT_SHARE = f"""
    SELECT
        name,
        coalesce(sum(total), 0)::BIGINT AS total_commits,
        coalesce(sum(total) FILTER (kind = 'person'), 0)::BIGINT AS people_commits,
        coalesce(sum(total) FILTER (kind = 'bot'), 0)::BIGINT AS bot_commits,
        coalesce(sum(total) FILTER (kind IS NULL), 0)::BIGINT AS unknown_commits,
        bot_commits / nullif(total_commits, 0) AS bot_share
    FROM ({common.LATEST_CONTRIBUTOR_LISTS}) LEFT JOIN (
        SELECT name, {common.integer("item", "$.total")} AS total, CASE
            WHEN {common.text("item", "$.author.type")} = 'Bot' THEN 'bot'
            WHEN {common.integer("item", "$.author.id")} IS NOT NULL THEN 'person'
        END AS kind
        FROM (SELECT name, unnest(doc -> '$[*]') AS item FROM ({common.LATEST_CONTRIBUTOR_LISTS}))
    ) USING (name)
    GROUP BY name
"""

TOPIC_ROLLUP = f"""
    WITH latest AS (
        SELECT library_name AS name, doc FROM ({common.SUCCESSFUL_RESPONSES})
        WHERE endpoint = 'repo' AND library_name IS NOT NULL AND json_type(doc) = 'OBJECT'
        QUALIFY row_number() OVER (PARTITION BY library_name ORDER BY collected_at DESC, request_id DESC) = 1
    ), tags AS (
        SELECT DISTINCT name, {common.integer("doc", "$.stargazers_count")} AS stars, {common.text("tag", "$")} AS topic
        FROM (SELECT *, unnest(doc -> '$.topics[*]') AS tag FROM latest)
    )
    SELECT topic, count(*) AS libraries, sum(stars)::BIGINT AS stars, sum(yearly)::BIGINT AS downloads_last_year
    FROM tags
    LEFT JOIN (SELECT name, max(downloads_last_year) AS yearly FROM pypi_download_stats GROUP BY name) USING (name)
    WHERE topic IS NOT NULL GROUP BY topic
"""

CONTRIBUTOR_TURNOVER = f"""
    WITH reported AS (
        SELECT name, {common.integer("item", "$.author.id")} AS person, unnest(item -> '$.weeks[*]') AS week
        FROM (
            SELECT library_name AS name, unnest(doc -> '$[*]') AS item FROM ({common.SUCCESSFUL_RESPONSES})
            WHERE endpoint = 'contributors' AND library_name IS NOT NULL
        )
        WHERE {common.text("item", "$.author.type")} IS DISTINCT FROM 'Bot'
    ), active AS (
        SELECT DISTINCT name, person, DATE '1970-01-01' + ({common.integer("week", "$.w")} // 86400)::INT AS week_start
        FROM reported
        WHERE person IS NOT NULL AND {common.integer("week", "$.c")} > 0
            AND {common.integer("week", "$.w")} BETWEEN 0 AND epoch(TIMESTAMP '9999-12-31 23:59:59')
    ), classed AS (
        SELECT
            *, week_start = min(week_start) OVER (PARTITION BY name, person) AS is_first,
            (name, person, week_start - 7) IN (SELECT (name, person, week_start) FROM active) AS continues,
            count(*) OVER (PARTITION BY person, week_start) > 1 AS is_shared
        FROM active
    )
    SELECT
        name, week_start, count(*) AS active_people, count(*) FILTER (is_first) AS first_seen,
        count(*) FILTER (continues) AS continuing, active_people - first_seen - continuing AS returned,
        count(*) FILTER (is_shared) AS shared_people
    FROM classed GROUP BY name, week_start
"""
