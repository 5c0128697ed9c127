"""Reference SQL defining the expected results of the queries in `quality`."""

from libgauge import schemas
from libgauge.queries import common_sql as common

_TYPED_KEYS = {
    **dict.fromkeys(
        [
            "stargazers_count",
            "forks_count",
            "watchers_count",
            "open_issues_count",
            "size",
        ],
        common.integer,
    ),
    "language": common.text,
    "created_at": common.instant,
    "updated_at": common.instant,
}
_REPO_IS_MISTYPED = " OR ".join(
    f"({common.is_json_present('doc', f'$.{key}')} AND {extractor('doc', f'$.{key}')} IS NULL)"
    for key, extractor in _TYPED_KEYS.items()
)

RESPONSE_QUARANTINE = f"""
    SELECT request_id, endpoint, library_name, collected_at, CASE
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN endpoint = 'repo' AND json_type(doc) <> 'OBJECT' THEN 'wrong_shape'
        WHEN endpoint <> 'repo' AND has_non_object IS NOT FALSE THEN 'wrong_shape'
        WHEN has_mistyped OR (endpoint = 'repo' AND ({_REPO_IS_MISTYPED})) THEN 'wrong_type'
    END AS reason, body
    FROM ({common.SUCCESSFUL_RESPONSES}) LEFT JOIN ({common.STATISTICS}) USING (request_id, endpoint)
    WHERE reason IS NOT NULL
"""

API_STATUS_REPORT = """
    SELECT
        run_date, endpoint, status_code, sum(copies)::BIGINT AS deliveries, count(*) AS responses,
        count(DISTINCT library_name) AS libraries,
        count(*) / sum(count(*)) OVER (PARTITION BY run_date, endpoint) AS response_share,
        min(collected_at) AS first_at, max(collected_at) AS last_at
    FROM (SELECT *, count(*) AS copies FROM api_responses GROUP BY ALL)
    GROUP BY run_date, endpoint, status_code
"""

REFETCH_WORKLIST = """
    WITH calls AS (
        SELECT
            *, row_number() OVER (PARTITION BY owner, repo, endpoint ORDER BY collected_at DESC, request_id DESC) AS age
        FROM (SELECT DISTINCT * FROM api_responses)
    ), wanted AS (
        SELECT DISTINCT
            github_owner AS owner, github_repo AS repo, unnest(['repo', 'contributors', 'commit_activity']) AS endpoint
        FROM library_registry WHERE github_owner IS NOT NULL AND github_repo IS NOT NULL
    )
    SELECT
        owner AS github_owner, repo AS github_repo, endpoint,
        max(status_code) FILTER (age = 1) AS last_status,
        max(collected_at) AS last_attempt_at,
        max(collected_at) FILTER (status_code = 200) AS last_success_at,
        coalesce(min(age) FILTER (status_code = 200) - 1, count(age)) AS failures,
        CASE WHEN count(age) = 0 THEN 'first_call' WHEN last_status IN (301, 404) THEN 'check_registry' ELSE 'retry' END
            AS next_action
    FROM wanted LEFT JOIN calls USING (owner, repo, endpoint)
    GROUP BY owner, repo, endpoint HAVING last_status IS DISTINCT FROM 200
"""

PAYLOAD_SCHEMA_DRIFT = f"""
    WITH used AS (
        SELECT run_date, doc, count(*) OVER (PARTITION BY run_date) AS run_size, min(run_date) OVER () AS first_run
        FROM ({common.SUCCESSFUL_RESPONSES}) WHERE endpoint = 'repo' AND json_type(doc) = 'OBJECT'
    ), typed AS (
        SELECT run_date, run_size, first_run, json_key, CASE
            WHEN {common.integer("value", "$")} IS NOT NULL THEN 'integer'
            WHEN json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'float'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(value), 'NULL'))
        END AS json_type
        FROM (SELECT *, unnest(json_keys(doc)) AS json_key, unnest(doc -> '$.*') AS value FROM used)
    )
    SELECT
        run_date, json_key, json_type, count(*) AS responses, count(*) / run_size AS response_share,
        run_date > first_run AND run_date = min(run_date) OVER (PARTITION BY json_key, json_type) AS is_new
    FROM typed GROUP BY run_date, run_size, first_run, json_key, json_type
"""

REPO_SNAPSHOT_VALIDATION = f"""
    SELECT *, nullif(concat_ws(',',
        CASE WHEN coalesce(name, '') = '' THEN 'no_name' END,
        CASE WHEN collected_at IS NULL THEN 'no_time' END,
        CASE WHEN {" OR ".join(f"{column} < 0" for column in schemas.REPO_COUNTS)} THEN 'negative_count' END,
        CASE WHEN updated_at < created_at THEN 'time_order' END,
        CASE WHEN commits_last_month > commits_last_year THEN 'month_over_year' END,
        CASE WHEN (total_contributors IS NULL) <> (total_commits IS NULL)
            OR (commits_last_year IS NULL) <> (commits_last_month IS NULL) THEN 'half_pair' END
    ), '') AS reasons
    FROM (SELECT *, count(*) AS copies FROM github_repo_metrics GROUP BY ALL)
"""

SNAPSHOT_GAPS = f"""
    SELECT name, gap_start, gap_end, length // 86400000000 AS gap_days
    FROM (
        SELECT
            name, collected_at AS gap_start,
            lead(collected_at) OVER (PARTITION BY name ORDER BY collected_at) AS gap_end,
            epoch_us(coalesce(gap_end, (SELECT max(collected_at) FROM github_repo_metrics))) - epoch_us(gap_start)
                AS length
        FROM (SELECT DISTINCT name, collected_at FROM ({common.DATED_SNAPSHOTS}))
    )
    WHERE length > 240 * 3600000000
"""

_PROFILED_TABLES = {
    "github_repo_metrics": schemas.REPO_SNAPSHOTS,
    "pypi_download_stats": schemas.DOWNLOAD_SNAPSHOTS,
}

STAGING_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT
        '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
        count(*) - count({column.name}) AS null_count, count(DISTINCT {column.name}) AS distinct_count,
        min({column.name if column.dataType == schemas.COUNT else "NULL"})::BIGINT AS min_value,
        max({column.name if column.dataType == schemas.COUNT else "NULL"})::BIGINT AS max_value,
        max(length({column.name if column.dataType == schemas.TEXT else "NULL::VARCHAR"})) AS max_length
    FROM {table}
    """ for table, schema in _PROFILED_TABLES.items() for column in schema)

SOURCE_COVERAGE = """
    SELECT
        name,
        count(*) FILTER (source = 1) AS registry_entries,
        count(*) FILTER (source = 2) AS repo_snapshots,
        count(*) FILTER (source = 3) AS download_snapshots,
        max(collected_at) AS last_collected_at,
        last_collected_at IS NOT NULL AS in_mart,
        CASE WHEN registry_entries = 0 THEN 'unregistered'
             WHEN repo_snapshots > 0 AND download_snapshots > 0 THEN 'complete'
             WHEN repo_snapshots > 0 THEN 'repo_only'
             WHEN download_snapshots > 0 THEN 'downloads_only' ELSE 'no_data' END AS status
    FROM (
        SELECT name, 2 AS source, collected_at FROM github_repo_metrics
        UNION ALL SELECT name, 1, NULL FROM library_registry
        UNION ALL SELECT name, 3, NULL FROM pypi_download_stats
    )
    WHERE name IS NOT NULL GROUP BY name
"""

MART_FANOUT_AUDIT = f"""
    WITH repos AS (
        SELECT name, count(*) AS repo_rows, count(DISTINCT kept) AS repo_distinct
        FROM ({common.select_max_rows("github_repo_metrics", "collected_at")}) AS kept GROUP BY name
    ), downloads AS (
        SELECT name, count(*) AS ties, count(DISTINCT kept) AS download_distinct
        FROM ({common.select_max_rows("pypi_download_stats", "downloads_last_year")}) AS kept GROUP BY name
    )
    SELECT
        name, repo_rows, coalesce(ties, 0) AS download_rows, repo_rows * coalesce(ties, 1) AS mart_rows,
        repo_distinct * coalesce(download_distinct, 1) AS distinct_mart_rows,
        CASE WHEN repo_rows > 1 AND ties > 1 THEN 'both' WHEN repo_rows > 1 THEN 'repo' ELSE 'downloads' END AS cause
    FROM repos LEFT JOIN downloads USING (name) WHERE mart_rows > 1
"""

MART_STALE_DOWNLOAD_AUDIT = """
    SELECT *, shown_last_year - newest_last_year AS overstated_by
    FROM (
        SELECT
            name, max(downloads_last_year) OVER (PARTITION BY name) AS shown_last_year,
            downloads_last_year AS newest_last_year, total_downloads_alltime AS newest_alltime
        FROM pypi_download_stats WHERE name IS NOT NULL AND downloads_last_year IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY newest_alltime DESC NULLS LAST, newest_last_year) = 1
    )
    WHERE newest_alltime IS NOT NULL AND shown_last_year > newest_last_year
"""

DOWNLOAD_STATS_RECONCILIATION = """
    SELECT
        *,
        CASE WHEN staged_alltime > recount THEN 'overstated' WHEN staged_alltime < recount THEN 'behind'
             WHEN staged_alltime = recount THEN 'equal' ELSE 'unknown' END AS verdict
    FROM (
        SELECT
            pypi_name, count(*) AS snapshots,
            count(*) FILTER ((
                downloads_last_month BETWEEN 0 AND downloads_last_year
                AND downloads_last_year <= total_downloads_alltime
            ) IS NOT TRUE) AS bad_snapshots,
            max(total_downloads_alltime) AS staged_alltime,
            (SELECT count(*) FROM file_downloads WHERE file.project = pypi_name) AS recount
        FROM pypi_download_stats WHERE pypi_name IS NOT NULL GROUP BY pypi_name
    )
"""

_CANONICAL_NAME = """
    regexp_replace(
        translate(trim(pypi_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[-_.]+', '-', 'g'
    )
"""

PACKAGE_SPELLING_LOSSES = f"""
    SELECT
        pypi_package, canonical_name, count(*) FILTER (pypi_name = pypi_package) AS exact_downloads,
        count(*) AS canonical_downloads, canonical_downloads - exact_downloads AS missed_downloads,
        count(DISTINCT pypi_name) AS spellings
    FROM (SELECT pypi_name AS pypi_package, {_CANONICAL_NAME} AS canonical_name FROM ({common.PACKAGE_NAMES}))
    JOIN (SELECT pypi_name, {_CANONICAL_NAME} AS canonical_name FROM ({common.DOWNLOADS})) USING (canonical_name)
    GROUP BY pypi_package, canonical_name HAVING missed_downloads > 0
"""

DOWNLOAD_FEED_HEALTH = f"""
    WITH daily AS (
        SELECT
            day AS download_day, count(loaded_at) AS downloads,
            count(loaded_at) FILTER (pypi_name IS NULL) AS no_project,
            count(*) FILTER (epoch_us(loaded_at) - epoch_us(timestamp) > 86400000000) AS late_rows
        FROM (SELECT DATE '2023-01-01' + n::INT AS day FROM range(-28, 912) AS days(n))
        LEFT JOIN ({common.DOWNLOADS}) USING (day) GROUP BY day
    )
    SELECT *, downloads < usual_downloads / 2 AS low_volume
    FROM (
        SELECT *, (
            SELECT median(downloads) FROM daily AS earlier
            WHERE daily.download_day - earlier.download_day IN (7, 14, 21, 28)
        ) AS usual_downloads
        FROM daily WHERE download_day >= '2023-01-01'
    )
"""

DOWNLOAD_ARRIVAL_CURVE = f"""
    SELECT
        *, sum(downloads) OVER (month ORDER BY days_late) / sum(downloads) OVER month AS share_arrived,
        last_day(month_start) + 62 > (
            SELECT {common.utc_day("max(loaded_at)")} FROM file_downloads WHERE timestamp IS NOT NULL
        ) AS is_filling
    FROM (
        SELECT
            date_trunc('month', day)::DATE AS month_start,
            greatest({common.utc_day("loaded_at")} - day, 0)::INT AS days_late, count(*) AS downloads
        FROM ({common.DOWNLOADS}) WHERE day IS NOT NULL GROUP BY ALL
    )
    WINDOW month AS (PARTITION BY month_start)
"""

STAGING_RUN_AUDIT = f"""
    WITH RECURSIVE counted AS (
        SELECT
            date_trunc('week', {common.utc_day("collected_at")})::DATE AS week_start, count(*) AS all_rows,
            count(DISTINCT (name, collected_at)) AS distinct_rows, count(DISTINCT name) AS names
        FROM ({common.DATED_SNAPSHOTS}) GROUP BY ALL
    ), calendar AS (
        SELECT min(week_start) AS week_start, 0::BIGINT AS libraries_expected FROM counted HAVING count(*) > 0
        UNION ALL
        SELECT week_start + 7, CASE WHEN names >= libraries_expected / 2 THEN names ELSE libraries_expected END
        FROM calendar LEFT JOIN counted USING (week_start) WHERE week_start < (SELECT max(week_start) FROM counted)
    )
    SELECT
        week_start, coalesce(all_rows, 0) AS snapshots, coalesce(all_rows - distinct_rows, 0) AS repeats,
        coalesce(names, 0) AS libraries, libraries_expected,
        CASE
            WHEN libraries < libraries_expected / 2 THEN 'missing' WHEN 20 * repeats > snapshots THEN 'loaded_twice'
            ELSE 'ok'
        END AS verdict
    FROM calendar LEFT JOIN counted USING (week_start)
"""

COMMIT_WINDOW_AUDIT = f"""
    WITH latest AS (
        SELECT library_name AS name, doc -> '$[*]' AS items FROM ({common.SUCCESSFUL_RESPONSES})
        WHERE endpoint = 'commit_activity' AND library_name IS NOT NULL AND json_type(doc) = 'ARRAY' AND len(
            list_filter(
                json_extract(doc, '$[*]'),
                lambda item: {common.integer("item", "$.week")} IS NULL OR {common.integer("item", "$.total")} IS NULL
            )
        ) = 0
        QUALIFY row_number() OVER (PARTITION BY library_name ORDER BY collected_at DESC, request_id DESC) = 1
    ), weeks AS (
        SELECT
            name, {common.integer("item", "$.total")} AS total, len(items) - place + 1 AS from_end,
            row_number() OVER (PARTITION BY name ORDER BY {common.integer("item", "$.week")} DESC, total DESC) AS age
        FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM latest)
    )
    SELECT
        name, count(*)::INT AS weeks,
        (sum(total) FILTER (from_end <= 4))::BIGINT AS commits_last_month,
        (sum(total) FILTER (age <= 4))::BIGINT AS commits_newest_4_weeks,
        sum(total)::BIGINT AS commits_last_year,
        (sum(total) FILTER (age <= 52))::BIGINT AS commits_newest_52_weeks
    FROM weeks GROUP BY name
    HAVING commits_last_month <> commits_newest_4_weeks OR commits_last_year <> commits_newest_52_weeks
"""
