"""Reference SQL for the expected results of the queries in `downloads`."""

from libgauge.queries import common_sql as common

DAILY_DOWNLOAD_ROLLUP = f"""
    SELECT pypi_name, day AS download_day, count(*) AS downloads
    FROM ({common.DOWNLOADS}) WHERE pypi_name IS NOT NULL GROUP BY ALL
"""

DOWNLOAD_ROLLUP_LATE_MERGE = f"""
    SELECT
        pypi_name, day AS download_day,
        count(*) FILTER (loaded_at < TIMESTAMPTZ '2025-06-24 00:00:00+00') AS downloads_before,
        count(*) - downloads_before AS downloads_added,
        count(*) AS downloads_after,
        CASE WHEN downloads_before = 0 THEN 'inserted' ELSE 'updated' END AS change_type
    FROM ({common.DOWNLOADS}) WHERE pypi_name IS NOT NULL
    GROUP BY pypi_name, day HAVING downloads_added > 0
"""

DOWNLOAD_STATS_INCREMENTAL = f"""
    SELECT as_of, name, pypi_name, {common.snapshot_count_aggregates("as_of")}
    FROM ({common.REGISTERED_DOWNLOADS})
    JOIN (SELECT DATE '2025-06-09' + 7 * n::INT AS as_of FROM range(4) AS weeks(n))
    ON {common.utc_day("loaded_at")} <= as_of
    GROUP BY ALL
"""

DOWNLOAD_STATS_BACKFILL = f"""
    SELECT as_of, name, pypi_name, {common.snapshot_count_aggregates("as_of")}
    FROM ({common.REGISTERED_DOWNLOADS})
    JOIN (SELECT last_day(DATE '2024-01-01' + to_months(n::INT)) AS as_of FROM range(18) AS months(n))
    ON day IS NULL OR day <= as_of
    GROUP BY ALL
"""

DOWNLOAD_STATS_BY_TRAFFIC = f"""
    SELECT
        pypi_name,
        CASE WHEN details.installer.name = 'mirror' THEN 'mirror' WHEN details.ci THEN 'ci'
             WHEN details.installer.name IS NULL THEN 'unknown' ELSE 'direct' END AS traffic,
        {common.snapshot_count_aggregates()}
    FROM ({common.REGISTERED_DOWNLOADS}) GROUP BY ALL
"""

ROLLING_DOWNLOAD_WINDOWS = f"""
    SELECT
        pypi_name, as_of AS download_day,
        coalesce(sum(n) FILTER (day = as_of), 0)::BIGINT AS downloads,
        coalesce(sum(n) FILTER (day BETWEEN as_of - 6 AND as_of), 0)::BIGINT AS downloads_last_week,
        coalesce(sum(n) FILTER (day BETWEEN as_of - 28 AND as_of), 0)::BIGINT AS downloads_last_month,
        coalesce(sum(n) FILTER (day BETWEEN as_of - INTERVAL 1 YEAR AND as_of), 0)::BIGINT AS downloads_last_year
    FROM
        (SELECT pypi_name, day, count(*) AS n FROM ({common.REGISTERED_DOWNLOADS}) WHERE day IS NOT NULL GROUP BY ALL),
        (SELECT DATE '2025-01-01' + i::INT AS as_of FROM range(181) AS days(i))
    GROUP BY pypi_name, as_of
"""

MONTHLY_DOWNLOAD_RANKING = f"""
    WITH ranked AS (
        SELECT
            *, downloads / sum(downloads) OVER (PARTITION BY month_start) AS download_share,
            rank() OVER (PARTITION BY month_start ORDER BY downloads DESC) AS download_rank
        FROM (
            SELECT date_trunc('month', day)::DATE AS month_start, pypi_name, count(*) AS downloads
            FROM ({common.REGISTERED_DOWNLOADS}) WHERE day IS NOT NULL GROUP BY ALL
        )
    )
    SELECT now.*, earlier.download_rank AS previous_rank, now.downloads / last_year.downloads AS yearly_ratio
    FROM ranked AS now
    LEFT JOIN ranked AS earlier
        ON earlier.pypi_name = now.pypi_name AND earlier.month_start = now.month_start - INTERVAL 1 MONTH
    LEFT JOIN ranked AS last_year
        ON last_year.pypi_name = now.pypi_name AND last_year.month_start = now.month_start - INTERVAL 1 YEAR
"""

TRENDING_PACKAGES = f"""
    SELECT row_number() OVER (ORDER BY growth DESC, recent_downloads DESC, pypi_name)::INT AS place, *
    FROM (
        SELECT
            pypi_name, name,
            count(*) FILTER (day BETWEEN '2025-06-03' AND '2025-06-30') AS recent_downloads,
            count(*) FILTER (day BETWEEN '2025-05-06' AND '2025-06-02') AS earlier_downloads,
            (recent_downloads + 10) / (earlier_downloads + 10) AS growth
        FROM ({common.REGISTERED_DOWNLOADS}) GROUP BY pypi_name, name HAVING recent_downloads > 0
    )
    QUALIFY place <= 100
"""

UNREGISTERED_TOP_PACKAGES = f"""
    SELECT
        row_number() OVER (ORDER BY downloads_last_year DESC, pypi_name)::INT AS place,
        pypi_name, downloads_last_year, downloads_last_month
    FROM (SELECT pypi_name, {common.snapshot_count_aggregates()} FROM ({common.DOWNLOADS}) GROUP BY pypi_name)
    ANTI JOIN ({common.PACKAGE_NAMES}) USING (pypi_name)
    WHERE pypi_name IS NOT NULL AND downloads_last_year > 0
    QUALIFY place <= 100
"""

VERSION_ADOPTION = f"""
    WITH daily AS (
        SELECT
            pypi_name, file.version AS version, day, count(*) AS n,
            sum(count(*)) OVER (PARTITION BY pypi_name, day) AS all_n
        FROM ({common.REGISTERED_DOWNLOADS}) WHERE file.version IS NOT NULL AND day IS NOT NULL
        GROUP BY pypi_name, file.version, day
    ), releases AS (
        SELECT
            pypi_name, version, min(day) AS first_day, sum(n)::BIGINT AS downloads,
            coalesce(sum(n) FILTER (day BETWEEN '2025-06-02' AND '2025-06-30'), 0)::BIGINT AS downloads_last_month,
            (min(day) FILTER (2 * n > all_n) - min(day))::INT AS days_to_majority
        FROM daily GROUP BY pypi_name, version
    )
    SELECT
        * EXCLUDE (days_to_majority),
        downloads_last_month / nullif(sum(downloads_last_month) OVER (PARTITION BY pypi_name), 0) AS share_last_month,
        days_to_majority
    FROM releases
"""

DOWNLOAD_BREAKDOWN = rf"""
    SELECT *, downloads / sum(downloads) OVER (PARTITION BY pypi_name, dimension) AS download_share
    FROM (
        SELECT pypi_name, dimension, dimension_value, count(*) AS downloads
        FROM (
            SELECT
                pypi_name,
                unnest(['country', 'installer', 'system', 'python']) AS dimension,
                unnest([
                    country_code, details.installer.name, details.system.name,
                    nullif(regexp_extract(details.python, '^[0-9]+\.[0-9]+'), '')
                ]) AS dimension_value
            FROM ({common.REGISTERED_DOWNLOADS}) WHERE day BETWEEN '2024-06-30' AND '2025-06-30'
        )
        GROUP BY ALL
    )
"""

DOWNLOAD_SPIKES = f"""
    WITH events AS (FROM ({common.REGISTERED_DOWNLOADS}) WHERE day IS NOT NULL), daily AS (
        SELECT pypi_name, day, count(*) AS downloads, count(*) FILTER (details.ci) AS ci_downloads
        FROM events GROUP BY ALL
    ), compared AS (
        SELECT *, (
            SELECT coalesce(sum(downloads), 0) FROM daily AS prior
            WHERE prior.pypi_name = daily.pypi_name AND prior.day BETWEEN daily.day - 28 AND daily.day - 1
        )::BIGINT AS prior_downloads
        FROM daily WHERE downloads >= 20
    ), countries AS (
        SELECT pypi_name, day, country_code FROM events WHERE country_code IS NOT NULL
        GROUP BY pypi_name, day, country_code
        QUALIFY row_number() OVER (PARTITION BY pypi_name, day ORDER BY count(*) DESC, country_code) = 1
    )
    SELECT pypi_name, day AS download_day, downloads, prior_downloads, ci_downloads, country_code AS top_country
    FROM compared LEFT JOIN countries USING (pypi_name, day)
    WHERE 28 * downloads > 5 * prior_downloads
"""
