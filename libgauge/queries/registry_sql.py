"""Reference SQL for the expected results of the queries in `registry`."""

from libgauge.queries import common_sql as common

REGISTRY_UPSERT = f"""
    WITH known AS (
        SELECT name, struct_pack(github_owner, github_repo, pypi_package, notes) AS before
        FROM library_registry WHERE name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY entry_no DESC) = 1
    ), submitted AS (
        SELECT name, file_id, struct_pack(github_owner, github_repo, pypi_package, notes) AS after
        FROM ({common.ACCEPTED_ENTRIES})
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY submitted_at DESC, file_id DESC, entry_pos DESC) = 1
    )
    SELECT
        name, unnest(coalesce(after, before)),
        CASE WHEN before IS NULL THEN 'inserted'
             WHEN after IS NOT NULL AND after IS DISTINCT FROM before THEN 'updated'
             ELSE 'unchanged' END AS change_type,
        file_id AS source_file_id
    FROM known FULL JOIN submitted USING (name)
"""

REGISTRY_CONFLICTS = """
    SELECT entry_no, problem, count(*) OVER same AS group_size, max(entry_no) OVER same AS last_entry_no
    FROM (
        SELECT entry_no, 'shared_name' AS problem, name AS a, name AS b FROM library_registry
        UNION ALL SELECT entry_no, 'shared_package', pypi_package, pypi_package FROM library_registry
        UNION ALL SELECT entry_no, 'shared_repo', github_owner, github_repo FROM library_registry
    )
    WHERE a <> '' AND b <> ''
    WINDOW same AS (PARTITION BY problem, a, b)
    QUALIFY group_size > 1
    UNION ALL
    SELECT entry_no, 'missing_field', NULL, NULL FROM library_registry
    WHERE (name <> '' AND github_owner <> '' AND github_repo <> '' AND pypi_package <> '') IS NOT TRUE
"""

# Expected result of `library_id_assignment`, excluding the non-deterministic ids.
NAMES_BY_LOAD = """
    SELECT
        name, CASE WHEN min(source) < 3 THEN 1 ELSE 2 END AS load_no,
        count(*) FILTER (source = 1) AS repo_rows, count(*) FILTER (source = 2) AS download_rows
    FROM (
        SELECT name, 1 AS source FROM github_repo_metrics
        UNION ALL SELECT name, 2 FROM pypi_download_stats
        UNION ALL SELECT name, 3 FROM library_registry
    )
    WHERE name IS NOT NULL GROUP BY name
"""

LIBRARY_IDENTITY_GROUPS = """
    WITH RECURSIVE claims AS (
        SELECT name, 'repo' AS kind, github_owner AS a, github_repo AS b FROM library_registry
        UNION SELECT name, 'repo', github_owner, github_repository_name FROM github_repo_metrics
        UNION SELECT name, 'package', '', pypi_package FROM library_registry
        UNION SELECT name, 'package', '', pypi_name FROM pypi_download_stats
    ), links AS (
        SELECT DISTINCT one.name AS one, other.name AS other
        FROM claims AS one JOIN claims AS other USING (kind, a, b)
        WHERE one.name <> other.name
    ), reachable AS (
        SELECT DISTINCT name, name AS reached FROM claims WHERE name IS NOT NULL
        UNION SELECT name, other FROM reachable JOIN links ON one = reached
    )
    SELECT
        name, min(reached) AS group_name, count(*) AS group_size,
        name IN (SELECT name FROM library_registry WHERE name IS NOT NULL) AS is_registered
    FROM reachable GROUP BY name
"""

FORK_FAMILIES = f"""
    WITH RECURSIVE repositories AS (
        SELECT
            {common.integer("doc", "$.id")} AS repo_id,
            {common.integer("doc", "$.parent.id")} AS parent_id,
            coalesce({common.integer("doc", "$.stargazers_count")}, 0) AS stars
        FROM ({common.SUCCESSFUL_RESPONSES}) WHERE endpoint = 'repo' AND repo_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY collected_at DESC, request_id DESC) = 1
    ), descent AS (
        SELECT repo_id, coalesce(parent_id, repo_id) AS root_id, (parent_id IS NOT NULL)::INT AS depth
        FROM repositories WHERE parent_id IS NULL OR parent_id NOT IN (SELECT repo_id FROM repositories)
        UNION ALL
        SELECT fork.repo_id, root_id, depth + 1
        FROM descent JOIN repositories AS fork ON fork.parent_id = descent.repo_id
    )
    SELECT
        repo_id, parent_id, stars, root_id, depth,
        CASE WHEN root_id IS NOT NULL THEN count(*) OVER (PARTITION BY root_id) END AS family_size,
        CASE WHEN root_id IS NOT NULL THEN sum(stars) OVER (PARTITION BY root_id) END::BIGINT AS family_stars
    FROM repositories LEFT JOIN descent USING (repo_id)
"""

_FIRST_LOAD_GROUPS = (
    LIBRARY_IDENTITY_GROUPS.replace(
        "library_registry", "(FROM library_registry LIMIT 0)"
    )
    .replace("pypi_download_stats", "(FROM pypi_download_stats LIMIT 0)")
    .replace(
        "github_repo_metrics",
        "github_repo_metrics WHERE collected_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'",
    )
)

# Expected result of `mart_by_library_id`, excluding the non-deterministic ids.
MART_BY_IDENTITY_GROUP = f"""
    WITH groups AS ({LIBRARY_IDENTITY_GROUPS})
    SELECT earlier_ids, group_name, group_size, {common.MART_COLUMNS}
    FROM (
        SELECT * FROM github_repo_metrics JOIN groups USING (name) WHERE collected_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY group_name ORDER BY collected_at DESC, name DESC, {common.NEWEST_FIRST}
        ) = 1
    )
    LEFT JOIN (
        SELECT group_name, stats.* EXCLUDE (name) FROM pypi_download_stats AS stats JOIN groups USING (name)
        WHERE total_downloads_alltime IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY group_name ORDER BY total_downloads_alltime DESC,
            downloads_last_year NULLS LAST, downloads_last_month NULLS LAST, pypi_name NULLS LAST
        ) = 1
    ) USING (group_name)
    JOIN (
        SELECT groups.group_name, count(DISTINCT earlier.group_name) AS earlier_ids
        FROM groups LEFT JOIN ({_FIRST_LOAD_GROUPS}) AS earlier USING (name) GROUP BY ALL
    ) USING (group_name)
"""

RETIRED_LIBRARY_ARCHIVE = f"""
    WITH rows AS (
        SELECT name, 1 AS source FROM github_repo_metrics
        UNION ALL SELECT name, 2 FROM pypi_download_stats
        UNION ALL SELECT name, 3 FROM ({common.build_mart_sql("github_repo_metrics", "pypi_download_stats")})
    ), names AS (
        SELECT name, NOT bool_or(is_registered) OVER (PARTITION BY group_name) AS is_retired
        FROM ({LIBRARY_IDENTITY_GROUPS})
    )
    SELECT
        name, retired,
        count(*) FILTER (source = 1 AND NOT retired) AS repo_rows,
        count(*) FILTER (source = 2 AND NOT retired) AS download_rows,
        count(*) FILTER (source = 1 AND retired) AS archived_repo_rows,
        count(*) FILTER (source = 2 AND retired) AS archived_download_rows,
        count(*) FILTER (source = 3 AND NOT retired) AS mart_rows
    FROM (SELECT *, is_retired IS TRUE AS retired FROM rows LEFT JOIN names USING (name)) GROUP BY name, retired
"""

MOVED_REPOSITORIES = f"""
    WITH RECURSIVE answers AS (
        SELECT owner, repo, status_code, split_part(named, '/', 1) AS to_owner, split_part(named, '/', 2) AS to_repo
        FROM (
            SELECT *, CASE status_code
                WHEN 200 THEN {common.text("doc", "$.full_name")} WHEN 301 THEN {common.text("doc", "$.target")}
            END AS named
            FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM repo_lookups)
        )
        WHERE status_code = 404 OR regexp_full_match(named, '[^/]+/[^/]+')
        QUALIFY row_number() OVER (PARTITION BY owner, repo ORDER BY collected_at DESC, lookup_id DESC) = 1
    ), visited AS (
        SELECT entry_no, owner, repo FROM library_registry JOIN answers ON owner = github_owner AND repo = github_repo
        WHERE status_code <> 404
        UNION
        SELECT entry_no, to_owner, to_repo FROM visited JOIN answers USING (owner, repo) WHERE status_code = 301
    ), ends AS (
        SELECT
            entry_no,
            CASE
                WHEN bool_or(status_code = 200) THEN 'moved' WHEN bool_or(status_code = 404) THEN 'gone'
                WHEN bool_or(status_code IS NULL) THEN 'unchecked' ELSE 'loop'
            END AS outcome,
            CASE WHEN outcome <> 'loop' THEN count(*) - 1 END::INT AS redirects,
            max(to_owner) FILTER (status_code = 200) AS new_owner, max(to_repo) FILTER (status_code = 200) AS new_repo
        FROM visited LEFT JOIN answers USING (owner, repo) GROUP BY entry_no
    )
    SELECT
        entry_no, name, github_owner, github_repo, outcome, redirects, new_owner, new_repo,
        CASE WHEN outcome = 'moved' THEN EXISTS (
            FROM library_registry AS other WHERE other.github_owner = new_owner AND other.github_repo = new_repo
        ) END AS already_registered
    FROM library_registry JOIN ends USING (entry_no)
    WHERE (new_owner = github_owner AND new_repo = github_repo) IS NOT TRUE
"""
