"""Boundary tests for reports, using small synthetic tables and hand-computed expected rows."""

from datetime import date

import pytest

from libgauge.queries.catalog import get_all_queries
from tests.support import (
    SOURCE_SCHEMAS,
    collect_multiset,
    download,
    entry,
    make_response,
    snapshot,
    utc,
    write_dataset,
)

REGISTRY = [entry(1, "lib", "p"), entry(2, "other", "q"), entry(3, "third", "r")]
SECONDS_PER_WEEK = 604_800
SUNDAY = int(utc("2025-06-01").timestamp())


@pytest.fixture
def report(spark, tmp_path):
    """Run a query and return its rows as a set. The registry defaults to REGISTRY; other omitted tables are empty."""

    def run_query(query_name: str, **tables: list) -> set[tuple]:
        dataset_dir = write_dataset(
            tmp_path,
            {
                **dict.fromkeys(SOURCE_SCHEMAS, []),
                "library_registry": REGISTRY,
                **tables,
            },
        )
        rows = collect_multiset(get_all_queries()[query_name](spark, dataset_dir))
        assert rows.total() == len(rows)
        return {
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    return run_query


def contributors(name: str, *authors: tuple) -> dict:
    body = [
        {"total": total, "author": author_id and {"id": author_id, "type": kind}}
        for author_id, total, kind in authors
    ]
    return make_response(name, "contributors", body)


@pytest.mark.parametrize("polled", [0, 1])
def test_run_audit_flags_every_outage_week_as_missing(report, polled):
    full_runs = [
        snapshot(f"lib{index}", day)
        for index in range(4)
        for day in ("2025-01-06", "2025-02-03", "2025-02-03")
    ]
    polls = [snapshot("polled", f"2025-01-{day}") for day in (13, 20, 27)] * polled
    partial_run = [
        snapshot("lib0", "2025-02-10"),
        snapshot("lib1", "2025-02-16T23:59:59"),
    ]
    assert report(
        "staging_run_audit", github_repo_metrics=full_runs + polls + partial_run
    ) == {
        (date(2025, 1, 6), 4, 0, 4, 0, "ok"),
        *(
            (date(2025, 1, day), polled, 0, polled, 4, "missing")
            for day in (13, 20, 27)
        ),
        (date(2025, 2, 3), 8, 4, 4, 4, "loaded_twice"),
        (date(2025, 2, 10), 2, 0, 2, 4, "ok"),
    }


def test_influence_rank_weights_by_commits_and_redistributes_dangling_node_score(
    report,
):
    # Solving c = 0.05 + 0.85 * c / 3 gives 3/43. Libraries a and b share the other 40/43, with edge weights of 3:1.
    responses = [
        contributors("a", (1, 3, "User")),
        contributors("b", (1, 1, "User")),
        contributors("c", (2, 9, "Bot")),
    ]
    scores = {"a": (1, 28.5 / 43), "b": (1, 11.5 / 43), "c": (0, 3 / 43)}
    expected = {
        (name, num_contributors, round(score, 6))
        for name, (num_contributors, score) in scores.items()
    }
    assert report("library_influence_rank", api_responses=responses) == expected


def test_correlations_with_tied_ranks_constants_and_too_few_libraries(report):
    values = [(1, 1), (2, 1), (9, 4), (None, 5)]
    rows = [
        snapshot(str(i), "2025-01-01", stars=stars, forks=forks, open_issues=7)
        for i, (stars, forks) in enumerate(values)
    ]
    actual = report(
        "metric_correlations",
        github_repo_metrics=rows,
        pypi_download_stats=[("0", "p", 1, 1, 1)],
    )
    assert len(actual) == 15
    assert ("forks", "stars", 3, round(15 / 228**0.5, 6), round(0.75**0.5, 6)) in actual
    assert {
        ("forks", "open_issues", 4, None, None),
        ("downloads_last_year", "forks", 1, None, None),
    } <= actual


def test_month_end_history_includes_last_second_and_29_days_of_downloads(report):
    snapshots = [
        snapshot("lib", "2025-05-31T23:59:59", stars=1),
        snapshot("lib", "2025-06-01", stars=2),
    ]
    snapshots += [
        snapshot("lib", "2025-06-01", stars=3),
        snapshot("unregistered", "2025-06-30"),
        snapshot("x", None),
    ]
    timestamps = [
        "2025-05-02T23:59:59",
        "2025-05-03",
        "2025-05-31T23:59:59",
        "2025-06-01",
        "2025-07-01",
        None,
    ]
    events = [download("p", ts) for ts in timestamps]
    assert report(
        "mart_month_end_history", github_repo_metrics=snapshots, file_downloads=events
    ) == {
        (date(2025, 5, 31), "lib", utc("2025-05-31T23:59:59"), 1, None, None, "p", 2),
        (date(2025, 6, 30), "lib", utc("2025-06-01"), 3, None, None, "p", 0),
        (
            date(2025, 6, 30),
            "unregistered",
            utc("2025-06-30"),
            None,
            None,
            None,
            None,
            None,
        ),
    }


def test_version_majority_requires_more_than_half_of_daily_downloads(report):
    downloads = [
        ("p", "1", "06-01"),
        ("p", "1", "06-02"),
        ("p", "2", "06-02"),
        ("p", None, "06-02"),
        ("q", "1", "07-01"),
    ]
    downloads += [("p", "2", "06-30"), ("p", "2", "06-30"), ("p", "3", "06-30")]
    events = [
        download(None, f"2025-{day}", file={"project": project, "version": version})
        for project, version, day in downloads
    ]
    assert report("version_adoption", file_downloads=events) == {
        ("p", "1", date(2025, 6, 1), 2, 1, 0.2, 0),
        ("p", "2", date(2025, 6, 2), 3, 3, 0.6, 28),
        ("p", "3", date(2025, 6, 30), 1, 1, 0.2, None),
        ("q", "1", date(2025, 7, 1), 1, 0, None, 0),
    }


def test_spike_requires_20_downloads_and_over_five_times_the_28_day_mean(report):
    counts = {("p", "01"): 112, ("p", "29"): 20, ("q", "01"): 112, ("r", "01"): 19}
    events = [
        download(project, f"2025-01-{day}")
        for (project, day), count in counts.items()
        for _ in range(count)
    ]
    events += [
        download(
            "q", "2025-01-30", country_code=country, details={"ci": country == "US"}
        )
        for country in ("US", "DE")
    ] * 10
    assert report("download_spikes", file_downloads=events) == {
        ("p", date(2025, 1, 1), 112, 0, 0, None),
        ("q", date(2025, 1, 1), 112, 0, 0, None),
        ("q", date(2025, 1, 30), 20, 0, 10, "DE"),
    }


def test_feed_health_at_exact_lateness_and_low_volume_thresholds(report):
    counts = {"04": 1, "11": 3, "18": 5, "25": 9}
    events = [
        download("p", f"2022-12-{day}")
        for day, count in counts.items()
        for _ in range(count)
    ]
    events += [
        download("p", "2023-01-01", "2023-01-02"),
        download(None, "2023-01-01", "2023-01-02T00:00:01"),
    ]
    actual = report("download_feed_health", file_downloads=events)
    assert len(actual) == 912
    assert actual >= {
        (date(2023, 1, 1), 2, 1, 1, 4.0, False),
        (date(2023, 1, 2), 0, 0, 0, 0.0, False),
        (date(2023, 1, 8), 0, 0, 0, 4.0, True),
    }


def test_tied_packages_share_rank_and_previous_month_is_null_after_gap(report):
    downloads = [
        ("p", "2024-02-29T23:59:59"),
        ("q", "2025-01-31"),
        ("unregistered", "2025-02-01"),
        ("p", None),
    ]
    downloads += [("p", "2025-02-01"), ("q", "2025-02-28")] * 2 + [("r", "2025-02-02")]
    assert report(
        "monthly_download_ranking",
        file_downloads=[download(*args) for args in downloads],
    ) == {
        (date(2024, 2, 1), "p", 1, 1.0, 1, None, None),
        (date(2025, 1, 1), "q", 1, 1.0, 1, None, None),
        (date(2025, 2, 1), "p", 2, 0.4, 1, None, 2.0),
        (date(2025, 2, 1), "q", 2, 0.4, 1, 1, None),
        (date(2025, 2, 1), "r", 1, 0.2, 3, None, None),
    }


def test_snapshot_gap_requires_more_than_240_hours(report):
    rows = [
        snapshot("lib", ts)
        for ts in ("2025-01-01", "2025-01-11", "2025-01-11", "2025-01-21T00:00:01")
    ]
    rows += [snapshot("fresh", "2025-01-23"), snapshot(None, "2025-02-02")]
    assert report("snapshot_gaps", github_repo_metrics=rows) == {
        ("lib", utc("2025-01-11"), utc("2025-01-21T00:00:01"), 10),
        ("lib", utc("2025-01-21T00:00:01"), None, 11),
    }


def test_bigint_overflow_nulls_only_the_affected_delta(report):
    rows = [
        snapshot("lib", "2025-01-01", stars=-2, forks=1),
        snapshot("lib", "2025-04-01", stars=2**63 - 1, forks=3),
    ]
    expected_row = (
        "lib",
        utc("2025-04-01"),
        utc("2025-01-01"),
        None,
        2,
        None,
        None,
        None,
    )
    assert expected_row in report("snapshot_deltas", github_repo_metrics=rows)
    assert report("star_growth_leaders", github_repo_metrics=rows) == set()
    counts = [("lib", "p", 1, 0, 2**63 - 1), ("lib", "p", 2, 0, -2)]
    assert report("mart_stale_download_audit", pypi_download_stats=counts) == {
        ("lib", 2**63 - 1, -2, 2, None)
    }


def test_month_is_incomplete_until_62_days_after_month_end(report):
    arrivals = [
        ("01-31T23:00", "02-01"),
        ("01-15", "01-14"),
        ("01-15", "01-15"),
        ("01-31", "04-03"),
        ("02-01", "02-01"),
    ]
    events = [
        download("p", f"2025-{event_time}", f"2025-{load_time}")
        for event_time, load_time in arrivals
    ]
    assert report("download_arrival_curve", file_downloads=events) == {
        (date(2025, 1, 1), 0, 2, 0.5, False),
        (date(2025, 1, 1), 1, 1, 0.75, False),
        (date(2025, 1, 1), 62, 1, 1.0, False),
        (date(2025, 2, 1), 0, 1, 1.0, True),
    }


def test_commit_window_audit_flags_only_reversed_and_overlong_activity(report):
    def make_weeks(count: int) -> list[dict]:
        return [
            {"week": SUNDAY + SECONDS_PER_WEEK * index, "total": index + 1}
            for index in range(count)
        ]

    bodies = {
        "right": make_weeks(52),
        "reversed": make_weeks(5)[::-1],
        "short and reversed": make_weeks(4)[::-1],
        "long": make_weeks(53),
    }
    actual = report(
        "commit_window_audit",
        api_responses=[
            make_response(n, "commit_activity", b) for n, b in bodies.items()
        ],
    )
    assert actual == {
        ("reversed", 5, 10, 14, 15, 15),
        ("long", 53, 206, 206, 1_431, 1_430),
    }


def test_commits_are_split_by_human_bot_and_unknown_authors(report):
    responses = [
        contributors("lib", (1, 5, "User"), (2, 2, "Bot"), (None, 1, None)),
        contributors("empty"),
    ]
    assert report("bot_commit_share", api_responses=responses) == {
        ("lib", 8, 5, 2, 1, 0.25),
        ("empty", 0, 0, 0, 0, None),
    }


def test_topic_rollup_counts_library_once_per_topic_in_latest_payload(report):
    responses = [
        make_response(
            "old",
            "repo",
            {"stargazers_count": 1, "topics": ["outdated"]},
            library_name="lib",
        ),
        make_response(
            "lib",
            "repo",
            {"stargazers_count": 5, "topics": ["web", "web", "db", 7]},
            run="2025-06-16",
        ),
        make_response("other", "repo", {"stargazers_count": 2, "topics": ["web"]}),
    ]
    actual = report(
        "topic_rollup",
        api_responses=responses,
        pypi_download_stats=[("other", "q", 9, 1, 4)] * 2,
    )
    assert actual == {("web", 2, 7, 4), ("db", 1, 5, None)}


def test_turnover_classifies_new_continuing_and_returning_contributors(report):
    def make_activity(
        request_id: str,
        library_name: str,
        author_id: int,
        *weeks: int,
        kind: str = "User",
    ) -> dict:
        week_entries = [
            {"w": SUNDAY + SECONDS_PER_WEEK * week, "c": 1} for week in weeks
        ] + [{"w": -1, "c": 1}, {"w": 0, "c": "1"}, 5]
        body = [{"author": {"id": author_id, "type": kind}, "weeks": week_entries}]
        return make_response(
            request_id, "contributors", body, library_name=library_name
        )

    responses = [
        make_activity("a", "lib", 1, 0, 1),
        make_activity("b", "lib", 1, 1, 3),
        make_activity("c", "lib", 2, 1),
    ]
    responses += [
        make_activity("d", "other", 1, 3),
        make_activity("e", "lib", 3, 2, kind="Bot"),
    ]
    assert report("contributor_turnover", api_responses=responses) == {
        ("lib", date(2025, 6, 1), 1, 1, 0, 0, 0),
        ("lib", date(2025, 6, 8), 2, 1, 1, 0, 0),
        ("lib", date(2025, 6, 22), 1, 0, 0, 1, 1),
        ("other", date(2025, 6, 22), 1, 1, 0, 0, 1),
    }


def test_moved_repositories_resolves_redirect_chains(report):
    responses = [
        ("same", 200, '{"full_name":"acme/same"}'),
        ("recased", 200, '{"full_name":"Acme\\/recased"}'),
        ("recased", 200, '{"full_name":"a/b/c"}'),
        ("merged", 404, None),
        ("merged", 301, '{"target":"acme/0"}'),
        *(
            (str(hop), 301, f'{{"target":"acme/{hop + 1 if hop < 10 else "same"}"}}')
            for hop in range(11)
        ),
        ("deleted", 404, None),
        ("lost", 301, '{"target":"acme/deleted"}'),
        ("open", 301, '{"target":"acme/throttled"}'),
        ("throttled", 403, None),
        ("circle", 301, '{"target":"acme/circle"}'),
    ]
    lookups = [
        (index, "acme", *response, utc("2025-07-07"))
        for index, response in enumerate(responses)
    ]
    names = [
        "same",
        "recased",
        "merged",
        "deleted",
        "lost",
        "open",
        "circle",
        "never asked",
    ]
    registry = [entry(index, name, None) for index, name in enumerate(names)]
    assert {
        row[3:]
        for row in report(
            "moved_repositories", library_registry=registry, repo_lookups=lookups
        )
    } == {
        ("recased", "moved", 0, "Acme", "recased", False),
        ("merged", "moved", 12, "acme", "same", True),
        ("lost", "gone", 1, None, None, None),
        ("open", "unchecked", 1, None, None, None),
        ("circle", "loop", None, None, None, None),
    }
