"""A small synthetic edge-case dataset: nulls, ties, duplicates, near-duplicates, boundary values and malformed JSON."""

import json
import random
from datetime import timedelta

from libgauge.schemas import REPO_COUNTS
from tests.support import make_response, utc

NAMES = [
    "alpha",
    "Alpha",
    "alpha ",
    "",
    "o'brien",
    "café",
    "café",
    "\U0001f600",
    "Ａ",
    None,
]
NAMES += [f"lib{i}" for i in range(14)]
PACKAGES = [
    "a-b",
    "A_B",
    "a.-b",
    " a-b",
    "it's",
    "",
    "İx",
    "hot",
    "quiet",
    None,
    *(f"p{n}" for n in range(8)),
]
OWNERS = ["acme", "Acme", "", "a/b", None]
LANGUAGES = ["Python", "python", "", None]
RUNS = ["2025-06-09", "2025-06-16", "2025-06-23", "2025-06-30"]
CLEAN_RUN = RUNS[1]
SUNDAY = int(utc("2025-06-01").timestamp())

# Bodies that are deliberately invalid JSON or do not match the expected schema.
MALFORMED_BODIES = [None, "", " ", "<html>", "null", "7", '"text"', "{}", "[]", " { } "]
MALFORMED_BODIES += ['{"a":1} x', '[{"total":1}', "[],[]"]
MALFORMED_BODIES += [
    '{"total":3}',
    "[1]",
    "[null]",
    "[[]]",
    '[{"total":1}]]',
    '[{"Total":5},{}]',
    "{'id':1}",
]
EDGE_CASE_NUMBERS = [None, "7", 1.5, 2.0, True, [1], {"n": 1}, 2**63, -3, 0]
EDGE_CASE_TIMESTAMPS = [
    None,
    5,
    "unknown",
    "2024-02-30T00:00:00Z",
    "2024-01-01",
    "2024-01-01T10:00:00",
]
EDGE_CASE_TIMESTAMPS += ["2024-03-01T01:00:00.5+05:30"]
EDGE_CASE_TOPICS = [
    ["web", "db"],
    ["web", "Web", "web"],
    ["db", 5, None, ["web"], ""],
    [],
    "web",
    None,
    {"web": 1},
]

BOUNDARY_DAYS = """
    2022-12-04 2023-01-01 2023-02-28 2023-03-01 2024-01-31 2024-02-28 2024-02-29 2024-03-01 2024-06-30 2025-01-01
    2025-01-31 2025-03-01 2025-04-01 2025-05-01 2025-05-06 2025-06-02 2025-06-03 2025-06-24 2025-07-01
""".split()


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "library_registry": registry(rng),
        "registry_files": submissions(rng),
        "api_responses": responses(rng),
        "file_downloads": downloads(rng),
        "github_repo_metrics": repo_snapshots(rng),
        "pypi_download_stats": download_snapshots(rng),
        "repo_lookups": lookups(rng),
    }


def random_boundary_timestamp(rng: random.Random):
    return utc(rng.choice(BOUNDARY_DAYS)) + timedelta(
        microseconds=rng.choice([-1, 0, 1, -86_400e6, 3_600e6])
    )


def library(rng: random.Random) -> dict:
    return {
        "name": rng.choice(NAMES),
        "github_owner": rng.choice(OWNERS),
        "github_repo": rng.choice(["r0", "r1", "r2", "", None]),
        "pypi_package": rng.choice(PACKAGES),
        "notes": rng.choice([None, None, "note"]),
    }


def registry(rng: random.Random) -> list[dict]:
    entry_numbers = rng.sample(range(-5, 500), 31)
    return [
        {**library(rng), "entry_no": entry_no} for entry_no in entry_numbers[1:]
    ] + [
        {"entry_no": entry_numbers[0], "name": "only registered", "pypi_package": "hot"}
    ]


def submissions(rng: random.Random) -> list[dict]:
    def make_entry():
        overrides = rng.choice(
            [{}, {}, {}, {"name": 5}, {"notes": 5}, {"NAME": "x"}, {"name": "newcomer"}]
        )
        return (
            rng.choice([5, None, [], {}])
            if rng.random() < 0.1
            else library(rng) | overrides
        )

    bodies = [
        json.dumps({"libraries": [make_entry() for _ in range(6)]}, indent=1)
        for _ in range(12)
    ]
    bodies += [bodies[0], bodies[1][:-9]]
    bodies += [
        '{"libraries":null}',
        '{"libraries":{}}',
        '{"libraries":[]}',
        '{"Libraries":[{}]}',
    ]
    timestamps = [utc("2025-06-01T10:00"), utc("2025-06-01T10:01"), utc("2025-06-20")]
    return [
        {"file_id": file_id, "submitted_at": rng.choice(timestamps), "body": body}
        for file_id, body in enumerate(bodies + MALFORMED_BODIES)
    ]


def payload(rng: random.Random, endpoint: str, repo_id: int, clean: bool):
    def random_count():
        return (
            rng.randrange(1, 9)
            if clean or rng.random() < 0.96
            else rng.choice(EDGE_CASE_NUMBERS)
        )

    if not clean and rng.random() < 0.25:
        return rng.choice(MALFORMED_BODIES)
    if endpoint == "repo":
        # Cover a long fork chain whose root is missing from the data, a cycle, a fork of the cycle and a self-loop.
        parent_id = {20: 21, 21: 20, 22: 21, 23: 23}.get(
            repo_id, repo_id - 1 if repo_id < 18 else None
        )
        count_fields = [
            "stargazers_count",
            "forks_count",
            "watchers_count",
            "open_issues_count",
            "size",
            "Size",
        ]
        keys = rng.sample(count_fields, 4)
        timestamps = {
            "created_at": "2020-01-01T00:00:00Z",
            "updated_at": rng.choice(EDGE_CASE_TIMESTAMPS),
        }
        language = rng.choice([*LANGUAGES, 5])
        metadata = {
            "id": repo_id,
            "parent": {"id": parent_id},
            "topics": EDGE_CASE_TOPICS[repo_id % len(EDGE_CASE_TOPICS)],
        }
        return {
            **metadata,
            "language": language,
            **timestamps,
            **{key: random_count() for key in keys},
        }
    if endpoint == "contributors":
        account_types = ["User", "User", "User", "Bot", 5]
        accounts = [
            {"id": rng.randrange(9), "type": rng.choice(account_types)}
            for _ in range(5)
        ]
        authors = [{"id": 100}, *accounts, rng.choice([None, "ghost", {"id": "3"}])]
        weeks = [
            {"w": SUNDAY + 86_400 * days, "c": (repo_id + days) % 3}
            for days in (0, 3, 7, 14, 28)
        ]
        weeks += (
            []
            if repo_id % 2
            else [
                None,
                5,
                {"w": -1, "c": 1},
                {"w": SUNDAY - 1, "c": "1"},
                {"w": 2**40, "c": 1},
            ]
        )
        return [
            {"total": random_count(), "author": author, "weeks": weeks}
            for author in authors[: rng.randrange(8)]
        ]
    weeks = [
        SUNDAY + 86_400 * rng.choice([-14, -7, 0, 7, 14, 3]) + rng.choice([0, 0, 60])
        for _ in range(7)
    ]
    return [
        {"total": random_count(), "week": week}
        for week in [*weeks, "soon", None][rng.randrange(8) :]
    ]


def responses(rng: random.Random) -> list[dict]:
    rows = []
    for run in RUNS:
        for repo_id in range(30):
            request_fields = {
                "library_name": NAMES[repo_id % len(NAMES)],
                "owner": OWNERS[repo_id % 5],
                "repo": f"r{repo_id % 2}",
            }
            for endpoint in ("repo", "contributors", "commit_activity", "issues"):
                body = payload(rng, endpoint, repo_id, clean=run == CLEAN_RUN)
                status = rng.choice([200] * 9 + [202, 301, 404, 502, None])
                collected_at = utc(f"{run}T03:00") + timedelta(
                    minutes=rng.choice([0, 0, 1, 2, 9, 10, 45])
                )
                run_date = (
                    RUNS[0] if endpoint != "repo" and rng.random() < 0.05 else run
                )
                row = make_response(
                    f"{run}/{repo_id}",
                    endpoint,
                    body,
                    status,
                    run_date,
                    collected_at=collected_at,
                    **request_fields,
                )
                rows += [row] * rng.choice([0, 1, 1, 1, 1, 1, 1, 3])
    rows.append(make_response("lonely", "contributors", [], run="2025-07-07"))
    rng.shuffle(rows)
    return rows


def downloads(rng: random.Random) -> list[dict]:
    def make_event(project, event_time, ci=None):
        client = {
            "installer": rng.choice(
                [
                    {"name": "pip"},
                    {"name": "mirror"},
                    {"name": "Mirror"},
                    {"name": None},
                    None,
                ]
            ),
            "python": rng.choice(
                ["3.10.4", "3.10", "3", "x3.1", "3.9rc1", "٣.1", None]
            ),
            "system": rng.choice([{"name": "Linux"}, {"name": ""}, None]),
            "ci": ci or rng.choice([True, False, None]),
        }
        delay = timedelta(
            hours=rng.choice([0, 1, 24, 168, 900]), microseconds=rng.choice([0, 0, 1])
        )
        version = rng.choice(["1.0", "1.0", "1.0 ", "2", "", None])
        return {
            "timestamp": event_time,
            "country_code": "NA" if ci else rng.choice(["NA", "DE", None]),
            "file": (
                {"project": project, "version": version}
                if ci or rng.random() < 0.97
                else None
            ),
            "details": client if ci or rng.random() < 0.9 else None,
            "loaded_at": (event_time or random_boundary_timestamp(rng)) + delay,
        }

    def random_event_time():
        timestamp = utc("2025-07-03") - timedelta(
            seconds=rng.randrange(rng.choice([70, 950]) * 86_400)
        )
        return rng.choice(
            [
                random_boundary_timestamp(rng),
                timestamp,
                timestamp,
                timestamp,
                timestamp,
                None,
            ]
        )

    rows = [
        make_event(rng.choice([*PACKAGES, "stray", *["hot"] * 9]), random_event_time())
        for _ in range(2_500)
    ]
    # CI download bursts: one spanning a month boundary, gaps just under and exactly five minutes, and one too short.
    bursts = {
        "2025-01-31T23:30": [299] * 24,
        "2025-03-05": [1] * 21 + [300] + [0] * 20,
        "2025-04-09": [5] * 19,
    }
    for start, gaps in bursts.items():
        event_time = utc(start)
        for gap in gaps:
            event_time += timedelta(seconds=gap)
            rows.append(make_event("hot", event_time, ci=True))
    rng.shuffle(rows)
    return rows + rows[:40]


def repo_snapshots(rng: random.Random) -> list[dict]:
    def make_row(name, collected_at):
        name_index = NAMES.index(name) if name in NAMES else 99
        return {
            "name": name,
            "github_owner": rng.choice([f"owner{name_index % 7}"] * 6 + [None]),
            "github_repository_name": rng.choice(
                [f"repo{name_index}", f"repo{name_index}", f"repo{name_index + 7}"]
            ),
            "language": (
                LANGUAGES[name_index % 4]
                if rng.random() < 0.8
                else rng.choice(LANGUAGES)
            ),
            "created_at": rng.choice([utc("2020-01-01"), utc("1500-01-01"), None]),
            "updated_at": rng.choice([utc("2025-01-01"), utc("1970-01-01"), None]),
            "collected_at": collected_at,
            **{
                column: rng.choice([None, 0, 1, 2, 3, 5, 8, 1_000, 1_001] * 3 + [-1])
                for column in REPO_COUNTS
            },
        }

    scheduled_times = [
        utc("2024-06-03T03:00") + timedelta(hours=240 * step) for step in range(38)
    ]
    rows = [
        make_row(rng.choice(NAMES), rng.choice([*scheduled_times, None]))
        for _ in range(300)
    ]
    rows += [
        make_row(rng.choice(NAMES[:12]), random_boundary_timestamp(rng))
        for _ in range(120)
    ]
    rows += [
        make_row(
            "alpha",
            utc("2025-02-28T23:00") + timedelta(seconds=50 * rng.randrange(150)),
        )
        for _ in range(200)
    ]
    rows += [
        make_row("undated", None),
        make_row(None, utc("2025-07-20")),
        make_row("newcomer", utc("2025-05-01")),
    ]
    return rows + rng.sample(rows, 90)


def download_snapshots(rng: random.Random) -> list[dict]:
    count_columns = (
        "total_downloads_alltime",
        "downloads_last_month",
        "downloads_last_year",
    )
    rows = [
        {
            "name": rng.choice([*NAMES[2:], "downloads only"]),
            "pypi_name": rng.choice([None, rng.choice(PACKAGES)]),
            **{
                column: rng.choice([None, -1, 0, 5, 9, 9, 95])
                for column in count_columns
            },
        }
        for _ in range(90)
    ]
    return (
        rows + rng.sample(rows, 30) + [{"name": "no counts", "pypi_name": "uncounted"}]
    )


def lookups(rng: random.Random) -> list[dict]:
    repos = ["r0", "r1", "r2", "r3", "r4", "", None]

    def make_body() -> str | None:
        full_names = [
            f"{rng.choice(OWNERS[:2] * 4 + OWNERS)}/{rng.choice(repos)}"
            for _ in range(2)
        ]
        valid_body = json.dumps({"full_name": full_names[0], "target": full_names[1]})
        return rng.choice(
            [valid_body] * 50 + ['{"full_name":5,"target":null}', *MALFORMED_BODIES]
        )

    return [
        {
            "lookup_id": lookup_id,
            "owner": rng.choice(OWNERS),
            "repo": rng.choice(repos),
            "status_code": rng.choice(
                [200, 200, 301, 301, 301, 301, 301, 403, 404, None]
            ),
            "body": make_body(),
            "collected_at": utc(rng.choice(["2025-07-07", "2025-07-14"])),
        }
        for lookup_id in rng.sample(range(1_000), 150)
    ]
