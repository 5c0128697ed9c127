"""Fuzz tests that check payload parsing against a plain Python reference on thousands of synthetic, corrupted bodies."""

import json
import random

import pytest

from libgauge import schemas
from libgauge.plans import contributors, payloads
from tests.support import make_df, collect_records, make_response

BODIES = {
    "repo": '{"size": 12, "forks_count": 3, "language": "C", "parent": {"size": [1.5, null]}, "note": "a\\"b\\n"}',
    "contributors": '[{"total":31,"weeks":[{"w":2}],"author":{"id":7,"type":"User"}},{"total":4,"author":{"id":8}}]',
    "commit_activity": '[{"days":[0,1],"total":1},{"total":20},{"total":3,"week":"x"},{"total":4},{"total":50}]',
}
MUTATION_FRAGMENTS = [
    *"[]{}\",:.-+e01 \t\n\\/'x\x00\x0b\xa0",
    "",
    "",
    "null",
    "true",
    "NaN",
    '""',
    "[]",
    "{}",
    "9" * 19,
    "Bot",
]
BODIES_PER_ENDPOINT = 6_000
INVALID = object()


def damaged(body: str, rng: random.Random) -> str:
    for _ in range(rng.choice([1, 1, 2])):
        start = rng.randrange(len(body) + 1)
        body = (
            body[:start]
            + rng.choice(MUTATION_FRAGMENTS)
            + body[start + rng.choice([0, 0, 1, 1, 2, 4, 11, 200]) :]
        )
    return body


def try_parse_json(body: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def is_integer(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def expected_rejection_reason(endpoint: str, body: str) -> str | None:
    value = try_parse_json(body)
    if value is INVALID:
        return "invalid_json" if body else "empty"
    if endpoint == "repo":
        if not isinstance(value, dict):
            return "wrong_shape"
        counts, texts = [value.get(key) for key in payloads.COUNT_KEYS.values()], [
            value.get("language")
        ]
    else:
        if value != {} and not (
            isinstance(value, list) and all(isinstance(item, dict) for item in value)
        ):
            return "wrong_shape"
        counts, texts = [item.get("total") for item in value], []
    has_valid_types = all(n is None or is_integer(n) for n in counts) and all(
        isinstance(t, str | None) for t in texts
    )
    return None if has_valid_types else "wrong_type"


def extract_contributors(body: str) -> list[dict] | None:
    items = try_parse_json(body)
    if not isinstance(items, list):
        return None
    return [
        {
            "person": author["id"],
            "commits": item["total"] if is_integer(item.get("total")) else None,
        }
        for item in items
        if isinstance(item, dict) and isinstance(author := item.get("author"), dict)
        if is_integer(author.get("id")) and author.get("type") != "Bot"
    ]


@pytest.fixture(scope="module")
def landed() -> dict[str, dict]:
    rng = random.Random(4)
    rows = [
        make_response(f"{endpoint} {i}", endpoint, damaged(body, rng))
        for endpoint, body in BODIES.items()
        for i in range(BODIES_PER_ENDPOINT)
    ]
    return {row["request_id"]: row for row in rows}


@pytest.fixture
def responses(spark, landed):
    return make_df(spark, schemas.API_RESPONSES, list(landed.values()))


def test_rejection_reasons_and_counts_match_reference(responses, landed):
    parsed = collect_records(payloads.parse_responses(responses))
    assert {row["reason"] for row in parsed} == {None, *payloads.QUARANTINE_REASONS}
    for row in parsed:
        body = landed[row["request_id"]]["body"]
        assert row["reason"] == expected_rejection_reason(row["endpoint"], body), body
        if row["reason"] is None and row["endpoint"] == "repo":
            assert row["repo"]["size_kb"] == try_parse_json(body).get("size", 0), body
        if row["reason"] is None and row["endpoint"] == "commit_activity":
            totals = [item.get("total") or 0 for item in try_parse_json(body)]
            assert tuple(row["commit_activity"].values()) == (
                sum(totals),
                sum(totals[-4:]),
            ), body


def test_contributor_lists_match_reference(responses):
    for row in collect_records(contributors.parse_contributor_lists(responses)):
        assert row["people"] == extract_contributors(row["body"]), row["body"]
