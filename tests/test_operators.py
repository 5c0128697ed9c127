"""Compare operators with brute-force implementations on data with a hot key, null keys, ties and duplicates."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, count

from libgauge.operators import extremes, graph, ordered, skew
from libgauge.operators.keys import assign_surrogate_keys
from tests.support import collect_multiset, make_df, collect_records, utc

SERIES_SCHEMA = "key string, at timestamp, state string, amount bigint"
TIME_ORDERING = ordered.Ordering(["key"], ["at"])


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[tuple]]:
    """Return the rows for each key, sorted by timestamp."""
    rng = random.Random(3)
    key_specs = {
        "hot": (600, 20_000),
        "sparse": (40, 5_000_000),
        None: (30, 3_000),
        "single": (1, 10),
    }
    return {
        key: [
            (
                key,
                utc("1969-12-31T22:00") + timedelta(seconds=offset),
                rng.choice(["a"] * 4 + ["b", None]),
                amount,
            )
            for offset in sorted(rng.sample(range(span_seconds), row_count))
            for amount in [rng.choice([None, None, None, 0, 1, 5])]
        ]
        for key, (row_count, span_seconds) in key_specs.items()
    }


@pytest.fixture
def rows(spark, series):
    return make_df(
        spark, SERIES_SCHEMA, [row for key_rows in series.values() for row in key_rows]
    ).repartition(3)


@pytest.fixture(
    params=[10_000, 35, 0],
    ids=["no key is hot", "some keys are hot", "all keys are hot"],
)
def any_split(request, as_if_huge, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", request.param)


def test_lag_and_lead(rows, series, any_split):
    expected = Counter()
    for key, key_rows in series.items():
        times = [row[1] for row in key_rows]
        expected.update(
            zip([key] * len(times), times, [None, *times], [*times[1:], None])
        )
    window_columns = {
        "previous": ordered.lag_struct("at"),
        "next": ordered.lead_struct("at"),
    }
    result_df = ordered.add_window_columns(rows, TIME_ORDERING, **window_columns)
    assert (
        collect_multiset(result_df, "key", "at", "previous.at", "next.at") == expected
    )


def test_running_sums_row_numbers_and_last_non_null(rows, series, any_split):
    expected = Counter()
    for key, key_rows in series.items():
        amounts = [row[3] for row in key_rows if row[3] is not None]
        for position, (_, timestamp, _, _) in enumerate(key_rows):
            preceding = [row[3] for row in key_rows[:position] if row[3] is not None]
            total = sum(amounts) if amounts else None
            expected[
                key,
                timestamp,
                position + 1,
                sum(preceding),
                total,
                preceding[-1] if preceding else None,
            ] += 1
    window_columns = {
        "position": ordered.position(),
        "before": ordered.sum_preceding("amount"),
        "overall": ordered.sum_over_partition("amount"),
        "known": ordered.last_non_null("amount"),
    }
    assert (
        collect_multiset(
            ordered.add_window_columns(rows, TIME_ORDERING, **window_columns),
            "key",
            "at",
            *window_columns,
        )
        == expected
    )


def test_last_non_null_forward_fills_across_all_null_slices(spark, any_split):
    df = make_df(
        spark,
        "key string, n int, value int",
        [("a", n, 7 if n == 3 else None) for n in range(200)],
    )
    result_df = ordered.add_window_columns(
        df, ordered.Ordering(["key"], ["n"]), known=ordered.last_non_null("value")
    )
    assert collect_multiset(result_df, "n", "known") == Counter(
        (n, 7 if n > 3 else None) for n in range(200)
    )


def test_collapse_consecutive_runs(rows, series, any_split):
    expected = Counter()
    for key, key_rows in series.items():
        runs = [
            (state, [row[1] for row in run_rows])
            for state, run_rows in groupby(key_rows, lambda row: row[2])
        ]
        for run_number, (state, times) in enumerate(runs, 1):
            next_time = runs[run_number][1][0] if run_number < len(runs) else None
            expected[
                key, run_number, state, len(times), times[0], times[-1], next_time
            ] += 1
    result_df = ordered.collapse_consecutive_runs(rows, TIME_ORDERING, "state")
    assert (
        collect_multiset(
            result_df,
            "key",
            "number",
            "first.state",
            "length",
            "first.at",
            "last.at",
            "next.at",
        )
        == expected
    )


def test_window_without_partition_key_orders_rows_globally(spark, as_if_huge):
    values = [
        None,
        -(2**63),
        -1_001,
        -1_000,
        -1,
        0,
        1,
        1_000,
        1_001,
        2**63 - 2,
        2**63 - 1,
    ]
    df = make_df(spark, "value bigint", [(value,) for value in values])
    numbered_df = ordered.add_window_columns(
        df, ordered.Ordering([], ["value"]), place=ordered.position()
    )
    assert collect_multiset(numbered_df) == Counter(
        (value, row_number) for row_number, value in enumerate(values, 1)
    )


def test_filter_max_rows_keeps_ties_and_drops_nulls(spark):
    data = [
        ("a", 1, "x"),
        ("a", 2, "y"),
        ("a", 2, "y"),
        ("a", 2, "z"),
        ("b", None, "n"),
        (None, 5, "q"),
    ]
    df = make_df(
        spark,
        "key string, rank int, tag string",
        [*data, ("c", 1, "w"), ("c", None, "v")],
    )
    assert collect_multiset(
        extremes.filter_max_rows(df, ["key"], "rank"), "tag"
    ) == Counter([("y",), ("y",), ("z",), ("w",)])
    assert collect_multiset(
        extremes.deduplicate_by_max(df, ["key"], "rank")
    ) == Counter([("a", 2, "z"), ("c", 1, "w")])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MAX_BROADCAST_BYTES": 0},
        {"MAX_BROADCAST_BYTES": 0, "HOT_KEY_ROWS": 20, "MAX_BROADCAST_KEYS": 2},
    ],
    ids=["all broadcast", "all shuffled", "hottest broadcast"],
)
def test_lookup_result_is_independent_of_join_strategy(
    spark, rows, series, monkeypatch, limits, how
):
    for name, limit in limits.items():
        monkeypatch.setattr(skew, name, limit)
    labels = {"hot": 1, None: 2, "single": 3, "unused": 4}
    result_df = skew.look_up(
        rows.select("key"),
        make_df(spark, "key string, label int", list(labels.items())),
        ["key"],
        how,
    )
    expected_keys = [
        key
        for key in series
        if how == "left" or (key in labels) != (how == "left_anti")
    ]
    num_columns = 2 if how in ("inner", "left") else 1
    assert collect_multiset(result_df) == {
        (key, labels.get(key))[:num_columns]: len(series[key]) for key in expected_keys
    }


def test_group_aggregates_treat_null_as_a_key(rows, series):
    sizes_df = skew.add_group_aggregates(rows, ["key"], size=count("*"))
    assert collect_multiset(sizes_df, "key", "size") == {
        (key, len(key_rows)): len(key_rows) for key, key_rows in series.items()
    }


def test_expand_duplicates_restores_all_rows_in_sorted_order(spark):
    counts = {"c": 1, "a": 2 * skew.COPIES_PER_BLOCK + 1, "b": skew.COPIES_PER_BLOCK}
    expanded_df = skew.expand_duplicates_sorted(
        make_df(spark, "key string, copies bigint", list(counts.items())), ["key"]
    )
    assert [row["key"] for row in collect_records(expanded_df)] == sorted(
        Counter(counts).elements()
    )


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    names_df = spark.range(20_000).select(col("id").cast("string").alias("name"))
    ids = collect_multiset(assign_surrogate_keys(names_df, "name", "id", after=77))
    assert len({key for _, key in ids}) == 20_000 and min(key for _, key in ids) > 77
    assert (
        collect_multiset(
            assign_surrogate_keys(names_df.repartition(7), "name", "id", after=77)
        )
        == ids
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 500)
    groups = [nodes[:200], nodes[200:400], nodes[400:]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((groups[1][0], leaf) for leaf in groups[1][1:]),
    ]
    edges += [*zip(groups[2], groups[2][1:] + groups[2][:1])] * 2
    edges_df = make_df(
        spark, "high int, low int", [(max(edge), min(edge)) for edge in edges]
    )
    expected = Counter(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )
    assert collect_multiset(graph.connected_components(edges_df)) == expected


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    parents = {node: node - 1 for node in range(1, 70)} | {
        100: 101,
        101: 102,
        102: 100,
        103: 102,
        200: 200,
        300: 999,
    }
    expected = [(node, 0, node) for node in range(1, 70)] + [(300, 999, 1)]
    expected += [(node, None, None) for node in (100, 101, 102, 103, 200)]
    assert collect_multiset(
        graph.find_roots(make_df(spark, "node int, parent int", list(parents.items())))
    ) == Counter(expected)


@pytest.mark.parametrize("widespread_sets", [3, 32])
def test_overlapping_set_pairs_with_high_frequency_members(
    spark, monkeypatch, widespread_sets
):
    monkeypatch.setattr(graph, "WIDESPREAD_SETS", widespread_sets)
    monkeypatch.setattr(graph, "PARTNERS_PER_BLOCK", 7)
    rng = random.Random(8)
    sets = defaultdict(set, {0: set(range(60)), 1: {0}})
    for set_id in range(2, 120):
        sets[set_id] = {int(60 * rng.random() ** 3) for _ in range(rng.randrange(1, 6))}
    members_df = make_df(
        spark,
        "set int, member int",
        [(set_id, member) for set_id in sets for member in sets[set_id]],
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    assert collect_multiset(graph.find_overlapping_set_pairs(members_df)) == Counter(
        pair for pair in overlaps if pair[2] >= 2
    )
