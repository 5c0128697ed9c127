"""Tests that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from libgauge.queries import common_sql, estimates, estimates_sql
from tests.support import (
    SOURCE_SCHEMAS,
    collect_multiset,
    download,
    fetch_sql_rows,
    write_dataset,
)


@pytest.fixture(params=["large", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_sampled_counts_are_within_error_bounds(spark, folder):
    exact = {
        row[1]: row[2:] for row in fetch_sql_rows(folder, common_sql.DOWNLOAD_SNAPSHOTS)
    }
    estimated = {
        row[0]: row[1:]
        for row in collect_multiset(
            estimates.approx_download_stats(spark, folder)
        ).elements()
    }
    assert set(estimated) == {
        package for package, _ in fetch_sql_rows(folder, common_sql.PACKAGE_NAMES)
    }
    assert all(
        0 <= month <= year <= alltime for alltime, month, year in estimated.values()
    )
    for col_idx in range(3):
        pairs = [
            (counts[col_idx], exact.get(package, (0, 0, 0))[col_idx])
            for package, counts in estimated.items()
        ]
        assert all(
            abs(estimate - actual) <= (20 * sqrt(actual) + 100 if actual else 0)
            for estimate, actual in pairs
        )
        assert sum(
            abs(estimate - actual) <= 7 * sqrt(actual) + 10
            for estimate, actual in pairs
        ) >= 0.95 * len(pairs)
        estimated_total, exact_total = map(sum, zip(*pairs))
        assert abs(estimated_total - exact_total) <= 15 * sqrt(exact_total) + 100


def assert_heavy_packages_found(spark, folder):
    exact = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(folder, estimates_sql.MONTHLY_PROJECT_DOWNLOADS)
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_multiset(estimates.approx_heavy_packages(spark, folder))
    }
    assert {
        key for key, (count, total) in exact.items() if count > 0.01 * total
    } <= set(estimated)
    for key, (month_downloads, estimate) in estimated.items():
        count, total = exact[key]
        assert (
            month_downloads == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.005 * total
        )


def test_finds_heavy_hitters(spark, folder):
    assert_heavy_packages_found(spark, folder)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    projects = [
        f"heavy {i % 97}" if i % 97 < 40 else f"rare {i}" for i in range(100_000)
    ]
    tables = dict.fromkeys(SOURCE_SCHEMAS, []) | {
        "file_downloads": [download(name, "2025-06-15") for name in projects]
    }
    assert_heavy_packages_found(spark, write_dataset(tmp_path, tables))


def test_distinct_contributor_counts_are_within_error_bounds(spark, folder):
    exact = {
        row[:3]: row[3]
        for row in fetch_sql_rows(folder, estimates_sql.DISTINCT_CONTRIBUTORS)
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_multiset(
            estimates.approx_distinct_contributors(spark, folder)
        )
    }
    assert set(estimated) == set(exact)
    assert all(
        abs(estimated[group] - count) <= max(0.05 * count, 2)
        for group, count in exact.items()
    )


def test_metric_quantiles_are_within_rank_error_bounds(spark, folder):
    exact = {
        row[:3]: row[3]
        for row in fetch_sql_rows(folder, estimates_sql.SORTED_MONTHLY_PEAKS)
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_multiset(estimates.approx_metric_quantiles(spark, folder))
    }
    assert set(estimated) == set(exact)
    for group, (size, *quantiles) in estimated.items():
        values, tolerance = exact[group], 0.01 * size + 1
        assert size == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )
