"""Test that every query with a SQL definition matches it exactly on regular, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from libgauge.queries import catalog
from tests.support import assert_matches_sql


def collect_sql_definitions() -> dict[str, str]:
    definitions = {}
    for module in catalog.QUERY_MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            constants = vars(importlib.import_module(f"{module.__name__}_sql"))
            definitions |= {
                name: constants[name.upper()]
                for name in catalog.discover_queries(module)
                if name.upper() in constants
            }
    return definitions


QUERIES = catalog.get_all_queries()
DEFINITIONS = collect_sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_regular_tables(spark, regular, name):
    assert_matches_sql(QUERIES[name](spark, regular), regular, DEFINITIONS[name])


@pytest.mark.parametrize("name", DEFINITIONS)
def test_edge_case_tables_with_large_scale_plans(spark, odd, as_if_huge, name):
    assert_matches_sql(QUERIES[name](spark, odd), odd, DEFINITIONS[name])


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty, name):
    result_df = QUERIES[name](spark, empty)
    if name in DEFINITIONS:
        assert_matches_sql(result_df, empty, DEFINITIONS[name])
    else:
        summary_row_counts = {
            "full_refresh_source_down": 3,
            "approx_distinct_contributors": 1,
        }
        assert result_df.count() == summary_row_counts.get(name, 0)
