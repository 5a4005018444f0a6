"""Tests that compare each named query with its reference SQL, where one exists."""

import sys

import pytest

from lakelayers.cli import discover_queries
from lakelayers.queries.reports import daily_quality_report
from tests.helpers import get_physical_plan
from tests.sql_comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in discover_queries().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = QUERIES_WITH_SQL[name]
    result = query(spark, data_dir)
    for slow_operator in ("Python", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow_operator not in get_physical_plan(result)
    assert_matches_sql(result, sql, data_dir)


def test_only_approximate_and_model_queries_lack_reference_sql():
    assert discover_queries().keys() - QUERIES_WITH_SQL.keys() == {
        "approx_hot_keys",
        "approx_key_growth",
        "approx_landing_lag",
        "rule_failure_prediction",
        "sampled_rule_rates",
        "suggest_quality_rules",
    }


def test_daily_report_is_sorted_by_dataset(spark, odd_data):
    datasets = [
        row.dataset or "" for row in daily_quality_report(spark, odd_data).collect()
    ]
    assert datasets == sorted(datasets)
