"""Tests that compare each query with its equivalent SQL, where one exists."""

import pytest

from fleetsift.queries import catalog, equivalent_sql
from tests.support import (
    TIGHT_LIMITS,
    assert_same_table,
    connect_duckdb,
    get_query_plan,
    run_ahead,
    settings,
)

QUERY_NAMES = [name for name in catalog() if equivalent_sql(name)]


def assert_query_matches_sql(spark, name, data_dir):
    result = catalog()[name](spark, str(data_dir))
    assert_same_table(
        result.toArrow(),
        connect_duckdb(data_dir).sql(equivalent_sql(name)).to_arrow_table(),
    )
    plan = get_query_plan(result)
    assert "Scan" in plan
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
    )


@pytest.fixture(scope="class")
def sample_checks(request, spark, data_root):
    with run_ahead(
        request,
        lambda name: assert_query_matches_sql(spark, name, data_root / "sf0.001"),
    ) as checks:
        yield checks


@pytest.fixture(scope="class")
def odd_checks(request, spark, odd_dir):
    with run_ahead(
        request, lambda name: assert_query_matches_sql(spark, name, odd_dir)
    ) as checks:
        yield checks


@pytest.fixture(scope="class")
def split_checks(request, spark, odd_dir):
    with settings(spark, TIGHT_LIMITS), run_ahead(
        request, lambda name: assert_query_matches_sql(spark, name, odd_dir)
    ) as checks:
        yield checks


@pytest.mark.parametrize("name", QUERY_NAMES)
class TestUsualLimits:
    def test_matches_sql_on_sample_tables(self, sample_checks, name):
        sample_checks[name].result()

    def test_matches_sql_on_edge_cases(self, odd_checks, name):
        odd_checks[name].result()


@pytest.mark.parametrize("name", QUERY_NAMES)
class TestTightLimits:
    def test_matches_sql_on_edge_cases(self, split_checks, name):
        split_checks[name].result()
