"""Check every query that has a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

import pytest

from gatelag.catalog import QUERIES
from gatelag.jobs import deliveries_sql
from gatelag.plans import (
    charts_sql,
    correlations_sql,
    delays_sql,
    drilldowns_sql,
    evaluation_sql,
    fair_rankings_sql,
    features_sql,
    knock_on_sql,
    profiles_sql,
    quality_sql,
    reliability_sql,
)
from gatelag.streaming import results_sql
from tests.comparing import assert_matches_sql

SQL_MODULES = (
    profiles_sql,
    quality_sql,
    delays_sql,
    drilldowns_sql,
    fair_rankings_sql,
    reliability_sql,
    knock_on_sql,
    correlations_sql,
    charts_sql,
    features_sql,
    evaluation_sql,
    deliveries_sql,
    results_sql,
)
SQL_BY_QUERY = {
    name.removesuffix("_SQL").lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_BY_QUERY[name], data_dir)
