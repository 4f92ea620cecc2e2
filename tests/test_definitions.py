"""Tests that each query with a SQL definition matches that definition's result in DuckDB."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake import definitions
from cartlake.catalog import all_queries
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.storage import new_folder_path
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions.names()]
# Estimates, samples, file layouts and models have no exact expected result. Other tests cover them.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_shoppers",
    "approx_heavy_hitters",
    "approx_order_value_quantiles",
    "compact_bronze_table",
    "daily_demand_forecast",
    "delivery_days_estimate",
    "late_delivery_risk",
    "order_anomaly_scores",
    "stratified_related_sample",
}


def compare(spark, name, shop, folder):
    session, query = spark.newSession(), QUERIES[name]
    options = {}
    if "lakehouse" in inspect.signature(query).parameters:
        options["lakehouse"] = Lakehouse(
            session, new_folder_path(session, name), f"{shop}_{name}_"
        )
    assert_matches_sql(
        query(session, folder, **options),
        definitions.build_standalone_sql(name),
        folder,
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    folders = {"typical": data_dir, "awkward": awkward_dir}
    tests = request.session.items
    callspecs = [test.callspec for test in tests if "comparisons" in test.fixturenames]
    cases = [
        (callspec.params["name"], callspec.params["shop"]) for callspec in callspecs
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            case: pool.submit(compare, spark, *case, folders[case[1]]) for case in cases
        }
        pool.shutdown(cancel_futures=True)


def test_all_queries_have_docstrings():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
