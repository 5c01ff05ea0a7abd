"""Compare each built-in query with its equivalent SQL statement on a full export."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from legible.cli import discover_queries
from legible.sql_statements import build_statement
from tests.comparison import assert_matches_sql
from tests.examples import get_physical_plan

QUERIES = discover_queries()

# These queries have no SQL equivalent. Approximations and models are evaluated in separate tests.
QUERIES_WITHOUT_SQL = {
    "approx_hot_keys",
    "approx_match_rate",
    "approx_reference_cardinality",
    "predict_assignment_group",
    "publish_to_catalog",
    "suggest_display_column",
}


@pytest.fixture(scope="module")
def results(request, spark, export):
    """Run the selected queries concurrently, since planning dominates runtime on small data."""
    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(QUERIES[name], spark, export) for name in query_names}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_sql(results, export, name):
    result_df = results[name].result()
    plan = get_physical_plan(result_df)
    for slow_operator in ("Python", "CartesianProduct", "NestedLoopJoin"):
        assert slow_operator not in plan
    assert_matches_sql(result_df, export, build_statement(name))


@pytest.mark.parametrize(
    "name",
    [
        "incident_display",
        "resolve_dotted_paths",
        "audit_duplicate_keys",
        "resolve_by_link",
    ],
)
def test_query_matches_sql_with_large_table_plan(spark, export, at_scale, name):
    assert_matches_sql(QUERIES[name](spark, export), export, build_statement(name))


def test_publish_to_catalog_writes_same_tables_as_refresh_all(spark, export):
    published_df = QUERIES["publish_to_catalog"](spark, export)
    assert_matches_sql(
        published_df.select("stage", "table_name", "row_count", "in_manifest"),
        export,
        "SELECT stage, table_name, row_count, stage = 'ingest' AS in_manifest "
        f"FROM ({build_statement('refresh_all')})",
    )
