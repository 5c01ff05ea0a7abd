"""Compare estimates with exact results on an export and on data that exceeds sketch capacity."""

import pytest

from legible.operators.routes import Route
from legible.profiling import estimates, queries
from legible.sql_statements import build_statement
from tests.comparison import run_sql


def index_by_key(rows):
    """Return a dict mapping each row's leading columns to its last column."""
    return {tuple(row[:-1]): row[-1] for row in rows}


def compute_exact_results(export, query_name):
    return index_by_key(run_sql(export, build_statement(query_name))[1])


@pytest.fixture(scope="module")
def tables(spark):
    """Generate 300,000 skewed keys: 1/3 'hot', 2% empty, just under 1% 'warm', the rest unique."""
    key_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 9000 THEN '' WHEN id < 13200 THEN 'warm'
                  ELSE string(id) END"""
    return {
        "event": spark.range(300_000, numPartitions=6).selectExpr(
            "string(id) AS sys_id",
            f"struct({key_expr} AS value) AS device",
            "struct(string(NULL) AS value) AS unused",
        ),
        "device": spark.range(150_000, 400_000).selectExpr(
            "string(id) AS sys_id", "id AS name"
        ),
    }


def test_estimates_cardinality_on_export(spark, export):
    actual = index_by_key(queries.approx_reference_cardinality(spark, export).collect())
    assert actual == pytest.approx(
        compute_exact_results(export, "exact_key_cardinality"), rel=0.05, abs=2
    )


def test_estimates_hot_keys_on_export(spark, export):
    actual = index_by_key(queries.approx_hot_keys(spark, export).collect())
    shares = compute_exact_results(export, "exact_key_shares")
    assert {key for key, share in shares.items() if share >= 0.02} <= set(actual)
    assert actual == pytest.approx(
        {k: shares[k] for k in actual if shares[k] >= 0.01}, abs=0.005
    )


def test_estimates_match_rates_on_export(spark, export):
    actual = index_by_key(queries.approx_match_rate(spark, export).collect())
    assert actual == pytest.approx(
        compute_exact_results(export, "exact_match_rates"), abs=2
    )


def test_estimates_cardinality_beyond_sketch_capacity(spark, tables):
    cardinality_df = estimates.estimate_key_cardinality(
        spark, tables, {"event": ["device", "unused"]}
    )
    assert index_by_key(cardinality_df.collect()) == pytest.approx(
        {("event", "device", 300_000): 191_203, ("event", "unused", 0): 0}, rel=0.05
    )


def test_estimates_hot_keys_beyond_sketch_capacity(spark, tables):
    hot_keys_df = estimates.estimate_hot_keys(
        spark, tables, {"event": ["device", "unused"]}
    )
    assert index_by_key(hot_keys_df.collect()) == pytest.approx(
        {("event", "device", "hot"): 1 / 3, ("event", "device", ""): 0.02}, abs=0.005
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_match_rates_count_all_keys_under_any_partitioning(spark, tables, partitions):
    plan = {
        "event": [
            Route.direct(field, "device", "name") for field in ("device", "unused")
        ]
    }
    repartitioned = {name: df.repartition(partitions) for name, df in tables.items()}
    rates_df = estimates.estimate_match_rates(spark, repartitioned, plan).drop(
        "table_name", "target_table"
    )
    assert index_by_key(rates_df.collect()) == pytest.approx(
        {("device", 300_000): 100 / 3, ("unused", 0): 100}
    )
