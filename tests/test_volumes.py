"""Test the read, write and shuffle volumes of the jobs. All IDs and text are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from legible.operators.lookups import look_up_with_duplicates
from tests.examples import (
    get_physical_plan,
    rows,
    measure_rows_read,
    measure_shuffle_bytes,
)


def list_parquet_files(destination, table_name):
    return list(
        Path(destination.path(table_name).removeprefix("file:")).glob("*.parquet")
    )


def test_stored_ids_are_compressed(spark, destination):
    destination.write(
        "ids", spark.range(20_000).selectExpr("md5(string(id)) AS sys_id")
    )
    assert (
        sum(file.stat().st_size for file in list_parquet_files(destination, "ids"))
        < 20_000 * 22
    )


def test_write_respects_session_compression_codec(spark, destination):
    spark.conf.set("spark.sql.parquet.compression.codec", "gzip")
    try:
        destination.write("ids", spark.range(10, numPartitions=1))
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    [file] = list_parquet_files(destination, "ids")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "GZIP"


def test_sparsely_referenced_lookup_table_is_not_fully_shuffled(spark, at_scale):
    base_df = spark.range(200).selectExpr("md5(string(id)) AS x")
    first_hop_df = spark.range(50_000).selectExpr(
        "md5(string(id))", "md5(string(id + 1))"
    )
    second_hop_df = spark.range(50_000).selectExpr("md5(string(id))", "id")
    result_df = look_up_with_duplicates(base_df, {"x": [first_hop_df, second_hop_df]})
    assert measure_shuffle_bytes(spark, result_df.collect) < 50_000
    assert rows(result_df) == Counter(zip(range(1, 201)))


@pytest.mark.parametrize("hops", [1, 2])
def test_lookup_table_is_scanned_once_for_stats_and_once_for_join(
    spark, at_scale, destination, hops
):
    base_df = spark.range(200).selectExpr("string(id) AS x")
    lookup_sizes = [5_000, 6_000][:hops]
    lookup_dfs = [
        destination.write(
            f"t{size}", spark.range(size).selectExpr("string(id)", "string(id + 1)")
        )
        for size in lookup_sizes
    ]

    def run_lookup():
        actual_rows = rows(look_up_with_duplicates(base_df, {"x": lookup_dfs}))
        assert actual_rows == Counter((str(n + hops),) for n in range(200))

    scan_row_counts = measure_rows_read(spark, run_lookup)
    assert [scan_row_counts.count(size) for size in lookup_sizes] == [2] * hops


def test_shuffled_ids_are_compressed(spark, at_scale):
    base_df = spark.range(20_000, numPartitions=2).selectExpr("md5(string(id)) AS x")
    result_df = look_up_with_duplicates(base_df, {"x": [base_df.selectExpr("x", "1")]})
    assert measure_shuffle_bytes(spark, result_df.collect) < 2 * 20_000 * 28
    assert rows(result_df) == {(1,): 20_000}


def test_labels_for_multiple_fields_are_shuffled_once(spark, at_scale):
    base_df = spark.range(90).selectExpr("string(id % 3) AS x", "string(id % 2) AS y")
    duplicate_keys_df = spark.range(6).selectExpr("string(id % 3)", "id")
    result_df = look_up_with_duplicates(
        base_df, {"x": [duplicate_keys_df], "y": [duplicate_keys_df]}
    )
    # Expect one shuffle for the base rows and one for their labels.
    assert (
        get_physical_plan(result_df).count("Exchange hashpartitioning(__combination")
        == 2
    )
    assert rows(result_df) == {(x, y): 15 for x in range(6) for y in (0, 1, 3, 4)}
