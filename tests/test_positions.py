"""Tests for attaching labels by row position, without shuffling base rows. All data is synthetic."""

import re

import pytest
from pyspark.sql.functions import expr, rand

from legible.operators.display import display_table
from legible.operators.positions import POSITION, Scan
from legible.operators.routes import Hop, Route
from tests.examples import (
    rows,
    measure_rows_read,
    session_setting,
    measure_shuffle_bytes,
)


def reference(key_expr, alias):
    return f"named_struct('link', 'none', 'value', string({key_expr})) AS {alias}"


def people(spark):
    return {
        "person": spark.range(50).selectExpr("string(id) AS sys_id", "id * 2 AS name")
    }


@pytest.mark.parametrize("fields", [["x"], ["x", "y"]])
def test_attaches_labels_without_shuffling_base_rows(spark, destination, fields):
    text_expr = "sha2(string(id), 512) || sha2(string(-id), 512) AS text"
    range_df = spark.range(10_000, numPartitions=3)
    base_df = range_df.selectExpr(
        text_expr, *(reference("id % 50", name) for name in fields)
    )
    base_df = destination.write("base", base_df)
    routes = [Route.direct(name, "person", "name") for name in fields]
    expected_rows = rows(range_df.selectExpr(text_expr, *["id % 50 * 2"] * len(fields)))

    def assert_display_rows():
        assert rows(display_table(base_df, routes, people(spark))) == expected_rows

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert measure_shuffle_bytes(spark, assert_display_rows) < 10_000 * 256 / 3


def test_collects_key_stats_for_all_fields_in_one_scan(spark, at_scale, destination):
    label_by_field = {"w": "name", "x": "name", "y": "name", "z": "sys_id"}
    range_df = spark.range(4_000, numPartitions=4)
    base_df = destination.write(
        "base", range_df.selectExpr(*(reference("id", f) for f in label_by_field))
    )
    tables = {"person": destination.write("person", people(spark)["person"])}
    routes = [
        Route.direct(field, "person", label) for field, label in label_by_field.items()
    ]
    # The limit includes the join's own scans: the keys for both lookups, plus the row positions.
    assert (
        sum(measure_rows_read(spark, lambda: display_table(base_df, routes, tables)))
        < 5 * 4_000
    )


@pytest.mark.parametrize("key", ["NULL", "nullif(id % 3, 1)", "if(id = 0, '7', '')"])
def test_preserves_duplicate_rows_with_null_or_empty_keys(
    spark, at_scale, destination, key
):
    duplicates_df = spark.range(12, numPartitions=2).selectExpr("id % 6 AS id")
    base_df = duplicates_df.selectExpr(
        "id", reference("NULL", "x"), reference(key, "y")
    )
    base_df = destination.write("base", base_df)
    tables = people(spark)
    routes = [
        Route.direct("x", "person", "sys_id"),
        Route.direct("y", "person", "name"),
    ]
    expected_df = base_df.join(tables["person"], expr("y.value = sys_id"), "left")
    assert rows(display_table(base_df, routes, tables)) == rows(
        expected_df, "id", "x.value", "name"
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_labels_match_left_joins_across_file_splits(
    spark, at_scale, tmp_path, adaptive
):
    reference_exprs = reference("nullif(id % 13, 3)", "x"), reference(
        "nullif(id % 7, 3)", "y"
    )
    duplicates_df = spark.range(3_000, numPartitions=3).selectExpr("id % 1500 AS id")
    writer = duplicates_df.selectExpr("id", *reference_exprs).write.option(
        "parquet.block.size", 1_000
    )
    writer.parquet(str(tmp_path / "base"))
    base_df = spark.read.parquet(str(tmp_path / "base"))
    person_df = spark.range(14).selectExpr(
        "string(id % 10) AS sys_id",
        "nullif(id, 2) AS name",
        reference("id + 1", "boss"),
    )
    routes = [
        Route.direct("x", "person", "name"),
        Route("y", (Hop("person", "boss"), Hop("person", "name"))),
    ]
    expected_df = (
        base_df.join(person_df.alias("a"), expr("x.value = a.sys_id"), "left")
        .join(person_df.alias("b"), expr("y.value = b.sys_id"), "left")
        .join(person_df.alias("c"), expr("b.boss.value = c.sys_id"), "left")
    )
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "4k"),
        session_setting(spark, "spark.sql.adaptive.enabled", adaptive),
    ):
        actual_rows = rows(display_table(base_df, routes, {"person": person_df}))
    assert actual_rows == rows(expected_df, "id", "a.name", "c.name")


def test_zip_preserves_schema_and_exact_values(spark, destination):
    # Synthetic edge cases: invalid UTF-8 and dates in the Julian-to-Gregorian calendar gap.
    edge_cases_df = spark.range(2).selectExpr(
        "string(X'61FF') AS `a.b`",
        "if(id = 0, array(named_struct('text', string(X'C3')), NULL), NULL) AS nested",
        "DATE '1582-10-10' AS day",
        "TIMESTAMP '1582-10-10 01:02:03.000004' AS moment",
        "1.50BD AS cost",
    )
    stored_df = destination.write("awkward", edge_cases_df).withMetadata(
        "cost", {"unit": "euro"}
    )
    scan = Scan.of(stored_df, [["a.b"]])
    zipped_df = scan.with_values(scan.parts[0].toDF(POSITION, "again"))
    expected_df = stored_df.selectExpr("*", "`a.b` AS again")
    assert zipped_df.schema == expected_df.schema
    assert rows(zipped_df.selectExpr("xxhash64(*)")) == rows(
        expected_df.selectExpr("xxhash64(*)")
    )


def test_zip_codegen_for_wide_rows_stays_under_jit_method_limit(
    spark, destination, capsys
):
    wide_df = spark.range(2).selectExpr(*(reference("id", f"f{n}") for n in range(20)))
    scan = Scan.of(destination.write("wide", wide_df), [["f0"]])
    scan.with_values(scan.parts[0].toDF(POSITION, "again")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes), default=0) < 8_000


def test_scan_rejects_inputs_with_unstable_order_or_values(spark, destination):
    stored_df = destination.write("numbers", spark.range(10))
    assert Scan.of(stored_df.repartition(3), []) is None
    assert Scan.of(stored_df.withColumn("draw", rand()), []) is None
    assert Scan.of(stored_df.selectExpr("map(id, id)"), []) is None


def test_empty_base_table_produces_empty_display_table(spark, at_scale, destination):
    base_df = destination.write("base", spark.range(0).selectExpr(reference("id", "x")))
    display_df = display_table(
        base_df, [Route.direct("x", "person", "name")], people(spark)
    )
    assert display_df.dtypes == [("x", "bigint")]
    assert not rows(display_df)


def test_labels_stay_aligned_after_shuffle_output_loss(spark, at_scale, destination):
    base_df = spark.range(900, numPartitions=4).selectExpr(
        "id", reference("id % 50", "x")
    )
    routes = [Route.direct("x", "person", "name")]
    result_rdd = display_table(
        destination.write("base", base_df), routes, people(spark)
    ).rdd

    actual_rows = spark.sparkContext.runJob(result_rdd, list, [0])
    result_rdd.cleanShuffleDependencies(blocking=True)
    actual_rows += spark.sparkContext.runJob(
        result_rdd, list, range(1, result_rdd.getNumPartitions())
    )
    assert sorted(actual_rows) == [(n, n % 50 * 2) for n in range(900)]
