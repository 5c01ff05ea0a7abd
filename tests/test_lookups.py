import re
from collections import Counter
from itertools import chain, product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from legible.frames import fits_broadcast
from legible.jobs.stages import Stages
from legible.operators import skew
from legible.operators.lookups import look_up, look_up_with_duplicates
from legible.operators.routes import Route
from legible.operators.skew import Copies, Demand, Salting
from tests.examples import (
    HELPDESK_SETTINGS,
    make_helpdesk_export,
    expect,
    frame,
    get_physical_plan,
    rows,
    session_setting,
    measure_shuffle_bytes,
)

KEYS = st.sampled_from([None, "", "a", "A", "a ", "b", 'b","c'])
PAIRS = st.lists(st.tuples(KEYS, KEYS), max_size=12)


def matches(key, route):
    """Compute the expected values of chained left joins for a key in plain Python."""
    values = [key]
    for lookup in route:
        match_lists = (
            [v for k, v in lookup if k is not None and k == value] for value in values
        )
        values = [value for match_list in match_lists for value in match_list or [None]]
    return values


@given(base_rows=PAIRS, first_rows=PAIRS, second_rows=PAIRS)
@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_lookups_match_left_joins(
    spark, either_size, base_rows, first_rows, second_rows
):
    base_rows = base_rows * 2
    first_df, second_df = (
        frame(spark, "key string, value string", *pairs)
        for pairs in (first_rows, second_rows)
    )
    result_df = look_up(
        frame(spark, "x string, y string", *base_rows),
        {"x": [first_df], "y": [first_df, second_df]},
    )
    expected = (
        product(matches(x, [first_rows]), matches(y, [first_rows, second_rows]))
        for x, y in base_rows
    )
    assert rows(result_df) == Counter(chain.from_iterable(expected))


def test_lookup_preserves_column_order_and_value_types(spark, either_size):
    base_df = frame(
        spark, "`a.b` string, key int, value string", ("k", 1, "k"), (None, 2, "x")
    )
    lookup_df = frame(spark, "key string, value int", ("k", 7))
    result_df = look_up(base_df, {"value": [lookup_df], "a.b": [lookup_df]})
    assert result_df.dtypes == [("a.b", "int"), ("key", "int"), ("value", "int")]
    assert rows(result_df) == expect((7, 1, 7), (None, 2, None))


def test_swapped_null_and_empty_keys_form_distinct_combinations(spark, at_scale):
    base_df = frame(
        spark, "x string, y string", ("a", None), (None, "a"), ("", "a"), ("a", "")
    )
    lookup_df = frame(spark, "key string, value string", ("a", "A"), ("", "empty"))
    assert rows(look_up(base_df, {"x": [lookup_df], "y": [lookup_df]})) == expect(
        ("A", None), (None, "A"), ("empty", "A"), ("A", "empty")
    )


def test_hot_keys_beyond_salting_limit_are_still_joined(spark, at_scale, monkeypatch):
    monkeypatch.setattr(skew, "SALTED_KEYS", 1)
    base_df = frame(spark, "x string", *zip("aaaaabbbbccc"))
    assert len(Salting.measure(base_df, ["x"]).hot_hashes) == 1
    lookup_df = frame(spark, "key string, value string", *zip("abc", "ABC"))
    assert rows(look_up(base_df, {"x": [lookup_df]})) == Counter(zip("AAAAABBBBCCC"))


def test_key_counts_and_hot_keys_are_measured_per_column_group(spark, at_scale):
    base_rows = [
        ("a", "a", "a", None),
        ("a", "", None, None),
        *[(None, None, None, None)] * 3,
    ]
    base_df = frame(
        spark, "hash string, `a.b` string, group string, unused string", *base_rows
    )
    column_groups = [["hash", "a.b"], ["unused"], ["group"]]
    [hot_hash] = spark.sql("SELECT xxhash64('a')").first()
    actual = [
        (demand.keys, demand.salting.hot_hashes)
        for demand in Demand.measure(base_df, column_groups)
    ]
    assert actual == [(4, (hot_hash,)), (0, ()), (1, ())]
    assert [
        demand.keys for demand in Demand.measure(base_df.limit(0), column_groups)
    ] == [0, 0, 0]


def test_keys_beyond_salting_limit_are_still_counted(spark, at_scale, monkeypatch):
    monkeypatch.setattr(skew, "SALTED_KEYS", 1)
    base_df = frame(spark, "x string", *zip("aaaaabbbbccc"))
    assert Demand.measure(base_df, [["x"]]) == [
        Demand(12, Salting.measure(base_df, ["x"]))
    ]


def test_small_lookups_do_not_shuffle(spark):
    base_df = spark.range(100).selectExpr("string(id) AS x", "string(id) AS y")
    lookup_df = spark.range(10).selectExpr("string(id)", "string(id + 1)")
    plan = get_physical_plan(
        look_up(base_df, {"x": [lookup_df], "y": [lookup_df, lookup_df]})
    )
    assert "Exchange hashpartitioning" not in plan


def test_wide_rows_are_shuffled_once_for_many_large_lookups(spark, at_scale):
    fields = ["a", "b", "c", "d"]
    base_df = spark.range(100).selectExpr(*(f"string(id) AS {name}" for name in fields))
    lookup_df = spark.range(10).selectExpr("string(id)", "id")
    plan = get_physical_plan(look_up(base_df, dict.fromkeys(fields, [lookup_df])))
    # The wide table is the leftmost input, so all its downstream operators are printed before it.
    downstream_plan = plan[: plan.index("Range (0, 100")]
    assert len(re.findall("Join", downstream_plan)) == 1
    assert len(re.findall("Exchange", downstream_plan)) == 1


def test_many_large_lookups_fit_in_task_memory(spark, at_scale):
    field_offsets = {f"f{n}": n for n in range(30)}
    base_df = spark.range(500).selectExpr(
        *(f"string(id + {n}) AS {f}" for f, n in field_offsets.items())
    )
    lookup_df = spark.range(500).selectExpr("string(id)", "id")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        actual = rows(look_up(base_df, dict.fromkeys(field_offsets, [lookup_df])))
    assert actual == Counter(
        tuple(row_id + n if row_id + n < 500 else None for n in field_offsets.values())
        for row_id in range(500)
    )


def test_small_dataframe_does_not_shuffle_large_lookups(spark):
    large_df = spark.range(1_500_000).selectExpr(
        "string(id) AS key", "string(id + 1) AS value"
    )
    aggregated_df = large_df.groupBy("key").agg(F.max("value"))
    assert not fits_broadcast(large_df) and not fits_broadcast(aggregated_df)

    def run_lookup():
        result_df = look_up_with_duplicates(
            frame(spark, "x string", ("7",)), {"x": [large_df, aggregated_df]}
        )
        assert rows(result_df) == expect(("9",))

    assert 0 < measure_shuffle_bytes(spark, run_lookup) < 1_000


@pytest.mark.parametrize("fields", [["x"], ["x", "y"]])
@pytest.mark.parametrize("hot_key", ["'0'", "NULL"])
def test_duplicate_rows_with_hot_key_are_spread_across_partitions(
    spark, at_scale, fields, hot_key
):
    key_expr = f"if(id % 2 = 0, {hot_key}, string(id))"
    base_df = spark.range(8_000, numPartitions=32).selectExpr(
        *(f"{key_expr} AS {f}" for f in fields)
    )
    lookup_df = spark.range(8_000).selectExpr("string(id)", "id")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        result_df = look_up(base_df, dict.fromkeys(fields, [lookup_df]))
        result_rows = result_df.withColumn("task", spark_partition_id()).collect()
    partition_sizes = Counter(row.task for row in result_rows)
    assert partition_sizes.total() == 8_000
    assert max(partition_sizes.values()) < 2_000


def test_skewed_lookups_match_left_joins(spark, at_scale):
    base_rows = [("a", "a"), ("a", "b"), ("b", None), (None, "gone"), ("gone", "a")]
    first_rows = [
        ("a", "p"),
        ("a", "p"),
        ("a", None),
        ("a", "q"),
        ("b", "p"),
        *[(None, "p")] * 3,
    ]
    second_rows = [("p", "1"), ("p", "2"), ("p", "2"), ("q", "3")]
    first_df, second_df = (
        frame(spark, "key string, value string", *pairs)
        for pairs in (first_rows, second_rows)
    )
    routes = {"x": [first_df], "y": [first_df, second_df]}
    result_df = look_up_with_duplicates(
        frame(spark, "x string, y string", *base_rows), routes
    )
    expected = (
        product(matches(x, [first_rows]), matches(y, [first_rows, second_rows]))
        for x, y in base_rows
    )
    assert rows(result_df) == Counter(chain.from_iterable(expected))


def test_duplicates_of_one_lookup_key_are_spread_across_partitions(spark, at_scale):
    base_df = spark.range(100).selectExpr("string(id) AS x")
    lookup_df = spark.range(8_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, '0', string(id))", "id"
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        result_df = look_up_with_duplicates(base_df, {"x": [lookup_df]})
        partition_sizes = Counter(result_df.select(spark_partition_id()).collect())
    assert partition_sizes.total() == 4_099
    assert max(partition_sizes.values()) < 1_500


def test_salting_accounts_for_many_to_many_fan_out(spark):
    keys_df = spark.range(6_000, numPartitions=1).selectExpr(
        "if(id < 3000, '0', string(id)) AS x"
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = look_up_with_duplicates(
            keys_df, {"x": [keys_df.withColumn("value", lit(1))]}
        )
        partition_sizes = dict(
            result_df.groupBy(spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) == 3_000 * 3_000 + 3_000
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_duplicate_lookup_keys_multiply_rows_across_fields(spark):
    base_rows = [("a", "a"), ("a", "b"), ("b", None), (None, "gone")] * 2
    first_rows = [("a", "p"), ("a", None), ("b", "q")]
    second_rows = [("a", "1"), ("b", None)]
    first_df, second_df = (
        frame(spark, "key string, value string", *pairs)
        for pairs in (first_rows, second_rows)
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        base_df = frame(spark, "x string, y string", *base_rows).withColumn(
            "z", col("y")
        )
        actual = rows(
            look_up_with_duplicates(
                base_df, {"x": [first_df], "y": [first_df], "z": [second_df]}
            )
        )
    expected = (
        product(
            matches(x, [first_rows]),
            matches(y, [first_rows]),
            matches(y, [second_rows]),
        )
        for x, y in base_rows
    )
    assert actual == Counter(chain.from_iterable(expected))


@pytest.mark.parametrize(
    ("keys", "crowded", "most"),
    [
        ([], 0, 1),
        (["a"], 0, 1),
        (["a", "a"], 0, 2),
        ([None, None, ""], 0, 2),
        (list("aaaaabbbbcccd"), 1, 4),
    ],
)
def test_lookup_statistics_cover_all_rows(
    spark, at_scale, monkeypatch, keys, crowded, most
):
    monkeypatch.setattr(skew, "SALTED_KEYS", 1)
    stats = Copies.measure(frame(spark, "key string", *zip(keys)))
    assert (len(stats.crowded), stats.most, stats.rows) == (crowded, most, len(keys))


@pytest.mark.parametrize("keys", [["a", "a", "b", "", "gone", None], [None], []])
def test_sparsely_referenced_lookup_chain_matches_left_joins(spark, at_scale, keys):
    unreferenced_rows = [(f"k{n}", f"k{n}") for n in range(50)]
    first_rows = [
        ("a", "p"),
        ("a", "p"),
        ("b", None),
        ("", "q"),
        (None, "p"),
        *unreferenced_rows,
    ]
    second_rows = [("p", "1"), ("p", None), ("q", ""), (None, "2"), *unreferenced_rows]
    route = [
        frame(spark, "key string, value string", *pairs)
        for pairs in (first_rows, second_rows)
    ]
    result_df = look_up_with_duplicates(
        frame(spark, "x string", *zip(keys)), {"x": route}
    )
    expected = (matches(key, [first_rows, second_rows]) for key in keys)
    assert rows(result_df) == Counter(zip(chain.from_iterable(expected)))


def test_refresh_measures_each_lookup_once(spark, at_scale, destination, monkeypatch):
    measured_lookups = []
    original_measure = Copies.measure
    monkeypatch.setattr(
        Copies,
        "measure",
        lambda lookup_df: measured_lookups.append(lookup_df)
        or original_measure(lookup_df),
    )
    owner_route = Route.direct("owner", "person", "name")
    routes_by_table = {
        "ticket": [owner_route],
        "person": [owner_route._replace(field="boss")],
    }
    Stages(
        destination, HELPDESK_SETTINGS, landed=make_helpdesk_export(spark)
    ).store_display_tables(routes_by_table)
    assert len(measured_lookups) == 1


def test_shuffle_recomputation_does_not_drop_or_duplicate_rows(spark, at_scale):
    base_df = spark.range(900).repartition(5, "id")
    base_df = base_df.selectExpr("id", "string(id % 3) AS x", "string(id % 2) AS y")
    lookup_df = spark.range(3).selectExpr("string(id)", "id")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        result_rdd = look_up(base_df, {"x": [lookup_df], "y": [lookup_df]}).rdd

    # Run half of the tasks, then delete the shuffle output so it is recomputed for the rest.
    actual = spark.sparkContext.runJob(result_rdd, list, range(4))
    result_rdd.cleanShuffleDependencies(blocking=True)
    actual += spark.sparkContext.runJob(
        result_rdd, list, range(4, result_rdd.getNumPartitions())
    )
    assert sorted(actual) == [(n, n % 3, n % 2) for n in range(900)]


@pytest.mark.parametrize("fields", [["x"], ["x", "y"]])
def test_large_lookup_does_not_shuffle_rows_with_null_keys(spark, at_scale, fields):
    key_exprs = (
        f"if(id % 100 = {n}, string(id), NULL) AS {name}"
        for n, name in enumerate(fields)
    )
    base_df = spark.range(10_000).selectExpr(
        "id", "sha2(string(id), 512) AS text", *key_exprs
    )
    lookup_df = spark.range(200).selectExpr("string(id) AS key", "id")

    def make_expected_row(row):
        return (
            *row[:2],
            *(row.id if key and row.id < 200 else None for key in row[2:]),
        )

    def run_lookup():
        result_df = look_up_with_duplicates(base_df, dict.fromkeys(fields, [lookup_df]))
        assert rows(result_df) == Counter(map(make_expected_row, base_df.collect()))

    assert measure_shuffle_bytes(spark, run_lookup) < 10_000 * 128 / 10


@pytest.mark.parametrize("fields", [["x"], ["x", "y"]])
def test_keys_resembling_hex_id_or_its_bytes_do_not_collide(spark, at_scale, fields):
    # Synthetic IDs: 0x6a is the ASCII code for "j".
    ids = [
        "6a" * 16,
        "6A" * 16,
        "6a" * 16 + "\n",
        "6a" * 16 + " ",
        "6a" * 15 + "00",
        "6a",
        "",
    ]
    ids += [
        "j",
        "j" * 15,
        "j" * 15 + "\0",
        "j" * 16,
        "j" * 16 + "\0",
        "é" * 8,
        "c3a9" * 8,
    ]
    lookup_df = frame(
        spark, "key string, value int", *((key, n) for n, key in enumerate(ids))
    )
    base_df = lookup_df.selectExpr(*(f"key AS {name}" for name in fields))
    actual = rows(look_up_with_duplicates(base_df, dict.fromkeys(fields, [lookup_df])))
    assert actual == Counter((n,) * len(fields) for n in range(len(ids)))


@pytest.mark.parametrize(
    ("asked", "offered"),
    [
        ("int(id)", "id"),
        ("string(id)", "id"),
        ("collate('k' || id, 'UTF8_LCASE')", "collate('K' || id, 'UTF8_LCASE')"),
    ],
)
def test_lookup_keys_follow_join_type_coercion_and_collation(
    spark, at_scale, asked, offered
):
    base_df = spark.range(5).selectExpr(f"{asked} AS x")
    lookup_df = spark.range(100).selectExpr(f"{offered} AS key", "id")
    assert rows(look_up_with_duplicates(base_df, {"x": [lookup_df]})) == Counter(
        zip(range(5))
    )
