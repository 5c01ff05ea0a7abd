from collections import Counter
from datetime import datetime
from random import Random

from legible.jobs import history
from legible.operators.routes import Route
from legible.sources.keyed_table import KeyedTable
from tests.examples import (
    REF_TYPE,
    measure_collected_bytes,
    frame,
    make_ref,
    rows,
    session_setting,
)

SCHEMA = f"""sys_id string, sys_mod_count int, sys_updated_on timestamp_ntz, number string,
             parent {REF_TYPE}, owner {REF_TYPE}"""
ROUTES = [
    Route.direct("parent", "ticket", "number"),
    Route.direct("owner", "person", "name"),
]


def compute_expected_history(versions):
    for sys_id, version, updated_on, _, parent, _ in versions:
        next_update_times = [
            v[2] for v in versions if v[0] == sys_id and v[1] > version
        ]
        parent_versions = [v for v in versions if parent and v[0] == parent["value"]]
        parent_as_of = [v for v in parent_versions if v[2] <= updated_on][
            -1:
        ] or parent_versions[:1]
        yield sys_id, version, next_update_times[0] if next_update_times else None, (
            parent_as_of[0][3] if parent_as_of else None
        ), "Ash"


def test_history_is_independent_of_delivery_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "VERSIONS_PER_BLOCK", 4)
    rng = Random(1)
    parent_refs = [None, *(make_ref("ticket", key) for key in "abcz")]
    # Timestamps are not monotonic in the version number and include ties.
    versions = [
        (
            *(sys_id, version, datetime(2025, 1, 1 + version + rng.randrange(5))),
            *(
                rng.choice(["X", "X", "Y", None]),
                rng.choice(parent_refs),
                make_ref("person", "p"),
            ),
        )
        for sys_id in "abcdef"
        for version in sorted(rng.sample(range(14), 8))
    ]
    lookup_tables = {"person": frame(spark, "sys_id string, name string", ("p", "Ash"))}
    table = KeyedTable(spark, str(tmp_path), ["sys_id", "sys_mod_count"])
    shuffled = rng.sample(versions, len(versions))
    for delivery in (shuffled[:40] * 2, shuffled[35:45], shuffled[43:]):
        history.HistoryMerger("ticket", ROUTES, lookup_tables).merge(
            table, frame(spark, SCHEMA, *delivery)
        )
    actual = rows(
        table.read(), "sys_id", "sys_mod_count", "valid_to", "parent", "owner"
    )
    assert actual == Counter(compute_expected_history(versions))


def test_large_delivery_ids_are_not_broadcast(spark, tmp_path):
    long_id_expr = " || ".join(f"sha2(string(id + {n}e6), 512)" for n in range(8))
    table = KeyedTable(spark, str(tmp_path), ["sys_id", "sys_mod_count"])

    def merge_range(start, end):
        delivery_df = spark.range(start, end, numPartitions=1).selectExpr(
            f"{long_id_expr} AS sys_id",
            "0 AS sys_mod_count",
            "TIMESTAMP_NTZ '2025-01-01' AS sys_updated_on",
            "'X' AS number",
            f"CAST(NULL AS {REF_TYPE}) AS parent",
        )
        history.HistoryMerger("ticket", ROUTES[:1], {}).merge(table, delivery_df)

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "2m"):
        merge_range(0, 5_000)
        assert (
            0
            < measure_collected_bytes(spark, lambda: merge_range(5_000, 9_000))
            < 4_000 * 1_024 / 2
        )
    assert table.read().count() == 9_000
