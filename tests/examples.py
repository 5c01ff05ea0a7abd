"""Builders for small test tables. All names and IDs in the tests are synthetic."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from legible.frames import create_literal_df
from legible.plans.metadata import Metadata
from legible.settings import Settings

REF_TYPE = "struct<link: string, value: string>"
CREATED_AT = datetime(2024, 1, 1)


class DeclaredColumn(NamedTuple):
    """A ``sys_dictionary`` row. Its type defaults to 'reference' if it has a target."""

    table: str | None
    element: str | None
    target: str | None = None
    flagged: bool | None = False
    field_type: str | None = None
    created: datetime = CREATED_AT


def make_ref(table: str, key: str | None) -> dict:
    return {
        "link": f"https://desk.example.invalid/api/table/{table}/{key}",
        "value": key,
    }


def frame(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    return create_literal_df(spark, rows, schema)


def rows(result: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples for order-insensitive comparison with ``expect``."""
    return Counter(
        map(tuple, (result.select(*columns) if columns else result).collect())
    )


def expect(*expected: tuple) -> Counter:
    return Counter(expected)


def registry(
    spark: SparkSession, *entries: tuple[str, str | None, str | None]
) -> DataFrame:
    """Build a table registry from ``(sys_id, name, parent_id)`` tuples."""
    return frame(
        spark,
        f"sys_id string, name string, super_class {REF_TYPE}, sys_created_on timestamp_ntz",
        *(
            (
                sys_id,
                name,
                None if parent_id is None else make_ref("sys_db_object", parent_id),
                CREATED_AT,
            )
            for sys_id, name, parent_id in entries
        ),
    )


def dictionary(spark: SparkSession, *columns: DeclaredColumn) -> DataFrame:
    def make_row(index: int, c: DeclaredColumn) -> tuple:
        field_type = make_ref(
            "type", c.field_type or ("string" if c.target is None else "reference")
        )
        target = None if c.target is None else make_ref("sys_db_object", c.target)
        return f"d{index}", c.table, c.element, c.flagged, field_type, target, c.created

    schema = f"""sys_id string, name string, element string, display boolean,
                 internal_type {REF_TYPE}, reference {REF_TYPE}, sys_created_on timestamp_ntz"""
    return frame(
        spark,
        schema,
        *(make_row(*indexed_column) for indexed_column in enumerate(columns)),
    )


def make_metadata_tables(
    spark: SparkSession, parents: Mapping[str, str | None], *columns: DeclaredColumn
) -> dict[str, DataFrame]:
    """Build both metadata tables from a table-to-parent mapping and the declared columns."""
    entries = (
        (f"id-{name}", name, parent and f"id-{parent}")
        for name, parent in parents.items()
    )
    return {
        "sys_db_object": registry(spark, *entries),
        "sys_dictionary": dictionary(spark, *columns),
    }


def metadata(
    spark: SparkSession, parents: Mapping[str, str | None], *columns: DeclaredColumn
) -> Metadata:
    return Metadata.read(make_metadata_tables(spark, parents, *columns))


HELPDESK_SETTINGS = Settings(
    base_tables=("ticket", "person"), excluded_tables=("vault",)
)


def make_helpdesk_export(spark: SparkSession) -> dict[str, DataFrame]:
    """Build a small, complete export: tickets inherit from 'work'; badges are labelled by holder.

    ``person.team`` is declared as a tenant field (``domain_id``) rather than a reference, so the
    'team' table is only discovered through 'visit'.
    """
    tables = make_metadata_tables(
        spark,
        {"work": None, "ticket": "work", "person": None, "badge": None, "vault": None},
        DeclaredColumn("work", "number", flagged=True),
        DeclaredColumn("work", "owner", "person"),
        DeclaredColumn("ticket", "badge", "badge"),
        DeclaredColumn("ticket", "vault", "vault"),
        DeclaredColumn("ticket", "site", "site"),
        DeclaredColumn("person", "name"),
        DeclaredColumn("person", "boss", "person"),
        DeclaredColumn("person", "team", "team", field_type="domain_id"),
        DeclaredColumn("badge", "holder", "person", flagged=True),
        DeclaredColumn("vault", "name"),
        DeclaredColumn("team", "name"),
        DeclaredColumn("visit", "host", "team"),
    )
    tables["ticket"] = frame(
        spark,
        f"sys_id string, number string, owner {REF_TYPE}, badge {REF_TYPE}, vault {REF_TYPE}, sys_mod_count int",
        (
            "t1",
            "T1",
            make_ref("person", "p1"),
            make_ref("badge", "b1"),
            make_ref("vault", "v1"),
            0,
        ),
        (
            "t1",
            "T1",
            make_ref("person", "p2"),
            make_ref("badge", "b1"),
            make_ref("vault", "v1"),
            1,
        ),
        ("t2", "T2", make_ref("person", "gone"), None, None, 0),
    )
    tables["person"] = frame(
        spark,
        f"sys_id string, name string, boss {REF_TYPE}, team {REF_TYPE}",
        ("p1", "Ash", None, make_ref("team", "g1")),
        ("p2", "Bo", make_ref("person", "p1"), None),
    )
    tables["badge"] = frame(
        spark, f"sys_id string, holder {REF_TYPE}", ("b1", make_ref("person", "p2"))
    )
    tables["vault"] = frame(spark, "sys_id string, name string", ("v1", "Cellar"))
    tables["team"] = frame(spark, "sys_id string, name string", ("g1", "Night shift"))
    tables["visit"] = frame(
        spark, f"sys_id string, host {REF_TYPE}", ("x1", make_ref("team", "g1"))
    )
    return tables


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes written while ``action`` runs."""

    def get_total_shuffle_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_collected_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the task result bytes sent to the driver during ``action``, including broadcasts."""
    return sum(stage.resultSize() for stage in _stages(spark, action))


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Return the input row count of each stage that scans stored tables while ``action`` runs."""
    return [
        stage.inputRecords() for stage in _stages(spark, action) if stage.inputRecords()
    ]


def _stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    # Skipped stages may already have been evicted from Spark's status store.
    tracked_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    )
    return [sc.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_ids]
