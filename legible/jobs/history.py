"""Maintain an SCD Type 2 history of record versions, with labels and validity intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lag,
    least,
    max_by,
    min_by,
    struct,
    when,
)

from legible.conventions import ID, UPDATED_AT, VERSION
from legible.frames import Tables, union_all
from legible.functions.references import extract_reference_key
from legible.functions.text import column
from legible.operators.lookups import look_up
from legible.operators.routes import Route, resolve_keys
from legible.sources.keyed_table import KeyedTable, Progress
from legible.sources.scratch import materialize, temporary_tables

VERSIONS_PER_BLOCK = 65_536
"""Versions are sorted in blocks to avoid task skew from frequently updated records."""

_KEY_COLUMNS = [ID, VERSION]


class HistoryMerger:
    """Merges deliveries of the table ``name`` into a history table keyed by id and version.

    A version is valid from its ``sys_updated_on`` until ``valid_to``, the next version's timestamp.

    Args:
        routes: Single-hop routes. Self-references use a point-in-time lookup: the label comes from
            the target's highest version as of the row's update time, falling back to its lowest
            version. Other routes use the label in ``targets`` at write time.
    """

    def __init__(self, name: str, routes: Sequence[Route], targets: Tables) -> None:
        self._own = [route for route in routes if route.target == name]
        self._foreign = {route.field: route for route in routes if route.target != name}
        self._targets = targets

    def merge(
        self, table: KeyedTable, delivery: DataFrame, progress: Progress = None
    ) -> None:
        """Insert new versions and update the stored rows they affect in a single commit.

        The merge is idempotent and independent of how the input is batched or ordered.
        """
        with temporary_tables(table.spark):
            rows = new_df = materialize(self._new_rows(table, delivery))
            versions_df = new_df
            if table.written_rows() is not None:
                rows = materialize(
                    new_df.unionByName(self._affected(table, new_df), True)
                )
                required_ids = explode(array(ID, *map(column, self._own_keys()))).alias(
                    ID
                )
                stored_df = table.read(
                    among=materialize(rows.select(required_ids).distinct())
                )
                versions_df = materialize(new_df.unionByName(stored_df, True))
            table.upsert(
                self._placed(rows.select(*map(column, new_df.columns)), versions_df),
                progress,
            )

    def _own_keys(self) -> list[str]:
        return [f"{route.field}_key" for route in self._own]

    def _new_rows(self, table: KeyedTable, delivery: DataFrame) -> DataFrame:
        keys = {field: extract_reference_key(field) for field in self._foreign}
        keys |= {
            name: extract_reference_key(route.field)
            for name, route in zip(self._own_keys(), self._own)
        }
        keyed_df = delivery.withColumns(keys).drop(
            *(route.field for route in self._own)
        )
        rows = materialize(keyed_df.dropDuplicates(_KEY_COLUMNS))
        if (stored_df := table.written_rows()) is not None:
            keys = _materialize_ids(rows.select(*_KEY_COLUMNS))
            rows = rows.join(
                stored_df.select(*_KEY_COLUMNS).join(keys, _KEY_COLUMNS, "left_semi"),
                _KEY_COLUMNS,
                "left_anti",
            )
        return resolve_keys(rows, self._foreign, self._targets)

    def _affected(self, table: KeyedTable, new_df: DataFrame) -> DataFrame:
        """Return the stored versions that belong to or reference a record in ``new_df``."""
        written_df = table.written_rows()
        changed_ids_df = _materialize_ids(new_df.selectExpr(f"{ID} AS __changed"))
        affected_key_dfs = (
            written_df.join(
                changed_ids_df, column(key) == col("__changed"), "left_semi"
            ).select(*_KEY_COLUMNS)
            for key in (ID, *self._own_keys())
        )
        return table.read(among=materialize(union_all(affected_key_dfs)))

    def _placed(self, rows: DataFrame, versions_df: DataFrame) -> DataFrame:
        """Add ``valid_to`` and self-reference labels.

        ``versions_df`` must contain every version of each record in or referenced by ``rows``.
        """
        timeline_df = materialize(_add_validity_columns(versions_df))
        # The timeline has at least as many rows as the left side, so broadcasting has no benefit.
        rows = rows.join(
            timeline_df.select(*_KEY_COLUMNS, "valid_to").hint("merge"), _KEY_COLUMNS
        )
        for route, key in zip(self._own, self._own_keys()):
            periods_df = materialize(
                _build_label_periods(timeline_df, route.hops[0].column)
            )
            period = column(route.field)
            before_period = col(UPDATED_AT) < period.since
            after_period = col(UPDATED_AT) >= period.until
            rows = (
                look_up(
                    rows.withColumn(route.field, column(key)),
                    {route.field: [periods_df]},
                )
                .where(~(before_period | after_period).eqNullSafe(True))
                .withColumn(route.field, period.label)
            )
        return rows


def _materialize_ids(ids: DataFrame) -> DataFrame:
    """Materialize ids separately so Spark broadcasts them only when they are small enough.

    Otherwise Spark estimates them as a small fraction of their source files, when they are most of it.
    """
    return materialize(ids)


def _add_validity_columns(versions_df: DataFrame) -> DataFrame:
    """Add ``valid_to``, ``__until`` (earliest update of any higher version) and ``__lowest``."""
    versions_df = versions_df.withColumn(
        "__block", floor(col(VERSION) / VERSIONS_PER_BLOCK)
    )
    block_keys = [ID, "__block"]

    def build_successor_window(*keys: str, order_by: str) -> WindowSpec:
        descending_window = Window.partitionBy(*keys).orderBy(desc(order_by))
        return descending_window.rowsBetween(Window.unboundedPreceding, -1)

    first_version = F.min(struct(VERSION, UPDATED_AT))
    earliest_update = F.min(UPDATED_AT)
    blocks_df = versions_df.groupBy(*block_keys).agg(
        first_version.alias("first"), earliest_update.alias("earliest")
    )
    block_bounds_df = blocks_df.select(
        *block_keys,
        F.min("first")
        .over(build_successor_window(ID, order_by="__block"))
        .alias("__next"),
        F.min("earliest")
        .over(build_successor_window(ID, order_by="__block"))
        .alias("__until"),
        F.min(f"first.{VERSION}").over(Window.partitionBy(ID)).alias("__lowest"),
    )
    block_window = build_successor_window(*block_keys, order_by=VERSION)
    return versions_df.join(block_bounds_df, block_keys).withColumns(
        {
            "valid_to": coalesce(first_version.over(block_window), "__next")[
                UPDATED_AT
            ],
            "__until": least(earliest_update.over(block_window), "__until"),
        }
    )


def _build_label_periods(timeline_df: DataFrame, label_column: str) -> DataFrame:
    """Build a lookup from record id to its labels and their ``[since, until)`` validity periods.

    A record's periods cover all time without gaps or overlaps, and null means unbounded.
    Consecutive versions with the same label are collapsed into one period to limit join fan-out.
    """
    since = when(col(VERSION) != col("__lowest"), col(UPDATED_AT))
    intervals_df = timeline_df.select(
        ID,
        "__block",
        VERSION,
        "__until",
        since.alias("since"),
        column(label_column).alias("label"),
    ).where("(since >= __until) IS NOT TRUE")
    version_window = Window.partitionBy(ID, "__block").orderBy(VERSION)
    change_count = count_if("is_change").over(version_window)
    period = struct(
        min_by("since", VERSION).alias("since"),
        max_by("__until", VERSION).alias("until"),
        min_by("label", VERSION).alias("label"),
    )
    return (
        intervals_df.withColumn(
            "is_change", ~col("label").eqNullSafe(lag("label").over(version_window))
        )
        .withColumn("run", change_count)
        .groupBy(ID, "__block", "run")
        .agg(period.alias("period"))
        .select(ID, "period")
    )
