"""Apply source deletions to a destination without running a full refresh.

Changes are identified by joining only ids and reference keys. Each affected table is rewritten
once, and other tables are skipped. Unaffected rows are copied without a shuffle.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
)

from legible.conventions import (
    DELETION_CHANGES,
    ID,
    UPDATED_AT,
    display_comment,
    display_name,
)
from legible.frames import (
    fits_broadcast,
    map_parallel,
    create_literal_df,
    memoize,
    open_tables,
    union_all,
)
from legible.functions.references import extract_reference_key
from legible.functions.text import column, quoted
from legible.operators.display import get_label_columns, get_label_sources
from legible.operators.lookups import look_up, look_up_wide
from legible.operators.routes import Hop, Route
from legible.operators.sieve import Sieve
from legible.plans.metadata import Metadata
from legible.plans.resolution import Plan
from legible.sources.scratch import materialize, materialize_and_clean_up
from legible.sources.stores import TableStore

_CHANGES_SCHEMA = (
    f"table_name string, {ID} string, change string, field string, old_label string"
)


def get_latest_deletions(log_df: DataFrame, metadata: Metadata) -> DataFrame:
    """Return the latest deletion per table and record as ``table_name, sys_id, deleted_at``.

    The source logs a record under its class, so each entry also applies to the ancestor tables.
    """
    entries_df = log_df.select("table_name", ID, "deleted_at").dropna()
    lineage_df = metadata.lineage(entries_df.select("table_name").distinct())
    expanded_df = look_up(
        entries_df, {"table_name": [materialize(lineage_df.drop("level"))]}
    )
    return expanded_df.groupBy("table_name", ID).agg(
        F.max("deleted_at").alias("deleted_at")
    )


def remove_records(
    destination: TableStore,
    entities: Sequence[str],
    plan: Plan,
    deletions_df: DataFrame,
) -> DataFrame:
    """Remove deleted records from stored tables and clear labels that resolve to or through them.

    A record updated after its deletion is treated as restored and kept. Changes are appended to
    ``deletion_changes`` before they are applied, and display tables are overwritten before their
    source tables. An interrupted run is therefore safe to retry, although it may log some changes
    twice. Rerunning after a successful run is a no-op.

    Args:
        entities: Names of the stored tables to delete from. These tables and the display tables
            in ``plan`` must have one row per record.
        deletions_df: Output of ``get_latest_deletions``.

    Returns:
        ``table_name, sys_id, change, field, old_label``, where change is 'deleted' or 'cleared'.
    """
    spark = destination.spark

    def log_and_apply() -> DataFrame:
        deletion_plan = _DeletionPlan(
            destination, entities, plan, materialize(deletions_df)
        )
        changes_df = deletion_plan.changes()
        destination.append(DELETION_CHANGES, changes_df)
        affected = changes_df.select("table_name", "change").distinct().collect()
        map_parallel(
            spark,
            deletion_plan.rewrite_display,
            (name for name, _ in affected if name in plan),
        )
        map_parallel(
            spark,
            deletion_plan.rewrite,
            (name for name, change in affected if change == "deleted"),
        )
        return changes_df

    return materialize_and_clean_up(spark, log_and_apply)


class _DeletionPlan:
    """Records to delete and labels to clear, based on the table state at construction time."""

    def __init__(
        self,
        destination: TableStore,
        entities: Sequence[str],
        plan: Plan,
        deletions_df: DataFrame,
    ) -> None:
        spark = destination.spark
        self._destination, self._plan = destination, plan
        table_names = [*entities, *map(display_name, plan)]
        self._stored = open_tables(spark, destination.tables(), table_names)
        self._gone = map_parallel(
            spark, lambda name: self._records(name, deletions_df), entities
        )
        self._dead_keys = memoize(self._find_dead_keys)
        self._cleared = map_parallel(
            spark, self._labels, (name for name in plan if plan[name])
        )

    def changes(self) -> DataFrame:
        change_dfs = (
            df.withColumns({"table_name": lit(name), "change": lit(change)})
            for change, by_table in (
                ("deleted", self._gone),
                ("cleared", self._cleared),
            )
            for name, df in by_table.items()
        )
        return union_all(
            [
                create_literal_df(self._destination.spark, [], _CHANGES_SCHEMA),
                *change_dfs,
            ],
            fill=True,
        )

    def rewrite(self, name: str) -> None:
        retained_df = _apply_change_to_ids(
            self._stored[name], self._gone[name], partial(self._surviving, name)
        )
        self._destination.write(name, retained_df)

    def rewrite_display(self, name: str) -> None:
        ids_df = union_all(
            dfs[name].select(ID) for dfs in (self._gone, self._cleared) if name in dfs
        )
        display_df = _apply_change_to_ids(
            self._stored[display_name(name)], ids_df, partial(self._corrected, name)
        )
        self._destination.write(
            display_name(name), display_df, comment=display_comment(name)
        )

    def _corrected(self, name: str, display_df: DataFrame) -> DataFrame:
        display_df = self._surviving(name, display_df)
        if name in self._cleared:
            cleared_df = (
                self._cleared[name]
                .groupBy(ID)
                .agg(collect_set("field").alias("__cleared"))
            )
            projection = {col_name: column(col_name) for col_name in display_df.columns}
            for label, route in self._label_columns(name).items():
                keep_label = ~array_contains("__cleared", route.field).eqNullSafe(True)
                metadata = display_df.schema[label].metadata
                projection[label] = when(keep_label, column(label)).alias(
                    label, metadata=metadata
                )
            display_df = display_df.join(cleared_df, ID, "left").select(
                *projection.values()
            )
        return display_df

    def _records(self, name: str, deletions_df: DataFrame) -> DataFrame:
        table_deletions_df = deletions_df.where(col("table_name") == name)
        matched_df = (
            self._stored[name].select(ID, UPDATED_AT).join(table_deletions_df, ID)
        )
        return materialize(
            matched_df.where(f"({UPDATED_AT} > deleted_at) IS NOT TRUE").select(ID)
        )

    def _find_dead_keys(self, hops: tuple[Hop, ...]) -> DataFrame:
        """Build a lookup that flags keys whose path through ``hops`` reaches a deleted record."""
        first_hop = hops[0]
        dangling_df = self._gone[hops[0].table]
        if hops[1:]:
            next_hop_df = self._stored[first_hop.table].select(
                ID, extract_reference_key(first_hop.column).alias("is_dead")
            )
            next_hop_df = look_up(next_hop_df, {"is_dead": [self._dead_keys(hops[1:])]})
            dangling_df = materialize(
                dangling_df.union(next_hop_df.where("is_dead").select(ID)).distinct()
            )
        return dangling_df.withColumn("is_dead", lit(True))

    def _labels(self, name: str) -> DataFrame:
        """Return ``sys_id, field, old_label`` for each label to clear in the retained rows."""
        routes = self._plan[name]
        label_columns = self._label_columns(name)
        keys_df = self._stored[name].select(
            ID, *(extract_reference_key(r.field).alias(r.field) for r in routes)
        )
        flagged_df = look_up_wide(
            keys_df, {r.field: [self._dead_keys(r.hops)] for r in routes}
        )
        dangling_fields = array_compact(
            array(*(when(column(r.field), r.field) for r in routes))
        )
        dangling_df = materialize(
            flagged_df.select(ID, explode(dangling_fields).alias("field"))
        )
        labels = struct(
            *(
                column(label).alias(route.field)
                for label, route in label_columns.items()
            )
        )
        display_df = self._stored[display_name(name)].select(ID, labels.alias("labels"))
        if not fits_broadcast(dangling_df):
            display_df, _ = Sieve.of(dangling_df, ID).split(display_df)
        cleared_df = self._surviving(name, display_df).join(dangling_df, ID)
        old_labels = (
            when(cleared_df.field == r.field, cleared_df.labels[r.field].cast("string"))
            for r in routes
        )
        return materialize(
            cleared_df.select(
                ID, "field", coalesce(*old_labels).alias("old_label")
            ).dropna()
        )

    def _label_columns(self, name: str) -> dict[str, Route]:
        routes = self._plan[name]
        label_sources = get_label_sources(self._stored[display_name(name)])
        return get_label_columns(
            routes, keep_references=routes[0].field not in label_sources
        )

    def _surviving(self, name: str, df: DataFrame) -> DataFrame:
        return df.join(self._gone[name], ID, "left_anti").select(
            *map(quoted, df.columns)
        )


def _apply_change_to_ids(
    df: DataFrame, ids_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``df``. The transform must only affect records in ``ids_df``."""
    if fits_broadcast(df):
        return transform(df)
    candidates_df, unaffected_df = Sieve.of(ids_df, ID).split(df)
    return transform(candidates_df).unionByName(unaffected_df)
