"""Incrementally maintain a display table with one row per record.

A label becomes stale when its record gets a new version, or when the referenced record is inserted
or renamed. To detect the latter, each label's reference key is stored as ``<label>_key``.

The stored table is scanned for affected rows, and only those rows are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from legible.conventions import ID
from legible.frames import Tables, create_literal_df, union_all
from legible.functions.references import extract_reference_key
from legible.functions.text import column, quoted
from legible.jobs.deliveries import filter_new_versions
from legible.operators.lookups import look_up
from legible.operators.routes import Hop, Route, resolve_keys, build_label_lookup
from legible.sources.keyed_table import KeyedTable
from legible.sources.scratch import (
    materialize,
    temporary_tables,
    materialize_and_clean_up,
)
from legible.sources.stores import TableStore

LiveTargets = Mapping[str, DataFrame | KeyedTable]
"""Route target tables by name. For a ``KeyedTable``, only the requested rows are read."""

_LABEL_CHANGES_SCHEMA = (
    f"{ID} string, field string, ref_key string, old_label string, new_label string"
)


class LiveDisplay:
    """Maintains the display table for the source table ``name``, stored in ``table``.

    Args:
        routes: Single-hop routes. A self-referencing route is resolved against the display
            table, which must then contain the column that the route reads.
    """

    def __init__(self, name: str, table: KeyedTable, routes: Sequence[Route]) -> None:
        if not routes or any(len(route.hops) != 1 for route in routes):
            raise ValueError(
                "a live display table needs routes, each of exactly one hop"
            )
        self.name = name
        self.table = table
        self.routes = list(routes)

    def merge(
        self,
        incoming_df: DataFrame,
        targets: LiveTargets,
        changed: Tables | None = None,
    ) -> DataFrame:
        """Upsert raw rows and update any labels made stale by them or by ``changed``.

        The merge is idempotent and runs as a single commit.

        Args:
            targets: Current state of the route target tables.
            changed: Rows inserted or updated since the last merge, keyed by target table.

        Returns:
            Label changes for records without a new version, in the ``stale_labels`` schema.
        """
        spark, changed = self.table.spark, dict(changed or {})
        affected_targets = {route.target for route in self.routes} & {
            self.name,
            *changed,
        }
        if self.table.written_rows() is None or not affected_targets:
            with temporary_tables(spark):
                new_df = materialize(
                    filter_new_versions(self.table, self._keyed(incoming_df))
                )
                self.table.upsert(self._labelled([new_df], targets, new_df))
            return create_literal_df(spark, [], _LABEL_CHANGES_SCHEMA)

        def merge_and_update_labels() -> DataFrame:
            new_df = materialize(
                filter_new_versions(self.table, self._keyed(incoming_df))
            )
            stale_df = materialize(
                self._stale(targets, {**changed, self.name: new_df}, new_df)
            )
            affected_df = materialize(self.table.read(among=stale_df))
            self.table.upsert(self._labelled([new_df, affected_df], targets, new_df))
            return stale_df

        return materialize_and_clean_up(spark, merge_and_update_labels)

    def stale_labels(
        self, targets: LiveTargets, changed: Tables | None = None
    ) -> DataFrame:
        """Return ``sys_id, field, ref_key, old_label, new_label`` for each stale label.

        Only ids, keys and labels are read. Records are identified by key, never by label.

        Args:
            changed: Rows that may have been changed or deleted, keyed by target table. If omitted,
                changes are detected by comparing each distinct stored label with its target.
        """
        return materialize_and_clean_up(
            self.table.spark, lambda: self._stale(targets, changed)
        )

    def correct(self, stale_df: DataFrame, targets: LiveTargets) -> None:
        """Rewrite only the records returned by ``stale_labels``."""
        with temporary_tables(self.table.spark):
            self.table.upsert(
                self._labelled([materialize(self.table.read(among=stale_df))], targets)
            )

    def _keyed(self, raw_df: DataFrame) -> DataFrame:
        """Convert raw rows to the stored schema, with reference keys and null labels."""
        keys = {
            _key(route.field): extract_reference_key(route.field)
            for route in self.routes
        }
        labels = {route.field: lit(None).cast("string") for route in self.routes}
        return raw_df.withColumns(keys | labels)

    def _labelled(
        self,
        dfs: Sequence[DataFrame],
        targets: LiveTargets,
        new_df: DataFrame | None = None,
    ) -> DataFrame:
        keys = {route.field: column(_key(route.field)) for route in self.routes}
        keyed_df = union_all(df.withColumns(keys) for df in dfs)
        target_dfs = {}
        for target in {route.target for route in self.routes}:
            ref_keys = array(
                *(keys[route.field] for route in self.routes if route.target == target)
            )
            ids_df = keyed_df.select(explode(ref_keys).alias(ID))
            target_dfs[target] = self._target_rows(target, ids_df, targets, new_df)
        return resolve_keys(
            keyed_df, {route.field: route for route in self.routes}, target_dfs
        )

    def _target_rows(
        self,
        name: str,
        ids_df: DataFrame,
        targets: LiveTargets,
        new_df: DataFrame | None,
    ) -> DataFrame:
        """Return target rows covering at least ``ids_df``, as if ``new_df`` were already merged."""
        target = self.table if name == self.name else targets[name]
        if isinstance(target, DataFrame):
            return target
        label_columns = (
            route.hops[0].column for route in self.routes if route.target == name
        )
        columns = list(map(quoted, {ID, *label_columns}))
        updates_df = (
            new_df.select(*columns)
            if target is self.table and new_df is not None
            else None
        )
        if updates_df is not None and target.written_rows() is None:
            return updates_df
        target_df = target.read(among=materialize(ids_df.distinct())).select(*columns)
        if updates_df is not None:
            target_df = target_df.join(updates_df, ID, "left_anti").unionByName(
                updates_df
            )
        return materialize(target_df)

    def _stale(
        self,
        targets: LiveTargets,
        changed: Tables | None,
        new_df: DataFrame | None = None,
    ) -> DataFrame:
        """Find stale labels. Superseded rows only add candidates, so they are filtered out last."""
        written_df = self.table.written_rows()
        label_lookups = {}
        for hop in dict.fromkeys(route.hops[0] for route in self.routes):
            if changed is None:
                old_labels_df = (
                    self._cells(written_df, hop)
                    .select("ref_key", "old_label")
                    .distinct()
                )
                compared_df = self._with_new_labels(old_labels_df, hop, targets, new_df)
                renamed_df = compared_df.where(
                    "old_label IS DISTINCT FROM new_label"
                ).drop("old_label")
                label_lookups[hop] = materialize(renamed_df.distinct())
            elif hop.table in changed:
                keys_df = changed[hop.table].selectExpr(f"{ID} AS ref_key").distinct()
                label_lookups[hop] = materialize(
                    self._with_new_labels(keys_df, hop, targets, new_df)
                )
        if not label_lookups:
            return create_literal_df(self.table.spark, [], _LABEL_CHANGES_SCHEMA)
        candidates_df = self._differing(written_df, label_lookups).select(ID)
        if new_df is not None:
            candidates_df = candidates_df.join(new_df, ID, "left_anti")
        return self._differing(
            self.table.read(among=materialize(candidates_df)), label_lookups
        )

    def _with_new_labels(
        self,
        keys_df: DataFrame,
        hop: Hop,
        targets: LiveTargets,
        new_df: DataFrame | None,
    ) -> DataFrame:
        keys_df = materialize(keys_df)
        target_df = self._target_rows(
            hop.table, keys_df.selectExpr(f"ref_key AS {ID}"), targets, new_df
        )
        lookup_df = build_label_lookup(target_df, hop.column, current=True).selectExpr(
            "ref_key", "string(label)"
        )
        return look_up(
            keys_df.withColumn("new_label", col("ref_key")), {"new_label": [lookup_df]}
        )

    def _differing(
        self, df: DataFrame, label_lookups: Mapping[Hop, DataFrame]
    ) -> DataFrame:
        """Return the labels in ``df`` whose key maps to a different label in ``label_lookups``."""
        compared_df = union_all(
            look_up(
                self._cells(df, hop).selectExpr("*", "ref_key AS record"),
                {"record": [lookup_df.selectExpr("ref_key", "struct(new_label)")]},
            )
            for hop, lookup_df in label_lookups.items()
        )
        is_stale = "record IS NOT NULL AND old_label IS DISTINCT FROM record.new_label"
        return compared_df.where(is_stale).selectExpr(
            "* EXCEPT (record)", "record.new_label"
        )

    def _cells(self, df: DataFrame, hop: Hop) -> DataFrame:
        label_structs = (
            _build_label_struct(route.field)
            for route in self.routes
            if route.hops[0] == hop
        )
        return df.select(ID, inline(array(*label_structs))).where("ref_key IS NOT NULL")


def propagate_labels(
    display: LiveDisplay,
    targets: LiveTargets,
    logs: TableStore,
    changed: Tables | None = None,
) -> DataFrame:
    """Update stale labels from ``targets`` and return the change log.

    The log overwrites ``<table>_label_changes``. It is written before the labels are updated, so
    every applied change is logged. See ``stale_labels`` for the ``changed`` argument.
    """
    with temporary_tables(logs.spark):
        stale_df = display.stale_labels(targets, changed)
        changes_df = logs.write(f"{display.name}_label_changes", stale_df)
    display.correct(changes_df, targets)
    return changes_df


def _key(field: str) -> str:
    return f"{field}_key"


def _build_label_struct(field: str) -> Column:
    return struct(
        lit(field).alias("field"),
        column(_key(field)).alias("ref_key"),
        column(field).cast("string").alias("old_label"),
    )
