"""Access to the table registry, the column dictionary and the table inheritance hierarchy.

Both metadata tables grow with the installation, so they stay distributed. Each method handles a
set of tables in one query plan, so the number of Spark jobs is independent of the table count.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property
from itertools import pairwise
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, inline, lit

from legible.conventions import DICTIONARY, MAX_DEPTH, REGISTRY
from legible.frames import Tables, fits_broadcast, create_literal_df, literal_map
from legible.functions.text import is_in
from legible.sources.scratch import checkpoint

TableSet = Sequence[str] | DataFrame | None
"""Distinct table names: a list, a DataFrame with ``table_name``, or None for all known tables."""


class Metadata:
    """The registry and dictionary tables, with their reference columns flattened.

    Attributes:
        registry: ``registry_id, table_name, parent_id``; one row per registration.
        dictionary: ``declaration_id, declared_on, element, display, field_type, target_table,
            has_target``; one row per declared column.
    """

    def __init__(self, registry_df: DataFrame, dictionary_df: DataFrame) -> None:
        self.spark = registry_df.sparkSession
        self._exported = (registry_df, dictionary_df)
        self._computing_parents = Lock()
        self._walked: dict[str, list[str]] = {}
        self.registry = registry_df.selectExpr(
            "sys_id AS registry_id",
            "name AS table_name",
            "super_class.value AS parent_id",
        )
        self.dictionary = dictionary_df.selectExpr(
            "sys_id AS declaration_id",
            "name AS declared_on",
            "element",
            "display",
            "internal_type.value AS field_type",
            "reference.value AS target_table",
            "reference IS NOT NULL AS has_target",
        )

    @classmethod
    def read(cls, tables: Tables) -> "Metadata":
        return cls(tables[REGISTRY], tables[DICTIONARY])

    def before(self, cutoff: date) -> "Metadata":
        """Return the metadata filtered to rows created strictly before ``cutoff``."""
        is_before_cutoff = col("sys_created_on") < lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        return Metadata(*(df.where(is_before_cutoff) for df in self._exported))

    def known_tables(self) -> DataFrame:
        """Return each distinct, non-empty ``table_name`` in the registry or dictionary."""
        names_df = self.registry.select("table_name").union(
            self.dictionary.select("declared_on")
        )
        return names_df.where("table_name != ''").distinct()

    @property
    def parents(self) -> DataFrame:
        """``table_name, parent_table, registrations, parent_dangles`` for each registered table.

        Duplicate registrations resolve to the row with the smallest ID. Most queries join to
        this DataFrame, so it is computed once. It has no more rows than the registry, and
        is broadcast only if the registry itself fits the broadcast threshold.
        """
        with self._computing_parents:
            return self._parents

    @cached_property
    def _parents(self) -> DataFrame:
        return self._hinted(checkpoint(self._find_parents()))

    def _hinted(self, parents_df: DataFrame) -> DataFrame:
        return broadcast(parents_df) if fits_broadcast(self.registry) else parents_df

    def _find_parents(self) -> DataFrame:
        parent_ids_df = (
            self.registry.where("table_name != ''")
            .groupBy("table_name")
            .agg(expr("min_by(parent_id, registry_id) AS id"), expr("count(*) AS rows"))
        )
        names_df = self.registry.selectExpr("registry_id", "table_name AS parent_name")
        return parent_ids_df.join(
            names_df, expr("id = registry_id"), "left"
        ).selectExpr(
            "table_name",
            "nullif(parent_name, '') AS parent_table",
            "rows AS registrations",
            "coalesce(id != '', false) AND registry_id IS NULL AS parent_dangles",
        )

    def remember(self, table_names: Collection[str]) -> None:
        """Cache the ancestor paths of ``table_names`` so later queries on them skip the registry."""
        tables_df = create_literal_df(self.spark, zip(table_names), "table_name string")
        self._walked.update(
            _add_ancestor_path(
                tables_df, self._hinted(self._find_parents()), MAX_DEPTH
            ).collect()
        )

    def declared_columns(self) -> DataFrame:
        """Return every dictionary row with its table's registration status and parent."""
        declarations_df = self.dictionary.withColumnRenamed("declared_on", "table_name")
        return declarations_df.join(self.parents, "table_name", "left").selectExpr(
            "declaration_id",
            "table_name",
            "element",
            "display",
            "field_type",
            "target_table",
            "registrations IS NOT NULL AS is_registered",
            "parent_table",
        )

    def ancestors(self, tables: TableSet = None, depth: int = MAX_DEPTH) -> DataFrame:
        """Return ``table_name, level, ancestor``, starting with the table itself at level 0.

        Ancestors in a cycle are repeated.
        """
        return self._paths(tables, depth).selectExpr(
            "* EXCEPT (path)", "posexplode(path) AS (level, ancestor)"
        )

    def lineage(self, tables: TableSet = None, depth: int = MAX_DEPTH) -> DataFrame:
        """Return ``table_name, level, declared_on`` for each table and those it inherits from.

        Ancestors in a cycle are deduplicated, keeping the lowest level. Otherwise a table that
        is its own parent would appear to have duplicate declarations.
        """
        return self._paths(tables, depth).selectExpr(
            "* EXCEPT (path)",
            "posexplode(array_distinct(path)) AS (level, declared_on)",
        )

    def declarations(
        self, tables: TableSet = None, depth: int = MAX_DEPTH
    ) -> DataFrame:
        """Join ``lineage`` to the dictionary to get each table's own and inherited declarations."""
        if cached_paths := self._remembered(tables, depth):
            descendants = defaultdict(list)
            for table, path in cached_paths.items():
                for level, ancestor in enumerate(dict.fromkeys(path)):
                    descendants[ancestor].append({"table_name": table, "level": level})
            descendants_map = literal_map(
                descendants, "array<struct<table_name: string, level: int>>"
            )
            declarations_df = self.dictionary.where(is_in("declared_on", descendants))
            return declarations_df.select(
                inline(descendants_map[col("declared_on")]), "*"
            )
        lineage_df = self.lineage(tables, depth)
        if isinstance(tables, Sequence):
            # Safe to broadcast: at most depth + 1 rows per requested table.
            lineage_df = broadcast(lineage_df)
        return lineage_df.join(self.dictionary, "declared_on")

    def narrowed(self, summaries_df: DataFrame, tables: TableSet) -> DataFrame:
        """Filter ``summaries_df`` (one row per ``declared_on``) to ``tables`` and their ancestors.

        Returns the input unchanged if the ancestor paths are not cached.
        """
        if cached_paths := self._remembered(tables, MAX_DEPTH):
            filtered_df = summaries_df.where(
                is_in("declared_on", set().union(*cached_paths.values()))
            )
            return filtered_df.coalesce(1).hint("merge")
        return summaries_df

    def _remembered(self, tables: TableSet, depth: int) -> dict[str, list[str]] | None:
        if not isinstance(tables, Sequence) or not self._walked.keys() >= set(tables):
            return None
        return {table: self._walked[table][: depth + 1] for table in tables}

    def _paths(self, tables: TableSet, depth: int) -> DataFrame:
        if cached_paths := self._remembered(tables, depth):
            # Coalesce these few rows to one partition so joins and aggregations avoid a shuffle.
            schema = "table_name string, path array<string>"
            return create_literal_df(self.spark, cached_paths.items(), schema).coalesce(
                1
            )
        if tables is None:
            tables = self.known_tables()
        elif isinstance(tables, Sequence):
            tables = create_literal_df(self.spark, zip(tables), "table_name string")
        return _add_ancestor_path(tables, self.parents, depth)


def _add_ancestor_path(
    tables_df: DataFrame, parents_df: DataFrame, depth: int
) -> DataFrame:
    """Add a ``path`` array containing the table and up to ``depth`` ancestors, nearest first."""
    edges_df = parents_df.select("table_name", "parent_table")
    level_cols = ["table_name", *(f"ancestor_{level}" for level in range(1, depth + 1))]
    joined_df = tables_df
    for child, parent in pairwise(level_cols):
        # Most paths end early. Fall back to table_name as the join key so null keys are not all
        # shuffled to one task. Spark's skew join optimization handles parents with many children.
        join_condition = (
            f"coalesce({child}, table_name) = below_{parent} AND {child} IS NOT NULL"
        )
        joined_df = joined_df.join(
            edges_df.toDF(f"below_{parent}", parent), expr(join_condition), "left"
        )
    return joined_df.selectExpr(
        *tables_df.columns, f"array_compact(array({', '.join(level_cols)})) AS path"
    )
