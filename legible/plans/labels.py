"""Selection of each table's label column, using only metadata.

A table's *scope* is the table and its direct parent. The label is the column in that scope with
the dictionary's display flag set, falling back to a conventional column such as ``name``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from legible.conventions import FALLBACK_LABEL_COLUMNS, MAX_DEPTH, SCOPE_DEPTH
from legible.functions.text import is_blank
from legible.operators.lookups import look_up
from legible.plans.metadata import Metadata, TableSet


def get_flagged_fields(metadata: Metadata, tables: TableSet = None) -> DataFrame:
    """Return the flagged declarations in each table's scope, with the flag count per table."""
    flagged_df = metadata.declarations(tables, SCOPE_DEPTH).where("display")
    fields_df = flagged_df.selectExpr(
        "table_name",
        "declaration_id",
        "declared_on",
        "element",
        "table_name AS flag_count",
    )
    return look_up(
        fields_df, {"flag_count": [flagged_df.groupBy("table_name").count()]}
    )


def get_distinct_elements(metadata: Metadata, tables: TableSet = None) -> DataFrame:
    """Return ``table_name, element, declared_on`` for each in-scope column's nearest declaration."""
    return (
        metadata.declarations(tables, SCOPE_DEPTH)
        .where(~is_blank("element"))
        .groupBy("table_name", "element")
        .agg(min_by("declared_on", "level").alias("declared_on"))
    )


def get_fallback_fields(
    metadata: Metadata,
    tables: TableSet = None,
    fallback_names: Sequence[str] = FALLBACK_LABEL_COLUMNS,
) -> DataFrame:
    """Return ``table_name, element, declared_on`` for the first fallback column in scope.

    Name order takes precedence over inheritance level: a parent's ``name`` is preferred to the
    table's own ``number``. If nothing matches, ``element`` and ``declared_on`` are null.
    """
    scope_df = metadata.lineage(tables, SCOPE_DEPTH)
    best_df = _select_best_candidates(
        scope_df, _aggregate_label_candidates(metadata.dictionary, fallback_names)
    )
    return best_df.select("table_name", "fallback.element", "fallback.declared_on")


def choose_label_columns(
    metadata: Metadata,
    tables: TableSet = None,
    fallback_names: Sequence[str] = FALLBACK_LABEL_COLUMNS,
) -> DataFrame:
    """Select the label column for each table.

    Tables with multiple flagged columns in scope are ambiguous and are omitted.

    Returns:
        Columns ``table_name, is_flagged, element, declared_on, target_table``. ``element`` is
        null if there is no flagged or fallback column. ``target_table`` is the flagged column's
        reference target according to the dictionary.
    """
    scope_df = metadata.lineage(tables, SCOPE_DEPTH)
    candidates_df = metadata.narrowed(
        _aggregate_label_candidates(metadata.dictionary, fallback_names), tables
    )
    return (
        _select_best_candidates(scope_df, candidates_df)
        .where("flag_count <= 1")
        .selectExpr(
            "table_name",
            "flag_count = 1 AS is_flagged",
            "coalesce(flagged, fallback).element AS element",
            "coalesce(flagged, fallback).declared_on AS declared_on",
            "flagged.target_table",
        )
    )


def choose_labels_by_nearest_flag(
    metadata: Metadata,
    tables: TableSet = None,
    fallback_names: Sequence[str] = FALLBACK_LABEL_COLUMNS,
) -> DataFrame:
    """Select labels leniently: search all ancestors, prefer the nearest flag, keep every table."""
    named_df = metadata.dictionary.where(~is_blank("element"))
    best_df = _select_best_candidates(
        metadata.lineage(tables, MAX_DEPTH),
        _aggregate_label_candidates(named_df, fallback_names),
    )
    chosen_by = (
        when(col("flagged").isNotNull(), "flag")
        .when(col("fallback").isNotNull(), "fallback")
        .otherwise("none")
    )
    return best_df.withColumn("winner", coalesce("flagged", "fallback")).select(
        "table_name",
        chosen_by.alias("chosen_by"),
        "winner.element",
        "winner.declared_on",
        "winner.level",
    )


def find_label_changes(
    previous: Metadata,
    current: Metadata,
    fallback_names: Sequence[str] = FALLBACK_LABEL_COLUMNS,
) -> DataFrame:
    """Return tables whose label column was added, dropped or changed between metadata snapshots."""
    old_df = choose_label_columns(previous, None, fallback_names)
    new_df = choose_label_columns(current, None, fallback_names)
    joined_df = old_df.selectExpr(
        "table_name", "element AS old_element", "true AS was_mapped"
    ).join(
        new_df.selectExpr("table_name", "element AS new_element", "true AS is_mapped"),
        "table_name",
        "full",
    )
    change_type = (
        when(col("was_mapped").isNull(), "added")
        .when(col("is_mapped").isNull(), "dropped")
        .when(expr("old_element IS DISTINCT FROM new_element"), "changed")
    )
    changes_df = joined_df.select(
        "table_name", change_type.alias("change"), "old_element", "new_element"
    )
    return changes_df.where("change IS NOT NULL")


def _aggregate_label_candidates(
    dictionary_df: DataFrame, fallback_names: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per declaring table, so a parent's columns don't fan out per child."""
    fallback_array = lit(list(fallback_names)).cast("array<string>")
    return (
        dictionary_df.withColumn("rank", array_position(fallback_array, col("element")))
        .where("display OR rank > 0")
        .groupBy("declared_on")
        .agg(
            struct(
                expr("count_if(display) AS flags"),
                expr(
                    "min(struct(element, target_table)) FILTER (WHERE display) AS flagged"
                ),
                expr("min(struct(rank, element)) FILTER (WHERE rank > 0) AS fallback"),
            )
        )
    )


def _select_best_candidates(
    lineage_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return each table's ``flag_count`` and top-ranked ``flagged`` and ``fallback`` candidates."""
    joined_df = look_up(
        lineage_df.selectExpr("*", "declared_on AS offer"), {"offer": [candidates_df]}
    )
    flagged_expr = """struct(0L AS rank, level, declared_on, offer.flagged.element,
                        offer.flagged.target_table)"""
    fallback_expr = """struct(offer.fallback.rank, level, declared_on, offer.fallback.element,
                         CAST(NULL AS STRING) AS target_table)"""
    return joined_df.groupBy("table_name").agg(
        expr("coalesce(sum(offer.flags), 0) AS flag_count"),
        expr(
            f"min({flagged_expr}) FILTER (WHERE offer.flagged IS NOT NULL) AS flagged"
        ),
        expr(
            f"min({fallback_expr}) FILTER (WHERE offer.fallback IS NOT NULL) AS fallback"
        ),
    )
