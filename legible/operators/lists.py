"""Resolve fields containing comma-separated ids, which display tables leave unresolved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    trim,
)

from legible.conventions import ID
from legible.functions.text import column
from legible.operators.lookups import look_up
from legible.operators.routes import build_label_lookup
from legible.operators.versions import get_current_rows


def resolve_list(
    table: DataFrame, field: str, target: DataFrame, label_column: str
) -> DataFrame:
    """Return ``sys_id, entry_count, labelled_count, labels`` for each current record with a list.

    Entries are trimmed and empty ones dropped; order and duplicates are preserved. An entry with
    no label, such as an email address, keeps its original value. Each group only collects the
    entries exploded from a single cell, so its size is bounded by the source row.
    """
    id_lists = get_current_rows(table, column(field).alias("ids")).where(
        "ids IS NOT NULL"
    )
    trimmed = array_remove(transform(split("ids", ","), lambda entry: trim(entry)), "")
    entries = id_lists.select(ID, posexplode_outer(trimmed).alias("place", "entry"))
    labelled = look_up(
        entries.selectExpr("*", "entry AS label"),
        {"label": [build_label_lookup(target, label_column, current=True)]},
    )
    display_entry = struct(
        "place", coalesce(col("label").cast("string"), "entry").alias("text")
    )
    return labelled.groupBy(ID).agg(
        count("entry").cast("int").alias("entry_count"),
        count("label").cast("int").alias("labelled_count"),
        array_join(sort_array(collect_list(display_entry))["text"], ", ").alias(
            "labels"
        ),
    )
