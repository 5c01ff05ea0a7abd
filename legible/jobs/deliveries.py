"""Incrementally update an ingested table by merging deliveries instead of reloading it in full."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, date_trunc, lit, xxhash64

from legible.conventions import EXPORTED_AT, ID, VERSION
from legible.operators.versions import get_newer_rows
from legible.sources.keyed_table import KeyedTable, Progress
from legible.sources.scratch import materialize, temporary_tables

MergeFn = Callable[[KeyedTable, DataFrame, Progress], None]
"""A function that merges a delivery into a table and records progress in a single commit."""


def merge_delivery(
    table: KeyedTable, delivery: DataFrame, progress: Progress = None
) -> None:
    """Upsert a delivery, inserting new records and updating those with a higher incoming version.

    Duplicates and late-arriving older versions are ignored, and nothing is deleted. The merge is
    therefore idempotent and independent of how the input is batched or ordered.
    """
    with temporary_tables(table.spark):
        table.upsert(filter_new_versions(table, delivery), progress)


def filter_new_versions(table: KeyedTable, delivery: DataFrame) -> DataFrame:
    """Return the delivery rows to insert or update. Shuffle size scales with the delivery."""
    if table.written_rows() is None:
        return get_newer_rows(delivery, None)
    # Materialize the ids for an accurate size estimate, even when filtered from a large file.
    return get_newer_rows(
        delivery, table.read(among=materialize(delivery.select(ID).distinct()))
    )


def merge_by_period(
    table: KeyedTable,
    export_df: DataFrame,
    period: str = "quarter",
    merge: MergeFn = merge_delivery,
) -> int:
    """Merge an export as one delivery per calendar period of its export time, oldest first.

    Each delivery checkpoints its period with a row count and checksum. Later calls skip a period
    only if both still match, so they resume after an interruption and also pick up rows added to
    any period. Returns the number of deliveries merged.

    Args:
        period: A ``date_trunc`` unit, such as 'day', 'month' or 'quarter'.
    """
    period_start = coalesce(
        date_trunc(period, EXPORTED_AT).cast("string"), lit("undated")
    )
    checksum = F.sum(xxhash64(ID, VERSION).cast("decimal(38, 0)"))
    fingerprints = (
        export_df.groupBy(period_start)
        .agg(concat_ws(":", count("*"), checksum))
        .collect()
    )
    checkpoint = table.progress()
    completed = dict(checkpoint) if isinstance(checkpoint, dict) else {}
    pending = sorted(
        (key, fingerprint)
        for key, fingerprint in fingerprints
        if completed.get(key) != fingerprint
    )
    for key, fingerprint in pending:
        completed[key] = fingerprint
        merge(table, export_df.where(period_start == key), completed)
    if table.written_rows() is None:
        merge(table, export_df, completed)
    return len(pending)
