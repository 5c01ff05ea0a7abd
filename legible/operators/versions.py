"""Deduplication of exports that contain duplicate rows and outdated record versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from legible.conventions import ID, VERSION
from legible.frames import fits_broadcast
from legible.functions.text import quoted
from legible.operators.sieve import Sieve
from legible.sources.scratch import materialize


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` value for each key.

    Uses an aggregation rather than a window, so duplicates are combined before the shuffle
    and columns unused downstream are pruned.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    agg_exprs = (
        expr(f"max_by({name}, {quoted(order_col)}) AS {name}") for name in value_cols
    )
    return df.groupBy(*keys).agg(*agg_exprs).select(*map(quoted, df.columns))


def get_current_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest version of each record, or all rows if there is no version column.

    Args:
        columns: Columns to select in addition to the ID and version. Defaults to all columns.
            Selecting only a reference's key avoids shuffling its long link string.
    """
    if VERSION not in df.columns:
        return df.select(ID, *columns) if columns else df
    return get_latest_per_key(
        df.select(ID, VERSION, *columns) if columns else df, [ID], VERSION
    )


def deduplicate_table(df: DataFrame) -> DataFrame:
    """Apply ``get_current_rows`` to a stored table, keeping all columns.

    For large tables, only potential duplicates are shuffled. They are deduplicated and
    materialized eagerly, so the result is deterministic and cheap to reread.
    """
    if VERSION not in df.columns:
        return df
    if fits_broadcast(df):
        return materialize(get_current_rows(df))
    candidates_df, unique_df = Sieve.of_repeated(df, ID).split(df)
    has_version = col(VERSION).isNotNull()
    deduplicated_df = materialize(
        get_current_rows(candidates_df.unionByName(unique_df.where(~has_version)))
    )
    return deduplicated_df.unionByName(unique_df.where(has_version))


def require_unique_ids(df: DataFrame) -> None:
    """Raise ``ValueError`` if any ID is duplicated."""
    duplicate = df.groupBy(ID).count().where("count > 1").first()
    if duplicate is not None:
        raise ValueError(f"the id {duplicate[ID]!r} comes {duplicate['count']} times")


def get_newer_rows(incoming_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Return the latest incoming records that are new or supersede those in ``existing_df``.

    ``existing_df`` must have one row per record. Only its ID and version columns are read.
    """
    latest_df = get_current_rows(incoming_df)
    if existing_df is None:
        return latest_df
    is_stale = (col(ID) == col("__id")) & (col(VERSION) <= col("__version"))
    return latest_df.join(
        existing_df.select(ID, VERSION).toDF("__id", "__version"), is_stale, "left_anti"
    )
