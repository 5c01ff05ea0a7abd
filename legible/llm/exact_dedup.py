"""Exact copies, found by progressive refinement: length, then prefix hash, then full hash.

Texts are equal if they are identical once each run of ASCII white space is one space. Each step
looks only at the groups of two or more that the step before left, and hands them on as a bitmap
of fixed size, so finding copies shuffles no text. A bitmap can let a lone text through, which
costs one needless hash; it never holds a copy back.

- A null text counts as empty. Texts of any length are compared whole, by SHA-256.
- Of equal texts, the row with the smallest ``doc_id`` stays. Null ids come last.
- Repeated rows are copies of each other, so exactly one of them can stay.
- No rows give no rows. Other columns may have any name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    expr,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from legible.llm.corpus import (
    WHITESPACE_PATTERN,
    flag_members,
    text_or_empty,
    with_group_totals,
)
from legible.sources.scratch import leaves_only_its_result, materialize

PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """The text with one space for each run of white space. Single spaces are not even matched."""
    return regexp_replace(
        text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))", " "
    )


@leaves_only_its_result
def mark_copies(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carry`` columns."""
    rows = materialize(_flag_duplicate_candidates(docs, struct("doc_id", *carry)))
    alone = rows.where("full_hash IS NULL").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    grouped = with_group_totals(
        rows.where("full_hash IS NOT NULL"),
        ["full_hash"],
        spread_by="doc_id",
        keep_id=(F.min, col("doc_id")),
        group_size=(F.sum, lit(1)),
    )
    repeat = row_number().over(
        Window.partitionBy("full_hash", "doc_id").orderBy("raw_hash")
    )
    grouped = grouped.withColumn("kept", expr("doc_id <=> keep_id") & (repeat == 1))
    carried = (col("row")[name].alias(name) for name in carry)
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", "kept", *carried
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each text, with all its columns.

    Rows that can't have a copy are not shuffled, and each task sends one row of each other text.
    """
    rows = _flag_duplicate_candidates(docs, struct("*"))
    rank = struct(col("doc_id").isNull(), "doc_id", "raw_hash")
    first = (
        rows.where("survives")
        .groupBy("full_hash")
        .agg(min_by("row", rank).alias("row"))
    )
    return rows.where("NOT survives").select("row.*").union(first.select("row.*"))


def _flag_duplicate_candidates(docs: DataFrame, row: Column) -> DataFrame:
    """Say whether each row ``survives`` the cheap steps, and give those that do a ``full_hash``."""
    text = col("normalised")
    measured = docs.select(
        "doc_id",
        row.alias("row"),
        text_or_empty().alias("raw"),
        # As a generator, the text is normalised once however often the steps below refer to it.
        explode_outer(array(normalised(text_or_empty()))).alias("normalised"),
    ).withColumns(
        {
            "length": octet_length(text),
            "prefix_hash": xxhash64(text.substr(1, PREFIX_CHARS)),
        }
    )
    outlines = materialize(measured.select("length", "prefix_hash"))
    of_shared_length = _flag_duplicate_keys(outlines, outlines, "length").where(
        "survives"
    )
    flagged = _flag_duplicate_keys(measured, of_shared_length, "length", "prefix_hash")
    return flagged.select(
        "doc_id",
        "row",
        "survives",
        when(col("survives"), unhex(sha2(text, 256))).alias("full_hash"),
        when(col("survives"), xxhash64("raw")).alias("raw_hash"),
    )


def _flag_duplicate_keys(
    rows: DataFrame, population: DataFrame, *keys: str
) -> DataFrame:
    """Add ``survives``, which is true at least where two rows of the population have the keys."""
    shared = population.groupBy(*keys).count().where("count > 1")
    return flag_members(rows, shared, keys, "survives")
