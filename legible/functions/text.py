"""Column expressions for identifiers and strings that come from source data."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    try_divide,
    upper,
)


def quoted(name: str) -> str:
    """Quote a Spark SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this name, escaping any special characters."""
    return col(quoted(name))


def is_blank(name: str) -> Column:
    """Return whether the column is null, empty or only ASCII whitespace. Never returns null."""
    text = column(name)
    return text.isNull() | ~text.rlike(r"\S")


def is_in(name: str, values: Iterable[str]) -> Column:
    """Return whether the column's value is in ``values``, which may be empty."""
    return column(name).isin(sorted(values))


def words(text: Column) -> Column:
    """Return the distinct case-folded alphanumeric tokens, or an empty array for null text."""
    casefolded = lower(upper(coalesce(text, lit(""))))
    return array_distinct(regexp_extract_all(casefolded, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio as a percentage, or 100 if the denominator is zero or an input is null."""
    return coalesce(try_divide(numerator, denominator) * 100, lit(100.0))
