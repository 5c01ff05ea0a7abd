"""Routes: join paths from a reference field to a target column through one or more hops."""

from collections import ChainMap
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from legible.conventions import ID
from legible.frames import Tables, memoize
from legible.functions.references import extract_reference_key
from legible.functions.text import column
from legible.operators.lookups import look_up, look_up_with_duplicates, look_up_wide
from legible.operators.skew import Copies
from legible.operators.versions import get_current_rows, deduplicate_table


class Hop(NamedTuple):
    """A single join step: look up a record in ``table`` by key and read its ``column``."""

    table: str
    column: str


class Route(NamedTuple):
    """A join path from the key in ``field`` through ``hops``. All but the last read a reference."""

    field: str
    hops: tuple[Hop, ...]

    @classmethod
    def direct(cls, field: str, table: str, label_column: str) -> "Route":
        """Build a single-hop route to a column of the field's target table."""
        return cls(field, (Hop(table, label_column),))

    @classmethod
    def dotted(cls, path: str, targets: Mapping[str, str]) -> "Route":
        """Build a route from a dotted path such as ``caller_id.manager.name``.

        ``targets`` maps each reference field in the path to its target table.
        """
        segments = path.split(".")
        if len(segments) < 2:
            raise ValueError(f"the path {path!r} follows no reference")
        if unknown_fields := [field for field in segments[:-1] if field not in targets]:
            raise ValueError(
                f"no target is given for {unknown_fields} in the path {path!r}"
            )
        hops = (
            Hop(targets[field], target_column)
            for field, target_column in pairwise(segments)
        )
        return cls(segments[0], tuple(hops))

    @property
    def target(self) -> str:
        """The table that ``field`` references directly."""
        return self.hops[0].table

    def describe(self) -> str:
        return " > ".join(f"{hop.table}.{hop.column}" for hop in self.hops)


def build_label_lookup(
    target: DataFrame, label_column: str, *, as_key: bool = False, current: bool = False
) -> DataFrame:
    """Project a table to ``(ref_key, label)``, the only columns a lookup join needs.

    Args:
        as_key: Treat ``label_column`` as a reference and use its key as the label.
        current: Use only the latest version of each record, so that keys are unique.
    """
    label = (
        extract_reference_key(label_column) if as_key else column(label_column)
    ).alias("label")
    key = expr(f"CAST({ID} AS STRING) AS ref_key")
    if current:
        return get_current_rows(target, label).select(key, "label")
    return target.select(key, label)


class Targets(ChainMap):
    """Tables with memoized lookups, for jobs that resolve many DataFrames against the same targets.

    Each lookup is built and profiled only once. The tables must not change while in use.
    """

    def __init__(self, tables: Tables) -> None:
        super().__init__(tables)
        self.lookup = memoize(self._lookup)
        self.copies = memoize(Copies.measure)

    @classmethod
    def of(cls, tables: Tables) -> "Targets":
        return tables if isinstance(tables, cls) else cls(tables)

    def _lookup(self, hop: Hop, as_key: bool, current: bool) -> DataFrame:
        return build_label_lookup(
            self.maps[0][hop.table], hop.column, as_key=as_key, current=current
        )


def follow(
    frame: DataFrame, routes: Mapping[str, Route], tables: Tables, *, wide: bool = False
) -> DataFrame:
    """Set each column named in ``routes`` to its resolved value, preserving the value's type.

    Every input row is kept, and a null or dangling key at any hop yields null for that route only.
    Targets are not deduplicated, so each version or duplicate of a record produces an output row.

    Args:
        wide: Whether all columns will be read, making it worthwhile to avoid shuffling stored rows.
    """
    targets = Targets.of(tables)
    lookups = _build_lookups(routes, targets, current=False)
    return look_up_with_duplicates(
        _keyed(frame, routes), lookups, targets.copies, wide=wide
    )


def resolve_records(
    table: DataFrame,
    routes: Mapping[str, Route],
    tables: Tables,
    where: str = "true",
    *,
    wide: bool = False,
) -> DataFrame:
    """Like ``follow``, but use only current source and target rows, giving one row per record.

    Args:
        where: A SQL predicate on the current rows, applied before any join.
        wide: Whether all columns will be read, making extra scans worthwhile to reduce shuffling.
    """
    keyed = _keyed(table, routes)
    lookups = _build_lookups(routes, tables, current=True)
    if wide:
        return look_up_wide(deduplicate_table(keyed).where(where), lookups)
    return look_up(
        get_current_rows(keyed).where(where), lookups, keys_from=keyed.where(where)
    )


def resolve_keys(
    frame: DataFrame, routes: Mapping[str, Route], tables: Tables
) -> DataFrame:
    """Replace the string keys in each column named in ``routes`` with their current values."""
    return look_up(frame, _build_lookups(routes, tables, current=True))


def _keyed(frame: DataFrame, routes: Mapping[str, Route]) -> DataFrame:
    return frame.withColumns(
        {name: extract_reference_key(route.field) for name, route in routes.items()}
    )


def _build_lookups(
    routes: Mapping[str, Route], tables: Tables, current: bool
) -> dict[str, list[DataFrame]]:
    """Build each route's lookups. Fields with the same target share one, so Spark reads it once."""
    get_lookup = Targets.of(tables).lookup
    return {
        name: [
            get_lookup(hop, i < len(route.hops), current)
            for i, hop in enumerate(route.hops, 1)
        ]
        for name, route in routes.items()
    }
