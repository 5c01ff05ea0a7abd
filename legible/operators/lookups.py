"""Lookup joins that replace keys with their values, used for all label resolution.

A display table needs one left join per reference field. Written naively, each join against a
large target reshuffles the whole wide table, and null or hot keys cause skewed tasks.
``look_up`` returns the same rows as those joins, but chooses a join strategy by size:

* A lookup that fits Spark's broadcast threshold is broadcast, avoiding a shuffle.
* A single large lookup is joined on its key, with null and hot keys salted.
* Multiple large lookups are each joined once, to just the key columns that use them. A single
  aggregation collects each row's values, so wide rows are shuffled once for any number of fields.
* For a small input, such as a streaming micro-batch, large lookups are first semi-joined to the
  input's keys, so they are scanned but not shuffled.

``look_up_with_duplicates`` also handles skew on the lookup side, where a target has many rows for
one id. It is intended for full tables, and only shuffles rows with a non-null key for a large
lookup. Sparsely referenced targets are prefiltered to roughly the referenced records, and hex ids
are shuffled as binary. For wide rows read directly from files, only the keys and lookup values are
shuffled.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    explode_outer,
    expr,
    first,
    lit,
    octet_length,
    posexplode,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StringType

from legible.frames import fits_broadcast, map_parallel, union_all
from legible.functions.text import column, quoted
from legible.operators.positions import POSITION, Scan, can_zip
from legible.operators.sieve import WORDS, Sieve
from legible.operators.skew import (
    Copies,
    Demand,
    Salting,
    has_hash,
    join_with_grid_salting,
)
from legible.sources.scratch import materialize

Routes = Mapping[str, Sequence[DataFrame]]
"""Maps each column to a chain of one or more lookups. A lookup has two columns, key and value, and
its value is the join key for the next lookup. Columns that share a lookup should use the same
DataFrame object."""

_LookupStats = Mapping[DataFrame, Copies]
_DemandByRoute = Mapping[tuple[DataFrame, ...], Demand]

_COMBINATION_ID = "__combination"


def look_up(
    frame: DataFrame, routes: Routes, keys_from: DataFrame | None = None
) -> DataFrame:
    """Replace the keys in the columns named by ``routes`` with their lookup values.

    Follows left join semantics: every row is kept, a null or unmatched key yields null, and a
    duplicate lookup key yields one row per match. Large lookups trigger Spark jobs eagerly.

    Args:
        keys_from: A cheaper source for the initial pass over the keys that large lookups need,
            for when ``frame`` is expensive to compute. Must be a superset of the rows of ``frame``.
    """
    keys = frame if keys_from is None else keys_from
    return _join_lookups(frame, keys, _semi_join_lookups(keys, routes), {})


def look_up_wide(frame: DataFrame, routes: Routes) -> DataFrame:
    """Like ``look_up``, for stored tables. Only shuffles rows with a key for a large lookup."""
    return _join_wide(frame, _semi_join_lookups(frame, routes), {})


def look_up_with_duplicates(
    frame: DataFrame,
    routes: Routes,
    compute_stats: Callable[[DataFrame], Copies] = Copies.measure,
    *,
    wide: bool = False,
) -> DataFrame:
    """Like ``look_up``, for raw targets where duplicates of one record can dominate the table.

    For each key, a join outputs the reference count times the duplicate count, so salting is based
    on that product. Fields whose large lookups have hot keys are resolved separately, hop by hop.

    Args:
        compute_stats: Computes key statistics for a large lookup. Jobs pass a memoized function.
        wide: Whether all columns will be read, making it worthwhile to avoid shuffling stored rows.
    """
    routes = _semi_join_lookups(frame, routes)
    large_lookups = (
        lookup
        for route in routes.values()
        for lookup in route
        if not fits_broadcast(lookup)
    )
    copies = map_parallel(frame.sparkSession, compute_stats, large_lookups)
    skewed_lookups = {lookup for lookup in copies if copies[lookup].crowded}
    unskewed_routes = {
        name: route
        for name, route in routes.items()
        if skewed_lookups.isdisjoint(route)
    }

    frame = (_join_stored if wide else _join_prefiltered)(
        frame, unskewed_routes, copies
    )
    for name in (name for name in routes if name not in unskewed_routes):
        for lookup in routes[name]:
            if lookup in skewed_lookups:
                frame = _join_hot_keys(materialize(frame), name, lookup, copies[lookup])
            else:
                frame = _join_lookups(frame, frame, {name: [lookup]}, copies)
    return frame


def _semi_join_lookups(frame: DataFrame, routes: Routes) -> Routes:
    """Semi-join each large lookup to its probe keys when they are small enough to broadcast."""

    def semi_join_route(route: tuple[DataFrame, ...]) -> list[DataFrame]:
        probe_keys = _get_route_keys(frame, routes, route)
        filtered_lookups = []
        for lookup in route:
            if not fits_broadcast(lookup) and fits_broadcast(probe_keys):
                lookup = materialize(
                    _to_key_value(lookup).join(
                        probe_keys.distinct(), "key", "left_semi"
                    )
                )
            filtered_lookups.append(lookup)
            probe_keys = _to_key_value(lookup).selectExpr("value AS key")
        return filtered_lookups

    large_routes = (
        tuple(route) for route in routes.values() if not all(map(fits_broadcast, route))
    )
    filtered_routes = map_parallel(frame.sparkSession, semi_join_route, large_routes)
    return {
        name: filtered_routes.get(tuple(route), route) for name, route in routes.items()
    }


def _prefilter_lookups(
    frame: DataFrame, routes: Routes, copies: _LookupStats, demands: _DemandByRoute
) -> tuple[Routes, _LookupStats]:
    """Drop most unreferenced rows at scan time from lookups with far more rows than probe keys.

    A filtered lookup inherits the statistics of the original, which serve as upper bounds.

    Args:
        demands: Precomputed counts of the keys in ``frame``, for the routes that have them.
    """

    def prefilter_route(route: tuple[DataFrame, ...]) -> list[DataFrame]:
        probe_keys = _get_route_keys(frame, routes, route)
        filtered_lookups = []
        for hop, lookup in enumerate(route):
            if lookup in copies and _has_text_key(
                "key", probe_keys, _to_key_value(lookup)
            ):
                probe_keys = probe_keys.where("key IS NOT NULL")
                key_count = (
                    demands[route].keys
                    if hop == 0 and route in demands
                    else probe_keys.count()
                )
                if 2 * key_count < min(copies[lookup].rows, 64 * WORDS):
                    lookup, _ = Sieve.of(probe_keys, "key").split(_to_key_value(lookup))
                    if any(downstream in copies for downstream in route[hop + 1 :]):
                        # These rows are read several times as probe keys for another large lookup.
                        lookup = materialize(lookup)
            filtered_lookups.append(lookup)
            probe_keys = _to_key_value(lookup).selectExpr("value AS key")
        return filtered_lookups

    large_routes = (
        tuple(route) for route in routes.values() if not copies.keys().isdisjoint(route)
    )
    filtered_routes = map_parallel(frame.sparkSession, prefilter_route, large_routes)
    pairs = (
        pair
        for route in filtered_routes
        for pair in zip(route, filtered_routes[route], strict=True)
    )
    filtered_stats = {
        filtered: copies[original] for original, filtered in pairs if original in copies
    }
    return {
        name: filtered_routes.get(tuple(route), route) for name, route in routes.items()
    }, filtered_stats


def _get_route_keys(
    frame: DataFrame, routes: Routes, route: tuple[DataFrame, ...]
) -> DataFrame:
    """Union the keys of all columns that use ``route`` into a single ``key`` column."""
    names = (name for name in routes if tuple(routes[name]) == route)
    return union_all(frame.select(column(name).alias("key")) for name in names)


def _has_text_key(key: str, *sides: DataFrame) -> bool:
    """Return whether ``key`` is a string compared bytewise on all sides (no cast or collation)."""
    return all(
        side.select(column(key)).schema[0].dataType == StringType() for side in sides
    )


def _join_lookups(
    frame: DataFrame, keys: DataFrame, routes: Routes, copies: _LookupStats
) -> DataFrame:
    values = {name: f"__value_{i}" for i, name in enumerate(routes)}
    broadcast_fields = [
        name for name, route in routes.items() if all(map(fits_broadcast, route))
    ]
    large_routes = {
        name: tuple(route)
        for name, route in routes.items()
        if name not in broadcast_fields
    }

    joined = frame
    if large_routes:
        join_large = (
            _join_salted if len(large_routes) == 1 else _join_by_key_combination
        )
        joined = join_large(
            frame, keys.select(*map(quoted, large_routes)), large_routes, values, copies
        )
    for name in broadcast_fields:
        joined = _join_small(joined, name, routes[name], values[name])
    return _replace_keys_with_values(joined, frame.columns, values)


def _join_wide(frame: DataFrame, routes: Routes, copies: _LookupStats) -> DataFrame:
    """Like ``_join_lookups``, for a DataFrame that is cheaper to rescan than to shuffle.

    Small lookups are joined first, because labels take less shuffle space than random ids.
    """
    broadcast_routes = {
        name: route for name, route in routes.items() if all(map(fits_broadcast, route))
    }
    large_routes = {
        name: route for name, route in routes.items() if name not in broadcast_routes
    }
    labelled = _join_lookups(frame, frame, broadcast_routes, copies)
    if not large_routes:
        return labelled
    has_key = expr(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in large_routes))
    joined = _join_lookups(
        labelled.where(has_key), frame.where(has_key), large_routes, copies
    )
    return joined.unionByName(
        labelled.where(~has_key).drop(*large_routes), allowMissingColumns=True
    )


def _join_prefiltered(
    frame: DataFrame, routes: Routes, copies: _LookupStats
) -> DataFrame:
    """Prefilter the raw lookups, then join them with ``_join_wide``."""
    return _join_wide(frame, *_prefilter_lookups(frame, routes, copies, {}))


def _join_stored(frame: DataFrame, routes: Routes, copies: _LookupStats) -> DataFrame:
    """Like ``_join_prefiltered``, but zip values onto file-backed rows to avoid shuffling them."""
    broadcast_routes = {
        name: route for name, route in routes.items() if all(map(fits_broadcast, route))
    }
    large_routes = {
        name: tuple(route)
        for name, route in routes.items()
        if name not in broadcast_routes
    }
    fields = {
        route: [name for name in large_routes if large_routes[name] == route]
        for route in large_routes.values()
    }
    is_zippable = large_routes and all(can_zip(route[-1]) for route in fields)
    scan = Scan.of(frame, fields.values()) if is_zippable else None
    if scan is None:
        return _join_prefiltered(frame, routes, copies)
    values = {name: f"__found_{i}" for i, name in enumerate(large_routes)}
    keys_by_route = dict(zip(fields, scan.parts, strict=True))
    demands = dict(zip(fields, Demand.measure(frame, fields.values()), strict=True))
    filtered_routes, filtered_stats = _prefilter_lookups(
        frame, large_routes, copies, demands
    )

    def resolve_route(route: tuple[DataFrame, ...]) -> DataFrame:
        names = fields[route]
        cells = _cells(keys_by_route[route], POSITION, names)
        matched = _look_up_cells(
            cells, filtered_routes[names[0]], demands[route].salting, filtered_stats
        )
        return _pivot_by_field(matched, POSITION, names, values)

    resolved = union_all(
        map_parallel(frame.sparkSession, resolve_route, fields).values(), fill=True
    )
    joined = scan.with_values(resolved)
    for array_column in (
        values[name]
        for name in large_routes
        if not _is_unique(large_routes[name], copies)
    ):
        joined = joined.withColumn(array_column, explode_outer(array_column))
    labelled = _replace_keys_with_values(joined, frame.columns, values)
    return _join_lookups(labelled, labelled, broadcast_routes, copies)


def _replace_keys_with_values(
    joined: DataFrame, names: Iterable[str], values: Mapping[str, str]
) -> DataFrame:
    """Select the named columns, replacing each key column with its value column."""
    return joined.selectExpr(
        *(f"{quoted(values.get(name, name))} AS {quoted(name)}" for name in names)
    )


def _to_key_value(lookup: DataFrame) -> DataFrame:
    return lookup.toDF("key", "value")


def _collapse_route(route: Sequence[DataFrame], copies: _LookupStats) -> DataFrame:
    """Join a route's narrow lookups into one, so that the wide rows are only joined once."""
    first_lookup = _to_key_value(route[0])
    return (
        _join_lookups(first_lookup, first_lookup, {"value": route[1:]}, copies)
        if route[1:]
        else first_lookup
    )


def _get_max_fanout(route: Sequence[DataFrame], copies: _LookupStats) -> int:
    """Return the maximum output rows per input row, counting only lookups with statistics."""
    return math.prod(copies[lookup].most for lookup in route if lookup in copies)


def _has_key_stats(route: Sequence[DataFrame], copies: _LookupStats) -> bool:
    """Return whether every lookup in the route is a large raw lookup with key statistics."""
    return copies.keys() >= set(route)


def _is_unique(route: Sequence[DataFrame], copies: _LookupStats) -> bool:
    """Return whether the route is known to resolve each key to at most one value."""
    return _has_key_stats(route, copies) and _get_max_fanout(route, copies) == 1


def _packed(key: str, *sides: DataFrame) -> Sequence[DataFrame]:
    """Pack 32-digit hex ids into 16 bytes on each join side, as they compress poorly in shuffles.

    Other strings are cast to binary, with an extra byte appended to those of 16 bytes or more so
    that distinct keys never collide.
    """
    if not _has_text_key(key, *sides):
        return sides
    string_key = column(key)
    binary_key = column(key).cast("binary")
    packed_key = (
        when(octet_length(string_key) < 16, binary_key)
        .when(string_key.rlike(r"\A[0-9a-f]{32}\z"), unhex(string_key))
        .otherwise(concat(binary_key, lit(b"\0")))
    )
    return [side.withColumn(key, packed_key) for side in sides]


def _join_small(
    frame: DataFrame, key: str, route: Sequence[DataFrame], value_column: str
) -> DataFrame:
    for hop, lookup in enumerate(route, start=1):
        lookup_key = f"{value_column}_key_{hop}"
        lookup_value = (
            value_column if hop == len(route) else f"{value_column}_hop_{hop}"
        )
        join_condition = expr(f"{quoted(key)} = {lookup_key}")
        frame = frame.join(
            lookup.toDF(lookup_key, lookup_value), join_condition, "left"
        )
        key = lookup_value
    return frame


def _join_salted(
    frame: DataFrame,
    keys: DataFrame,
    routes: Routes,
    values: Mapping[str, str],
    copies: _LookupStats,
) -> DataFrame:
    [(name, route)] = routes.items()
    salting = Salting.measure(keys, [name], _get_max_fanout(route, copies))
    lookup = _collapse_route(route, copies).toDF(name, values[name])
    if not _has_key_stats(route, copies):
        return salting.join(frame, lookup, name, "left")
    frame, lookup = _packed(
        name, salting.spread(frame, name), salting.repeat(lookup, name)
    )
    return frame.join(lookup, salting.on(name), "left")


def _join_by_key_combination(
    frame: DataFrame,
    keys: DataFrame,
    routes: Routes,
    values: Mapping[str, str],
    copies: _LookupStats,
) -> DataFrame:
    """Resolve multiple large routes and join the values back on a hash of each row's keys.

    Unless a route's keys are known to be unique, a field's values are shuffled as one array.
    """
    keys = keys.withColumn(_COMBINATION_ID, _hash_key_combination(routes))
    max_fanouts = {route: _get_max_fanout(route, copies) for route in routes.values()}
    unique_routes = {route for route in max_fanouts if _is_unique(route, copies)}
    salting = Salting.measure(keys, keys.columns, max(max_fanouts.values()))
    # Deduplicate hot key combinations first, because their results are replicated for every salt.
    probe_keys = salting.without_hot_copies(keys, _COMBINATION_ID)

    def resolve_route(route: tuple[DataFrame, ...]) -> DataFrame:
        names = [name for name in routes if routes[name] == route]
        if _has_key_stats(route, copies):
            matched = _look_up_cells(
                _cells(probe_keys, _COMBINATION_ID, names), route, salting, copies
            )
        else:
            cells = _cells(keys, _COMBINATION_ID, names).distinct()
            matched = salting.join(
                cells, _collapse_route(route, copies), "key", "inner"
            )
            matched = _collect_value_lists(matched, _COMBINATION_ID, "place", "key")
        return _pivot_by_field(matched, _COMBINATION_ID, names, values)

    resolved = union_all(
        map_parallel(frame.sparkSession, resolve_route, max_fanouts).values(), fill=True
    )
    aggregated = (
        salting.repeat(resolved, _COMBINATION_ID)
        .groupBy(*salting.on(_COMBINATION_ID))
        .agg(
            *(
                first(values[name], ignorenulls=True).alias(values[name])
                for name in routes
            )
        )
    )
    keyed = frame.withColumn(_COMBINATION_ID, _hash_key_combination(routes))
    salted = salting.spread(keyed, _COMBINATION_ID)
    joined = salted.join(aggregated, salting.on(_COMBINATION_ID), "left")
    for array_column in (
        values[name] for name in routes if routes[name] not in unique_routes
    ):
        joined = joined.withColumn(array_column, explode_outer(array_column))
    return joined


def _cells(keys: DataFrame, id_column: str, names: Sequence[str]) -> DataFrame:
    """Unpivot the named columns to ``<id_column>, place, key``, dropping null keys."""
    cells = posexplode(array(*map(column, names))).alias("place", "key")
    return keys.select(id_column, cells).where("key IS NOT NULL")


def _look_up_cells(
    cells: DataFrame, route: Sequence[DataFrame], salting: Salting, copies: _LookupStats
) -> DataFrame:
    """Inner-join cells to their ``value``, an array of all matches unless the route is unique."""
    lookup = _collapse_route(route, copies)
    join_keys = salting.on("key")
    cells, lookup = _packed(
        "key", salting.spread(cells, "key"), salting.repeat(lookup, "key")
    )
    if not _is_unique(route, copies):
        lookup = _collect_value_lists(lookup.repartition(*join_keys), *join_keys)
    return cells.join(lookup, join_keys)


def _collect_value_lists(frame: DataFrame, *group_columns: str) -> DataFrame:
    """Collect each group's values into an array, preserving nulls."""
    return frame.groupBy(*group_columns).agg(
        collect_list(struct("value")).value.alias("value")
    )


def _pivot_by_field(
    cells: DataFrame, id_column: str, names: Sequence[str], values: Mapping[str, str]
) -> DataFrame:
    """Move each cell's value to the column for its field."""
    value_exprs = (
        f"if(place = {i}, value, NULL) AS {values[name]}"
        for i, name in enumerate(names)
    )
    return cells.selectExpr(id_column, *value_exprs)


def _join_hot_keys(
    frame: DataFrame, name: str, lookup: DataFrame, copies: Copies
) -> DataFrame:
    keyed_lookup = lookup.toDF(name, "__value")
    # Safe to collect: there is one key per hot hash, and the number of hot hashes is capped.
    hot_keys = (
        keyed_lookup.where(has_hash(name, copies.crowded))
        .select(column(name))
        .distinct()
        .collect()
    )
    is_hot = column(name).isin([key for (key,) in hot_keys]).eqNullSafe(True)

    hot_joined = join_with_grid_salting(
        frame.where(is_hot), keyed_lookup.where(is_hot), name
    )
    cold_rows = frame.where(~is_hot)
    cold_lookup = keyed_lookup.where(~is_hot)
    cold_joined = _join_lookups(
        cold_rows, cold_rows, {name: [cold_lookup]}, {cold_lookup: copies}
    )
    return cold_joined.unionByName(
        hot_joined.drop(name).withColumnRenamed("__value", name)
    )


def _hash_key_combination(keys: Iterable[str]) -> Column:
    """Return a 128-bit hash of a row's keys that is deterministic across task retries.

    ``xxhash64`` skips nulls, so a null indicator is hashed along with each key.
    """
    hash_args = ", ".join(f"{quoted(key)}, {quoted(key)} IS NULL" for key in keys)
    hex_digest = " || ".join(
        f"lpad(hex(xxhash64({seed}, {hash_args})), 16, '0')" for seed in (1, 2)
    )
    return expr(f"unhex({hex_digest})")
