"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

If two sets share ``a`` shingles, the first ``m`` of those are among the first ``size - a + m`` of
each set. ``m`` is chosen per document by estimated cost (see ``shingles``). A document is verified
only against smaller documents that have ``m`` matches with it in these prefixes and that pass the
size and signature filters.

Duplicate groups are never expanded into pairs. Identical sets are deduplicated first. Each document
is then compared with one pivot from its prefix shingles, which connects most near-duplicates.
Finally, the exact join compares only pairs in different components, so no connectivity is lost.

- Text is split on ASCII whitespace, with A to Z lowercased. Texts are compared in full.
- Null text, or text without words, has an empty set and matches nothing.
- Every row is compared by its own text, even if its id is null or duplicated. A null id is used as
  the component id only if the component has no other id.
- Empty input produces empty output. Other columns may have any name.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    min_by,
    mode,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from legible.frames import create_literal_df
from legible.llm.components import connected_components
from legible.llm.corpus import (
    flag_members,
    releasing_shuffles,
    get_shuffle_partitions,
    text_or_empty,
    with_group_totals,
)
from legible.llm.shingles import (
    MAX_MATCHES,
    SIGNATURE_WORDS,
    SimilarityConfig,
    build_shingle_profiles,
)
from legible.sources.scratch import (
    materialize,
    materialize_with_counts,
    materialize_and_clean_up,
)

DOCUMENTS_PER_SPLIT = 256
"""Shingles that occur in more documents than this are salted across several tasks."""

COMPARISONS_PER_TASK = 1_000_000
COMPARISONS_PER_POSTING = 100
"""Pivot rounds continue while the exact join would exceed both budgets and pivots still help."""

_SORT_KEY_SQL = "struct(doc_id IS NULL, doc_id, text_hash, node)"
_SET_COLUMNS = [
    "node",
    "doc_id",
    "size",
    "unshared",
    "prefix",
    "frequencies",
    "matches",
    "signature",
]


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component of similar documents.
    """
    return _run_similarity_join(docs, config, _assign_groups).drop(
        "text_hash", "is_first"
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs as ``doc_id``, ``other_id`` and their ``jaccard`` similarity.

    Documents with identical sets are represented by the smallest id, and each of the others is paired
    only with it. Pairs of representatives are listed once, with the larger set first. Unlike
    ``find_similar_groups``, the output grows quadratically with the size of a near-duplicate group.
    """

    def build_pairs(profiles: DataFrame, distinct: DataFrame, join: _Join) -> DataFrame:
        ids = distinct.select("node", "doc_id")
        edges = join.links().join(ids.toDF("one", "doc_id"), "one")
        edges = edges.join(ids.toDF("other", "other_id"), "other")
        duplicates = _propagate_to_duplicates(
            profiles, distinct, "node AS original", "doc_id AS other_id"
        )
        return edges.select("doc_id", "other_id", "jaccard").union(
            duplicates.where("node != original").selectExpr("doc_id", "other_id", "1D")
        )

    return _run_similarity_join(docs, config, build_pairs)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns."""
    key = struct(
        col("doc_id").cast("long"), xxhash64(text_or_empty()).alias("text_hash")
    )
    rows = docs.select(key.alias("key"), struct("*").alias("row"))
    keep_flags = (
        _run_similarity_join(docs, config, _assign_groups)
        .where("component_size > 1")
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(bool_or("is_first").alias("stays"))
    )
    rows = flag_members(rows, keep_flags, ["key"], "in_group")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("stays"))
    ranked = (
        rows.where("in_group")
        .join(keep_flags, "key", "left")
        .withColumn("repeat", row_number)
    )
    deduplicated = ranked.where("stays IS NULL OR stays AND repeat = 1")
    return (
        rows.where("NOT in_group").select("row.*").union(deduplicated.select("row.*"))
    )


def _run_similarity_join(
    docs: DataFrame,
    config: SimilarityConfig,
    result: Callable[[DataFrame, DataFrame, "_Join"], DataFrame],
) -> DataFrame:
    """Call ``result`` with the profiles, their distinct sets and the join, and materialize its output."""

    def build_result() -> DataFrame:
        profiles = materialize(build_shingle_profiles(docs, config))
        candidates = profiles.where("digest IS NOT NULL")
        representative = min_by(struct(*_SET_COLUMNS), expr(_SORT_KEY_SQL)).alias(
            "first"
        )
        distinct = materialize(
            candidates.groupBy("digest").agg(representative).select("digest", "first.*")
        )
        return result(profiles, distinct, _Join(distinct, candidates, config))

    with releasing_shuffles(docs.sparkSession):
        return materialize_and_clean_up(docs.sparkSession, build_result)


def _with_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _build_salt_columns(frequency: Column, rows: DataFrame) -> tuple[Column, Column]:
    """Return salt columns for a key of this frequency: one hashed from the node, one exploding all salts."""
    required_salts = ceil(frequency / DOCUMENTS_PER_SPLIT).cast("int")
    num_salts = least(required_salts, lit(get_shuffle_partitions(rows)))
    row_salt = pmod(F.hash("node"), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return row_salt.alias("split"), all_salts.alias("split")


def _propagate_to_duplicates(
    profiles: DataFrame, distinct: DataFrame, *columns: str
) -> DataFrame:
    """Join the given columns of each distinct set onto every row that has that set."""
    row_salt, all_salts = _build_salt_columns(col("frequencies")[0], profiles)
    salted = profiles.select("digest", row_salt, "doc_id", "text_hash", "size", "node")
    return salted.join(
        distinct.select("digest", all_salts, *map(expr, columns)), ["digest", "split"]
    )


def _assign_groups(
    profiles: DataFrame, distinct: DataFrame, join: "_Join"
) -> DataFrame:
    assignments = _propagate_to_duplicates(
        profiles, _with_components(distinct, join.components()), "component"
    )
    with_totals = with_group_totals(
        assignments,
        ["component"],
        "node",
        first=(F.min, expr(_SORT_KEY_SQL)),
        members=(F.sum, lit(1)),
    )
    base_cols = ["doc_id", "text_hash", "size AS n_shingles"]
    return with_totals.selectExpr(
        *base_cols,
        "first.doc_id AS component_id",
        "members AS component_size",
        "first.node = node AS is_first",
    ).union(
        profiles.where("digest IS NULL").selectExpr(*base_cols, "doc_id", "1", "true")
    )


def _join_shared_postings(postings: DataFrame, shingles: DataFrame) -> DataFrame:
    row_salt, all_salts = _build_salt_columns(col("frequency"), shingles)
    salted_shingles = shingles.select("shingle", all_salts, "majority", "pivot")
    return postings.select("*", row_salt).join(salted_shingles, ["shingle", "split"])


class _Join:
    """Similarity self-join on the ``distinct`` sets. ``profiles`` must include their shared shingles."""

    def __init__(
        self, distinct: DataFrame, profiles: DataFrame, config: SimilarityConfig
    ) -> None:
        self._distinct = distinct
        self._profiles = profiles.select("node", "size", "shared")
        self._ratio = config.ratio

    def components(self) -> DataFrame:
        """Return ``(node, component)`` for every node except the smallest in each component."""
        components = self._nothing_found()
        shingles, num_postings, remaining_pairs = self._contested(components, attempt=0)
        comparison_budget = max(
            COMPARISONS_PER_TASK * get_shuffle_partitions(components),
            COMPARISONS_PER_POSTING * num_postings,
        )
        for attempt in count(1):
            if not remaining_pairs:
                return components
            components = self._extend(
                components, self._pivot_pairs(components, shingles)
            )
            prev_pairs = remaining_pairs
            shingles, _, remaining_pairs = self._contested(components, attempt)
            if (
                0 < remaining_pairs <= comparison_budget
                or attempt > 1
                and remaining_pairs > prev_pairs / 2
            ):
                return self._extend(
                    components, self._candidate_pairs(components, shingles)
                )

    def links(self) -> DataFrame:
        """Return ``(one, other, jaccard)`` for every pair of similar nodes."""
        components = self._nothing_found()
        return self._verified(
            self._candidate_pairs(components, self._contested(components, attempt=0)[0])
        )

    def _nothing_found(self) -> DataFrame:
        return create_literal_df(
            self._distinct.sparkSession, [], "node long, component long"
        )

    def _postings(self, components: DataFrame) -> DataFrame:
        exploded_prefix = posexplode("prefix").alias("place", "shingle")
        return (
            _with_components(self._distinct, components)
            .select("*", exploded_prefix)
            .selectExpr(
                *(
                    "shingle",
                    "frequencies[place] AS frequency",
                    "unshared + place AS position",
                ),
                *("node", "component", "size", "matches", "signature"),
            )
        )

    def _contested(
        self, components: DataFrame, attempt: int
    ) -> tuple[DataFrame, int, int]:
        """Return the shingles spanning several components, their posting count and the remaining pair count.

        Only a pair with a posting outside a shingle's ``majority`` component can add an edge. On the
        first attempt, the ``pivot`` is the document where the shingle ranks earliest: it has the fewest
        rarer shingles, so it is close to the center of its near-duplicate group.
        """
        pivot_rank = (
            xxhash64("node", lit(attempt)) if attempt else expr("position / size")
        )
        pivot = struct(
            pivot_rank.alias("merit"), "node", "size", "position", "component"
        )
        shingles = (
            self._postings(components)
            .groupBy("shingle", "frequency", "component")
            .agg(F.count("*").alias("count"), F.min(pivot).alias("pivot"))
            .groupBy("shingle", "frequency")
            .agg(
                F.sum("count").alias("total"),
                (F.sum("count") - F.max("count")).alias("minority"),
                F.max(struct("count", "component"))["component"].alias("majority"),
                F.min("pivot").alias("pivot"),
            )
            .where("minority > 0")
        )
        materialized, counts = materialize_with_counts(
            shingles, postings="sum(total)", pairs="sum(double(total) * minority)"
        )
        return materialized, counts["postings"] or 0, counts["pairs"] or 0

    def _pivot_pairs(self, components: DataFrame, shingles: DataFrame) -> DataFrame:
        """Pair each document with the most common pivot among its prefix shingles."""
        posting = struct("node", "component", "size", "position", "matches")
        return (
            _join_shared_postings(self._postings(components), shingles)
            .select(posting.alias("x"), col("pivot").alias("y"))
            .where(self._prefixes_match())
            .groupBy(col("x.node").alias("one"))
            .agg(mode("y.node", deterministic=True).alias("other"))
        )

    def _candidate_pairs(self, components: DataFrame, shingles: DataFrame) -> DataFrame:
        """Return all cross-component pairs with as many prefix matches as the larger set requires."""
        # Few shingles still span components after the pivot rounds, so most postings skip the shuffle.
        flagged = flag_members(
            self._postings(components), shingles, ["shingle"], "likely"
        )
        postings = materialize(
            _join_shared_postings(flagged.where("likely"), shingles).drop("pivot")
        )
        posting = struct(
            "node", "component", "size", "position", "matches", "signature"
        )
        in_majority = expr("component = majority")
        # Majority postings join only to the minority side; minority postings join to both sides.
        probe_sides = when(in_majority, lit([False])).otherwise(lit([False, True]))
        probes = postings.select(
            "shingle", "split", explode(probe_sides).alias("side"), posting.alias("x")
        )
        _, all_salts = _build_salt_columns(col("frequency"), postings)
        index = postings.where(
            f"position < size - {self._overlap('2 * size')} + {MAX_MATCHES}"
        )
        index = index.select(
            "shingle", all_salts, in_majority.alias("side"), posting.alias("y")
        )
        return (
            probes.join(index, ["shingle", "split", "side"])
            .where("y.size < x.size OR y.size = x.size AND y.node < x.node")
            .where(self._prefixes_match() & self._signatures_match())
            .groupBy(
                col("x.node").alias("one"), col("y.node").alias("other"), "x.matches"
            )
            .count()
            .where("count >= matches")
            .select("one", "other")
        )

    def _prefixes_match(self) -> Column:
        """Build the size and prefix filters for postings ``x`` and ``y`` from different components."""
        min_overlap = self._overlap("x.size + y.size")
        return expr(
            f"""x.component != y.component AND {min_overlap} <= least(x.size, y.size)
                AND x.position < x.size - {min_overlap} + x.matches
                AND y.position < y.size - {min_overlap} + x.matches"""
        )

    def _signatures_match(self) -> Column:
        hamming_terms = (
            f"bit_count(x.signature[{n}] ^ y.signature[{n}])"
            for n in range(SIGNATURE_WORDS)
        )
        total_size = "x.size + y.size"
        return expr(
            f"{' + '.join(hamming_terms)} <= {total_size} - 2 * {self._overlap(total_size)}"
        )

    def _overlap(self, total_size: str) -> str:
        """Return SQL for the minimum overlap two sets need to reach the similarity threshold."""
        numerator = self._ratio.numerator
        denominator = self._ratio.numerator + self._ratio.denominator
        return f"(({numerator} * ({total_size}) + {denominator - 1}) DIV {denominator})"

    def _extend(self, components: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(
            components.union(self._verified(pairs).select("one", "other"))
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose full shingle sets meet the similarity threshold."""
        pairs = materialize(pairs)
        pair_nodes = pairs.select(explode(array("one", "other")).alias("node"))
        sets = flag_members(self._profiles, pair_nodes, ["node"], "is_needed").where(
            "is_needed"
        )
        sets = sets.select("node", struct("size", "shared"))
        return (
            pairs.join(sets.toDF("one", "x"), "one")
            .join(sets.toDF("other", "y"), "other")
            .withColumn("common", size(array_intersect("x.shared", "y.shared")))
            .where(f"common >= {self._overlap('x.size + y.size')}")
            .selectExpr(
                "one", "other", "common / (x.size + y.size - common) AS jaccard"
            )
        )
