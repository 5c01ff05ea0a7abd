"""Document quality rules, evaluated once and stored as a table of metrics and failure bits.

Scanning the text is the expensive step, so it happens only once. A policy is a bitmask over the
failure bits, so applying another policy or running a rule ablation reads only the metrics table.

Null text is treated as empty and fails the minimum word count. Each row is evaluated independently
on its full text, so duplicate rows and null ids need no special handling. The metrics ignore all
other columns, and ``filter_by_quality`` passes them through unchanged, regardless of their names.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from legible.llm.corpus import WORD_PATTERN, bind, text_or_empty

# The characters that count as symbols.
SYMBOLS = r"[#*$%&|<>]"

WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """A failure predicate on the metrics. Its bit position is persisted and must never change."""

    bit: int
    name: str
    fails_when: str


RULES = (
    QualityRule(0, "too_few_words", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "mostly_repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(
        4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"
    ),
    QualityRule(5, "few_letters", "100 * n_non_letters > 40 * word_chars"),
    QualityRule(6, "mostly_capitals", "100 * n_capitals > 50 * word_chars"),
    QualityRule(7, "some_repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(8, "some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that reject a document. Add a new version instead of editing an existing policy."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - {rule.name for rule in RULES}:
            raise ValueError(f"there are no rules called {sorted(unknown)}")

    @property
    def mask(self) -> int:
        return sum(1 << rule.bit for rule in RULES if rule.name in self.rules)

    def rejects(self) -> Column:
        """Return a predicate that is true for rows failing any of the policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "mostly_repeated_lines",
        "odd_word_length",
        "few_letters",
        "mostly_capitals",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-1", (*STANDARD_POLICY.rules, "some_repeated_phrases", "some_repeated_lines")
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for each row, without a shuffle.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (duplicates of an earlier line), ``n_repeat_words`` (words covered by a
    repeated trigram), ``n_lines``, ``n_non_letters`` and ``n_capitals``.
    Blank lines are not counted.
    """
    return _add_quality_metrics(docs, col("doc_id"))


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version to a metrics table."""
    return metrics_df.withColumns(
        {"kept": ~policy.rejects(), "policy": lit(policy.version)}
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all their original columns."""
    metrics_df = _add_quality_metrics(docs, struct("*").alias("row"))
    return metrics_df.where(~policy.rejects()).select("row.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each rule's marginal impact from a metrics table. Empty input returns no rows.

    Returns ``rule``, ``in_policy``, ``n_failed`` (documents failing the rule), and ``n_decided``
    and ``words_decided`` (document and word counts for those failing no other rule in the
    policy). Removing the rule would keep those documents, and adding it would drop them.
    """
    failure_counts = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(r.name).alias("rule"), lit(1 << r.bit).alias("bit")) for r in RULES
    ]
    fails_rule = expr("failure_bits & bit != 0")
    is_sole_failure = fails_rule & expr(f"failure_bits & {policy.mask} & ~bit = 0")
    return (
        failure_counts.select("*", inline(array(*rules)))
        .groupBy("rule", expr(f"bit & {policy.mask} != 0").alias("in_policy"))
        .agg(
            F.sum(fails_rule.cast("long") * col("documents")).alias("n_failed"),
            F.sum(is_sole_failure.cast("long") * col("documents")).alias("n_decided"),
            F.sum(is_sole_failure.cast("long") * col("words")).alias("words_decided"),
        )
    )


def _add_quality_metrics(docs: DataFrame, passthrough: Column) -> DataFrame:
    # Filters are not pushed down through a generator, so they never recompute the metrics.
    text = text_or_empty()
    words = array(regexp_extract_all(text, lit(WORD_PATTERN), 0))
    metrics_df = docs.select(
        passthrough,
        inline_outer(transform(words, lambda w: _compute_text_metrics(text, w))),
    )
    bits = (shiftleft(expr(rule.fails_when).cast("long"), rule.bit) for rule in RULES)
    return metrics_df.withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits)
    )


def _compute_text_metrics(text: Column, words: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_dup_lines": bind(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": when(
            size(words) > WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_non_letters": regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, using a sort to stay O(n log n) on long texts.

    N-grams are first sorted as 64-bit keys, with a hash in the high half and the start index in
    the low half. Only those that share a hash are then sorted and compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    keys = transform(
        starts, lambda start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _filter_repeated_items(keys, lambda key: shiftright(key, 32))
    repeats = _filter_repeated_items(
        transform(candidates, decode_key), lambda ngram: ngram["text"]
    )
    positions = transform(
        repeats["start"], lambda pos: sequence(pos, pos + WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(positions)))


def _filter_repeated_items(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: (key_fn(item) == key_fn(get(sorted_items, index - 1)))
            | (key_fn(item) == key_fn(get(sorted_items, index + 1))),
        )

    return bind(sort_array(items), filter_adjacent_duplicates)
