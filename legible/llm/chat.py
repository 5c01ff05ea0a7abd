"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

Chat services often log a snapshot of the whole conversation after every turn, which overrepresents
early turns in training. Each turn gets a rolling hash of the conversation up to that turn. A
conversation whose final hash matches a proper prefix of another is a snapshot of it, and is
removed by an anti-join. Only hashes are compared; text is shuffled once, for rendering.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.

- Null text is treated as empty, and a null role as ``unknown``. Null IDs form one conversation.
- Only the order of turn numbers matters, not their values. Null turn numbers sort last.
- Duplicate rows count once. Distinct turns with the same number are all kept, ordered by hash.
- Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from legible.sources.scratch import leaves_only_its_result, materialize

TURNS_PER_PART = 1024
"""Turn numbers are partitioned into ranges of this size, so no task needs a whole conversation."""

_PART_KEYS = ["conversation", "range"]
_PREFIX_KEYS = ["position", "high", "low"]
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``before_role + role + after_role + text + after_text``.

    Defaults to ChatML. Loss spans cover the text and ``after_text`` of turns by ``learned_roles``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)


def format_conversations(
    logs_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate conversations and render them with ``template``.

    Prefixes of longer conversations are dropped. Among exact duplicates, the smallest ID is kept.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (how often the whole conversation was
    logged), ``text`` and ``loss_spans`` (``start`` and ``end`` in code points of ``text``, end
    exclusive). A conversation is a single row, part 0, unless its turn numbers span several ranges
    of ``turns_per_part``. In that case, concatenating its parts in order gives the full text.
    """
    turns = _clean_turns(logs_df, turns_per_part)
    maximal_parts_df = _select_maximal_parts(_compute_prefix_hashes(turns))
    return _render_turns(turns.join(maximal_parts_df, _PART_KEYS), template)


def _clean_turns(logs_df: DataFrame, turns_per_part: int) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = coalesce(col("text").cast("string"), lit(""))
    turns = logs_df.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        role.alias("role"),
        text.alias("text"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
    ).withColumn("range", expr(f"turn DIV {turns_per_part}"))
    last_ranges_df = turns.groupBy("conversation").agg(
        expr("coalesce(max(range), 0) AS range")
    )
    unnumbered_df = (
        turns.where("turn IS NULL").drop("range").join(last_ranges_df, "conversation")
    )
    return turns.where("turn IS NOT NULL").unionByName(
        unnumbered_df.withColumn("turn", lit(_MAX_TURN))
    )


@leaves_only_its_result
def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``position`` and 128-bit prefix hash (``high`` and ``low``).

    The hash is a cumulative XOR of (position, turn) hashes, so ranges can be hashed independently.
    """
    distinct_df = turns.select(*_PART_KEYS, "turn", "digest").distinct()
    increments_df = materialize(distinct_df).withColumn("position", lit(1))
    numbered_df = _compute_running_totals(
        increments_df, ["position"], F.sum, lambda a, b: a + b
    )
    turn_hashes_df = numbered_df.withColumns(
        {half: xxhash64(lit(half), "position", "digest") for half in ("high", "low")}
    )
    prefix_hashes_df = _compute_running_totals(
        turn_hashes_df, ["high", "low"], bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    return prefix_hashes_df.select(*_PART_KEYS, *_PREFIX_KEYS)


def _compute_running_totals(
    turns: DataFrame,
    columns: list[str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``columns`` with running totals, computed per range and offset by earlier ranges."""
    preceding_window = Window.partitionBy("conversation").orderBy("range")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        turns.groupBy(*_PART_KEYS)
        .agg(*(agg_fn(name).alias(name) for name in columns))
        .select(
            *_PART_KEYS,
            *(
                agg_fn(name).over(preceding_window).alias(f"earlier_{name}")
                for name in columns
            ),
        )
        .fillna(0, [f"earlier_{name}" for name in columns])
    )
    running_totals = {
        name: combine_fn(
            agg_fn(name).over(_cumulative_turn_window()), col(f"earlier_{name}")
        )
        for name in columns
    }
    return (
        turns.join(offsets_df, _PART_KEYS)
        .withColumns(running_totals)
        .select(*turns.columns)
    )


def _cumulative_turn_window() -> WindowSpec:
    window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "digest")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _select_maximal_parts(prefix_hashes_df: DataFrame) -> DataFrame:
    """Return the ranges of the deduplicated conversations, with their ``part`` and ``n_copies``."""
    conversation_window = Window.partitionBy("conversation")
    parts_df = (
        prefix_hashes_df.groupBy(*_PART_KEYS)
        .agg(F.max("position").alias("last"))
        .withColumn("part", row_number().over(conversation_window.orderBy("range")) - 1)
        .withColumn("length", F.max("last").over(conversation_window))
    )
    joined_df = prefix_hashes_df.join(parts_df, _PART_KEYS)
    proper_prefixes_df = (
        joined_df.where("position < length").select(*_PREFIX_KEYS).distinct()
    )
    maximal_df = (
        joined_df.where("position = length")
        .groupBy(*_PREFIX_KEYS)
        .agg(
            F.min("conversation.conv_id").alias("conv_id"), count("*").alias("n_copies")
        )
        .join(proper_prefixes_df, _PREFIX_KEYS, "left_anti")
        .select(struct("conv_id").alias("conversation"), "n_copies")
    )
    return parts_df.join(maximal_df, "conversation").select(
        *_PART_KEYS, "part", "n_copies"
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    body = concat("text", lit(template.after_text))
    rendered = concat(lit(template.before_role), "role", lit(template.after_role), body)
    end = F.sum(length(rendered)).over(_cumulative_turn_window())
    span = struct((end - length(body)).alias("start"), end.alias("end"))
    sorted_turns = sort_array(
        collect_list(struct("turn", "digest", rendered.alias("rendered")))
    )
    return (
        turns.dropDuplicates([*_PART_KEYS, "turn", "digest"])
        .withColumn("span", when(col("role").isin(*template.learned_roles), span))
        .groupBy(*_PART_KEYS, "part", "n_copies")
        .agg(
            count("*").alias("n_turns"),
            array_join(sorted_turns["rendered"], "").alias("text"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
        .select(
            "conversation.conv_id", "part", "n_turns", "n_copies", "text", "loss_spans"
        )
    )
