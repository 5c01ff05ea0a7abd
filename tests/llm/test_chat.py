"""Tests for conversation snapshot deduplication and chat rendering. All turns are synthetic."""

from random import Random

from pyspark.sql.functions import expr, lit

from legible.llm import queries
from legible.llm.chat import ChatTemplate, format_conversations
from tests.examples import expect, frame, rows
from tests.llm.documents import is_native

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("<", ">", ";")


def make_turns_df(spark, conversations, step=1):
    turns = (
        (conv_id, i * step, ("user", "assistant")[i % 2], text)
        for conv_id, texts in conversations.items()
        for i, text in enumerate(texts)
    )
    return frame(spark, TURN_SCHEMA, *turns)


def test_renders_chatml_with_loss_spans(spark):
    (row,) = format_conversations(
        make_turns_df(spark, {7: ["Hé \U0001f600", "Hello", "Bye"]})
    ).collect()
    assert row.text == (
        "<|im_start|>user\nHé \U0001f600<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\nBye<|im_end|>\n"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "Hello<|im_end|>\n"
    ]
    assert (row.conv_id, row.part, row.n_turns, row.n_copies) == (7, 0, 3, 1)


def test_matches_brute_force_when_conversations_span_several_parts(spark):
    rng = Random(1)
    conversations = {
        n: tuple(rng.choices("ab", k=rng.randint(1, 8))) for n in range(120)
    }
    shifted_df = make_turns_df(spark, conversations, step=2).withColumn(
        "turn", expr("turn + conv_id % 5")
    )
    actual = {}
    for row in sorted(
        format_conversations(shifted_df, PLAIN_TEMPLATE, turns_per_part=5).collect()
    ):
        actual[row.conv_id, row.n_copies] = (
            actual.get((row.conv_id, row.n_copies), "") + row.text
        )

    snapshots = list(conversations.values())
    proper_prefixes = {
        turns[:length] for turns in snapshots for length in range(len(turns))
    }
    assert actual == {
        (snapshots.index(turns), snapshots.count(turns)): "".join(
            f"<{('user', 'assistant')[i % 2]}>{text};" for i, text in enumerate(turns)
        )
        for turns in set(snapshots) - proper_prefixes
    }


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    turns_df = frame(
        spark,
        TURN_SCHEMA,
        *[
            (1, 0, "user", "a"),
            (1, 0, "user", "a"),
            (1, None, None, None),
            (1, 1, "tool", "b"),
        ],
        *[(2, 0, "user", "a"), (3, 0, "usera", ""), (None, 0, "user", "no id")],
        *[(4, None, "user", long_text), (5, 0, "user", "x"), (5, 0, "user", "y")],
        *[(6, 3, "user", "y"), (6, 3, "user", "x")],
    ).withColumns(dict.fromkeys(["part", "range", "digest", "conversation"], lit(0)))
    result = {
        row.conv_id: row
        for row in format_conversations(turns_df, PLAIN_TEMPLATE).collect()
    }
    assert result.keys() == {1, 3, 4, 5, None}
    assert result[1].text == "<user>a;<tool>b;<unknown>;"
    assert result[4].text == f"<user>{long_text};"
    assert (result[5].n_turns, result[5].n_copies, result[5].loss_spans) == (2, 2, [])


def test_empty_input_returns_no_rows(spark):
    assert rows(format_conversations(frame(spark, TURN_SCHEMA))) == expect()


def test_query_renders_all_turns_without_python_udfs(spark, export):
    result = queries.formatted_chats(spark, export)
    assert is_native(result)
    n_turns = spark.read.parquet(f"{export}/conversations.parquet").count()
    assert sum(row.text.count("<|im_start|>") for row in result.collect()) == n_turns
