from pyspark.sql.functions import col

from legible.functions.references import (
    extract_json_reference_key,
    extract_reference_key,
    linked_table,
)
from legible.functions.text import is_blank, is_in, percentage, words
from tests.examples import frame


def evaluate_expression(spark, expression, texts):
    df = frame(spark, "text string", *zip(texts))
    return dict(df.select("text", expression).collect())


def test_linked_table_extracts_segment_after_last_marker(spark):
    cases = {
        "h/table/a/1": "a",
        "h/table/a/table/b/1": "b",
        "h/table/a?x=1": "a?x=1",
        "h/table/": "",
        "h/TABLE/a/1": None,
        "h/x/1": None,
        None: None,
    }
    assert evaluate_expression(spark, linked_table(col("text")), cases) == cases


def test_extract_json_reference_key_returns_top_level_value_or_null(spark):
    cases = {
        '{"link":"x","value":"g"}': "g",
        ' { "value" : "r\\u00e9gion" } ': "région",
        '{"value":7}': "7",
        '{"value": {"a": [1, 2]}}': '{"a":[1,2]}',
        '{"value":"null"}': "null",
        '{"value":null}': None,
        '{"Value":"g"}': None,
        '{"x":{"value":"g"}}': None,
        '[{"value":"g"}]': None,
        '{"value":{"b":1,"a":"x"}}': '{"b":1,"a":"x"}',
        '{"value":12345678901234567890.12345}': "12345678901234567890.12345",
        '{"value":true}': "true",
        '{"value":"[a"}': "[a",
        # Intentionally malformed JSON.
        "{'value':'x'}": None,
        '{"value":"x"} junk': None,
        '{"value":"x"}{"value":"y"': None,
        '{"value":"x"},1]': None,
        '{"value":"g"': None,
        "global": None,
        "": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, extract_json_reference_key("text"), cases) == cases
    )


def test_is_blank_matches_only_null_empty_or_ascii_whitespace(spark):
    cases = {None: True, "": True, " \t\r\n\f\v": True, " ": False, " a ": False}
    assert evaluate_expression(spark, is_blank("text"), cases) == cases


def test_words_returns_distinct_lowercase_unicode_tokens(spark):
    cases = {
        "Störung: VPN, vpn 7": ["störung", "vpn", "7"],
        "⚠ 障害": ["障害"],
        None: [],
    }
    cases["Straße STRASSE"] = ["strasse"]
    assert evaluate_expression(spark, words(col("text")), cases) == cases


def test_is_in_handles_special_characters_and_empty_list(spark):
    special_text = "it's a \\ ${name}"
    assert evaluate_expression(
        spark, is_in("text", [special_text]), [special_text, "b"]
    ) == {special_text: True, "b": False}
    assert evaluate_expression(spark, is_in("text", []), ["a"]) == {"a": False}


def test_extract_reference_key_casts_to_string_and_escapes_column_name(spark):
    df = frame(spark, "`a.b``c` struct<value: int>", ({"value": 7},), (None,))
    assert [row[0] for row in df.select(extract_reference_key("a.b`c")).collect()] == [
        "7",
        None,
    ]


def test_percentage_returns_100_for_zero_over_zero(spark):
    df = frame(spark, "part int, whole int", (1, 4), (0, 0))
    assert [row[0] for row in df.select(percentage("part", "whole")).collect()] == [
        25,
        100,
    ]
