import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from legible.learning import queries
from legible.learning.evaluation import compute_holdout_accuracy
from legible.learning.label_columns import suggest_label_columns
from legible.learning.missing_targets import predict_targets
from legible.sql_statements import build_statement
from tests.comparison import run_sql
from tests.examples import REF_TYPE, expect, frame, make_ref, rows

TICKET_SCHEMA = f"sys_id string, summary string, team {REF_TYPE}"


@pytest.fixture(scope="module")
def large_export(data_dir):
    """Return the sf0.1 export path, since measuring accuracy needs hundreds of holdout examples."""
    return str(data_dir / "sf0.1")


def predict(spark, *tickets):
    tickets_df = frame(
        spark,
        TICKET_SCHEMA,
        *((key, text, make_ref("team", team)) for key, text, team in tickets),
    )
    team_names = {"net": "Network", "hr": None, "it": "IT"}
    teams_df = frame(spark, "sys_id string, name string", *team_names.items())
    return predict_targets(tickets_df, "team", "summary", teams_df, "name")


def test_label_column_suggestions_meet_holdout_accuracy_threshold(spark, large_export):
    _, tables = run_sql(
        large_export,
        """SELECT name, any_value(element) FILTER (display), min(sys_id)[-1] <= '3'
           FROM sys_dictionary WHERE name <> '' AND regexp_matches(element, '[^[:space:]]')
           GROUP BY name HAVING count(*) FILTER (display) <= 1""",
    )
    expected_columns = {
        name: label_column
        for name, label_column, is_holdout in tables
        if label_column and is_holdout
    }
    suggestions = queries.suggest_display_column(spark, large_export).collect()
    assert sorted((row.table_name, row.split) for row in suggestions) == sorted(
        (name, "test" if label_column else "unflagged")
        for name, label_column, is_holdout in tables
        if is_holdout or not label_column
    )
    assert all(0 <= row.score <= 1 for row in suggestions)
    assert len(expected_columns) >= 100
    assert sum(
        expected_columns.get(row.table_name) == row.suggested_element
        for row in suggestions
    ) >= 0.75 * len(expected_columns)


def test_suggestions_are_independent_of_holdout_flags_and_partitioning(spark, export):
    dictionary_df = spark.read.parquet(f"{export}/sys_dictionary.parquet")
    baseline_df = suggest_label_columns(dictionary_df).drop("is_correct")
    named_columns_df = dictionary_df.where(col("element").rlike(r"\S"))
    flag_overrides_df = (
        named_columns_df.join(
            baseline_df.where("split = 'test'"), expr("name = table_name"), "left_semi"
        )
        .groupBy("name")
        .agg(F.max("sys_id").alias("flagged_id"))
    )
    modified_dictionary_df = dictionary_df.join(
        flag_overrides_df, "name", "left"
    ).withColumn("display", expr("coalesce(sys_id = flagged_id, display)"))
    result_df = suggest_label_columns(modified_dictionary_df.repartition(5))
    assert rows(result_df.drop("is_correct")) == rows(baseline_df)
    assert compute_holdout_accuracy(result_df).first().accuracy < 0.75


def test_group_predictions_meet_holdout_accuracy_threshold(spark, large_export):
    _, tickets = run_sql(
        large_export,
        f"""SELECT t.sys_id, g.sys_id FROM ({build_statement("current_tasks")}) t
            LEFT JOIN sys_user_group g ON g.sys_id = t.assignment_group.value
            WHERE g.sys_id IS NULL OR t.sys_id[-1] <= '3'""",
    )
    predictions = queries.predict_assignment_group(spark, large_export).collect()
    assert sorted((row.sys_id, row.split) for row in predictions) == sorted(
        (ticket_id, "test" if group_id else "missing")
        for ticket_id, group_id in tickets
    )
    expected_groups = {
        ticket_id: group_id for ticket_id, group_id in tickets if group_id
    }
    assert len(expected_groups) >= 500
    assert sum(
        expected_groups.get(row.sys_id) == row.group_id for row in predictions
    ) >= 0.5 * len(expected_groups)


def test_predicts_from_tokens_without_training_on_holdout_tickets(spark, either_size):
    predictions_df = predict(
        spark,
        ("a4", "VPN is down", "net"),
        ("a5", "vpn is slow", "net"),
        ("a6", "payslip is missing", "hr"),
        ("a0", "printer", "it"),
        ("b7", "Where is my PAYSLIP?", "gone"),
        ("b8", "printer", None),
        ("b9", None, None),
    )
    assert rows(predictions_df) == expect(
        ("a0", "test", "net", "Network", False),
        ("b7", "missing", "hr", None, None),
        ("b8", "missing", "net", "Network", None),
        ("b9", "missing", "net", "Network", None),
    )


def test_predictions_are_null_without_training_data(spark):
    predictions_df = predict(spark, ("a4", "VPN", None))
    assert rows(predictions_df) == expect(("a4", "missing", None, None, None))
    assert tuple(compute_holdout_accuracy(predictions_df).first()) == (0, 0, None)
