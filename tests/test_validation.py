"""Tests for validation suites on a user-defined table with special characters in its column names."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, pandas_udf

from auditloom import Rule, Suite, TableRule, checks, custom_row_rule, custom_table_rule
from auditloom.operators import summaries, validation, verdicts
from auditloom.operators.frames import create_literal_table
from auditloom.operators.prompts import build_prompts
from tests.support.compare import collect_sorted_rows

SCHEMA = "row_id bigint, `SNo.` bigint, `bank (name)` string"


@pytest.fixture(scope="module")
def suite(spark):
    rules = [
        Rule("LOW", "bad number", checks.at_least("SNo.", 1), "Number"),
        Rule("BANK", "no bank", checks.not_sentinel("bank (name)")),
        Rule("ONE", "bad number", checks.equals_value("SNo.", 1), "Number"),
    ]
    table_rules = [
        TableRule("FULL", "numbers have gaps", checks.column_complete("SNo."))
    ]
    return Suite("own", rules, table_rules, blank_columns=["SNo.", "bank (name)"])


def get_failed_rules(number, bank):
    if number is None and bank is None:
        return []
    failed_by_rule = {
        "LOW": number is None or number < 1,
        "BANK": bank == "DNP",
        "ONE": number != 1,
    }
    return [rule_id for rule_id, failed in failed_by_rule.items() if failed]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 0, 1, 2]), st.sampled_from([None, "DNP", "Bank"])
        )
    )
)
def test_all_result_formats_match_python_reference(spark, suite, values):
    df = create_literal_table(
        spark, [(n, *row) for n, row in enumerate(values)], SCHEMA
    )
    expected = [(n, get_failed_rules(*row)) for n, row in enumerate(values)]
    message_by_rule = {rule.rule_id: rule.message for rule in suite.rules}

    assert (
        collect_sorted_rows(
            validation.validate(df, suite), "row_id", "failures.rule_id"
        )
        == expected
    )
    first_failures = collect_sorted_rows(
        validation.annotate_first(df, suite), "row_id", "rule_id"
    )
    assert first_failures == [
        (n, (failed_rules or [None])[0]) for n, failed_rules in expected
    ]
    annotated_df = validation.annotate_all(df, suite)
    actual = [
        (n, rule_id)
        for n, _, rule_id in collect_sorted_rows(
            annotated_df, "row_id", "failure_no", "rule_id"
        )
    ]
    assert actual == [
        (n, rule_id)
        for n, failed_rules in expected
        for rule_id in failed_rules or [None]
    ]

    expected_counts = Counter(
        message
        for _, failed_rules in expected
        for message in {message_by_rule[r] for r in failed_rules}
    )
    assert (
        dict(collect_sorted_rows(summaries.count_errors(df, suite))) == expected_counts
    )
    assert (
        dict(
            collect_sorted_rows(
                summaries.error_counts(annotated_df.union(annotated_df))
            )
        )
        == expected_counts
    )


def test_table_rule_failure_is_reported_once_with_null_row_id(spark, suite):
    df = create_literal_table(
        spark, [(0, 1, "DNP"), (1, None, None), (2, None, None)], SCHEMA
    )
    failures_df = validation.failure_cases(df, suite)
    assert collect_sorted_rows(failures_df, "row_id", "rule_id") == [
        (0, "BANK"),
        (None, "FULL"),
    ]
    first_failures_df = validation.first_failure_per_row(failures_df.union(failures_df))
    assert collect_sorted_rows(first_failures_df) == [(0, 2, "BANK", "no bank", 1)]


def test_missing_column_does_not_block_other_rules(spark, suite):
    df = create_literal_table(spark, [(0, 1, "DNP"), (1, 1, "Bank")], SCHEMA).drop(
        "SNo."
    )
    assert collect_sorted_rows(verdicts.rule_status(df, suite)) == [
        ("BANK", "failed", 2, 1),
        ("FULL", "error", None, None),
        ("LOW", "error", None, None),
        ("ONE", "error", None, None),
    ]


@pytest.mark.parametrize(
    ("bank", "stop", "suites"),
    [
        ("DNP", False, ["own", "second"]),
        ("DNP", True, ["own"]),
        ("Bank", True, ["second"]),
    ],
)
def test_stop_on_failure_skips_later_suites_only_after_failure(
    spark, suite, bank, stop, suites
):
    df = create_literal_table(spark, [(0, 1, bank)], SCHEMA)
    second_suite = Suite(
        "second", [], [custom_table_rule("MANY", "count(*) < 2", "too few rows")]
    )
    failures_df = validation.run_suites(
        [(df, suite), (df, second_suite)], stop_on_failure=stop
    )
    assert [name for (name,) in collect_sorted_rows(failures_df, "suite")] == suites


def test_custom_rules_accept_sql_strings_columns_and_pandas_udfs(spark):
    @pandas_udf("boolean")
    def is_palindrome(names: pd.Series) -> pd.Series:
        return names == names.str[::-1]

    rules = [
        custom_row_rule("SQL", "`SNo.` > 1", "large"),
        custom_row_rule("COLUMN", length("`bank (name)`") > 3, "long"),
        custom_row_rule("PANDAS", is_palindrome("`bank (name)`"), "mirrored"),
    ]
    df = create_literal_table(
        spark, [(0, 2, "Bank"), (1, None, "ABA"), (2, None, None)], SCHEMA
    )
    failures_df = validation.row_failures(df, Suite("custom", rules))
    assert collect_sorted_rows(failures_df, "row_id", "rule_id") == [
        (0, "COLUMN"),
        (0, "SQL"),
        (1, "PANDAS"),
    ]


def test_column_contract_does_not_coerce_types(spark):
    df = create_literal_table(spark, [(0, None, "Bank"), (1, 1, None)], SCHEMA)
    declared_types = {
        "row_id": "bigint",
        "SNo.": "double",
        "bank (name)": "string",
        "gone": "string",
    }
    assert collect_sorted_rows(
        verdicts.check_contract(df, declared_types),
        "column_name",
        "missing_cells",
        "status",
    ) == [
        ("SNo.", 1, "wrong_type"),
        ("bank (name)", 1, "has_missing"),
        ("gone", None, "absent"),
        ("row_id", 0, "passed"),
    ]


def test_chart_labels_are_looked_up_by_error_message(spark, suite):
    counts_df = create_literal_table(
        spark, [("no bank", 9), ("bad number", 2)], "error string, error_count bigint"
    )
    ranked_df = summaries.rank_by_count(
        summaries.with_chart_labels(counts_df, suite.labels)
    )
    assert collect_sorted_rows(ranked_df, "sno", "label", "error_count") == [
        (0, "no bank", 9),
        (1, "Number", 2),
    ]


def test_prompt_lines_are_sorted_and_not_truncated(spark):
    long_message = "a message of well over fifty characters, with 100% of it kept"
    counts_df = create_literal_table(
        spark,
        [(long_message, 2), ("a", 10), ("Z", 1)],
        "error string, error_count bigint",
    )
    (request,) = build_prompts(counts_df.repartition(3), []).collect()
    assert (
        request.user_message
        == f"Analyze the data in Z: 1\na: 10\n{long_message}: 2 to generate key insights."
    )
    assert (request.temperature, request.top_p, request.max_tokens, request.stream) == (
        0.2,
        0.2,
        2048,
        False,
    )
    assert build_prompts(counts_df.limit(0), []).isEmpty()


def test_invalid_suite_raises_at_definition_time(spark, suite):
    with pytest.raises(ValueError, match="twice"):
        suite.plus(suite.rules[0])
    with pytest.raises(ValueError, match="Unknown comparison"):
        checks.compare_columns("a", "=>", "b")
