"""Boundary-value tests for column expressions. Account numbers are synthetic or published examples."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from auditloom.functions import cells, columns, dates, text
from auditloom.functions.iban import iban_problem
from auditloom.operators.frames import create_literal_table


def evaluate(spark, function, values, data_type="string"):
    df = create_literal_table(
        spark, ([value] for value in values), f"`SNo.` {data_type}"
    )
    return dict(zip(values, (row[0] for row in df.select(function("SNo.")).collect())))


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            cells.null_if_missing,
            {
                "": None,
                "#N/A N/A": None,
                "-1.#QNAN": None,
                " ": " ",
                "none": "none",
                "DNP": "DNP",
            },
        ),
        (
            cells.read_bigint,
            {
                "+007": 7,
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
                "1.0": None,
            },
        ),
        (
            cells.read_double,
            {
                "-1.50": -1.5,
                ".5": None,
                "5.": None,
                "1e3": None,
                " 1": None,
                "1\n": None,
                "٣": None,
            },
        ),
        (
            cells.read_timestamp,
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                **dict.fromkeys(
                    [
                        "2023-02-29",
                        "0000-01-01",
                        "2024-01-01 24:00:00",
                        "2024-1-1",
                        "2024",
                    ]
                ),
            },
        ),
        (
            cells.numeric_suffix,
            {
                "Z030": 30,
                "Z120": 20,
                None: 0,
                "CASH": None,
                "Z-5": -5,
                "7": 7,
                "Z030 ": 0,
                "Z  ": None,
            },
        ),
        (text.value_shape, {"Ab-09 é٣\n": "Aa-99 é#\n", "𝟗": "#"}),
        (text.identifier_form, {"zz 12\u00a0é": "ZZ12\u00a0é"}),
        (text.name_form, {" CAFÉ & Co. ٣²": "cafÉco٣"}),
        (
            iban_problem,
            {
                "GB82 WEST 1234 5698 7654 32": None,
                "gb82west12345698765432": None,
                "GB82WEST12345698765423": "checksum",
                "GB82WEST123456": "shape",
                "GB82-WEST12345698765432": "shape",
                None: None,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_functions(spark, function, expected):
    assert evaluate(spark, function, list(expected)) == expected


def test_compact_key_distinguishes_long_strings_with_common_prefix(spark):
    keys = evaluate(
        spark, text.compact_key, ["short", "x" * 9000 + "a", "x" * 9000 + "b"]
    )
    assert keys["short"] == "short"
    assert len(set(keys.values())) == 3
    assert max(map(len, keys.values())) == 64


def test_elapsed_days_round_down_and_ignore_daylight_saving(strained):
    start = datetime(2024, 3, 9, 2, 30)
    expected = {-12: -1, 0: 0, 23.99: 0, 24: 1, 47.5: 1, 48: 2}
    rows = [(start, start + timedelta(hours=hours)) for hours in expected]
    intervals_df = create_literal_table(
        strained, rows, "start timestamp_ntz, end timestamp_ntz"
    )
    days = [
        row[0]
        for row in intervals_df.select(dates.elapsed_days("start", "end")).collect()
    ]
    assert days == list(expected.values())


def test_weeks_start_on_monday(strained):
    expected = {
        datetime(2024, 3, 10, 23, 59): date(2024, 3, 4),
        datetime(2024, 3, 11): date(2024, 3, 11),
    }
    assert (
        evaluate(strained, dates.week_start, list(expected), "timestamp_ntz")
        == expected
    )


def test_midnight_timestamp_is_formatted_as_date(spark):
    expected = {
        datetime(2024, 1, 5): "2024-01-05",
        datetime(2024, 1, 5, 9): "2024-01-05 09:00:00",
        datetime(2024, 1, 5, microsecond=500_000): "2024-01-05 00:00:00.5",
    }
    assert evaluate(spark, cells.as_typed, list(expected), "timestamp_ntz") == expected


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("bank (bankName)", "bank_bankname"),
        (" Name 1 ", "name_1"),
        ("Player_Contract_Duration (in years)", "player_contract_duration_in_years"),
    ],
)
def test_headers_are_normalized_to_column_names(header, name):
    assert columns.column_name(header) == name
