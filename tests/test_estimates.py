"""Tests for sketches and samples against exact results, and for models on held-out data."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime
from math import sqrt
from statistics import mean

import pytest

from auditloom.plans.ledger.account_types import suggest_account_types
from auditloom.plans.payments.lateness import (
    LatenessModel,
    predict,
    predict_late_payments,
)
from auditloom.plans.payroll.diagnostics import (
    sample_failures_per_rule,
    sample_failure_examples,
)
from auditloom.plans.players.weights import impute_player_weight
from auditloom.sources.sheets import PAYROLL, TRIAL_BALANCE, VENDOR_PAYMENTS
from auditloom.sources.tables import read_sheet
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    get_reference_rows,
)
from tests.support.tables import make_sheet_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return groups


def test_sampled_examples_are_distinct_failing_rows(spark, data_dir):
    failures = get_reference_rows("payroll_failures", data_dir)
    failures_by_rule = group_pairs(
        (row["rule_id"], (row["row_id"], row["empl_id"])) for row in failures
    )
    samples_by_rule = group_pairs(
        (row[0], row[1:])
        for row in collect_sorted_rows(sample_failure_examples(spark, data_dir))
    )
    assert set(samples_by_rule) == set(failures_by_rule)
    for rule_id, samples in samples_by_rule.items():
        total = len(failures_by_rule[rule_id])
        assert [row[:2] for row in samples] == [
            (n + 1, total) for n in range(min(20, total))
        ]
        assert len(
            {row[2:] for row in samples} & set(failures_by_rule[rule_id])
        ) == len(samples)


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    payroll_df = read_sheet(spark, sample_dir, PAYROLL)
    sampled_rows = collect_sorted_rows(sample_failures_per_rule(payroll_df, 20, seed=1))
    assert (
        collect_sorted_rows(
            sample_failures_per_rule(payroll_df.repartition(7), 20, seed=1)
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(sample_failures_per_rule(payroll_df, 20, seed=2))
        != sampled_rows
    )


def was_late(payment):
    term_match = re.fullmatch(" ?([+-]?[0-9]+) ?", (payment["payt"] or "0")[-2:])
    if term_match and payment["invoice_date"] and payment["payment_date"]:
        return (payment["payment_date"] - payment["invoice_date"]).days > int(
            term_match[1]
        )
    return None


def test_saved_lateness_model_predicts_without_payment_date(spark, awkward_dir, out):
    predictions_df = predict_late_payments(spark, awkward_dir, out).drop("was_late")
    holdout_df = read_sheet(spark, awkward_dir, VENDOR_PAYMENTS).filter(
        "invoice_date >= '2024-07-01'"
    )
    model = LatenessModel.load(spark, f"{out}/lateness/model")
    rescored_df = predict(holdout_df.select("row_id", "name_1", "payt"), model)
    assert not predictions_df.isEmpty()
    assert_same_rows(
        rescored_df.select(*predictions_df.columns).collect(), predictions_df.collect()
    )


def test_models_make_no_predictions_without_training_data(spark, tables):
    after_cutoff = datetime(2024, 12, 1)
    data_dir = tables(
        vendor_payments=make_sheet_rows(
            "vendor_payments",
            {"invoice_date": after_cutoff, "payment_date": after_cutoff},
        ),
        trial_balance=make_sheet_rows(
            "trial_balance", {"loaded_at": after_cutoff}, {"account_type": None}
        ),
    )
    assert collect_sorted_rows(predict_late_payments(spark, data_dir)) == [
        (0, False, None)
    ]
    assert suggest_account_types(spark, data_dir).isEmpty()


def test_imputed_weights_match_exact_linear_fit_and_are_null_without_unique_fit(
    spark, tables
):
    def make_player(gender, height, age, weight):
        columns = (
            "player_gender",
            "player_height_cm",
            "player_age",
            "player_weight_kg",
        )
        return dict(zip(columns, map(str, (gender, height, age, weight))))

    men = [
        make_player("Male", h, a, h / 2 + a - 30)
        for h, a in ((170, 20), (180, 20), (170, 30), (190, 45))
    ]
    women = [
        make_player("Female", 150.1 + 3 * n, 20.3 + n, 50 + n * n) for n in range(5)
    ]
    candidates = [
        make_player("Male", 200, 10, "DNP"),
        make_player("Female", 160, 30, "N/A"),
        make_player("Male", 200, 10, "9"),
    ]
    imputed_df = impute_player_weight(
        spark, tables(players=make_sheet_rows("players", *candidates, *men, *women))
    )
    assert_same_rows(
        imputed_df.collect(), [(0, "Male", 4, 80.0), (1, "Female", 5, None)]
    )
