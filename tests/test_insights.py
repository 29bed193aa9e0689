"""Tests for model inference, using fake clients and synthetic responses."""

from __future__ import annotations

import json
import time
import uuid
from pathlib import Path

import pytest

from auditloom.operators.frames import create_literal_table
from auditloom.operators.inference import run_inference
from auditloom.operators.prompts import build_prompts
from auditloom.plans.insights.interpretation import (
    fetch_model_responses,
    interpret_audit_findings,
)
from auditloom.plans.insights.replies import collect_model_replies
from tests.support.compare import collect_sorted_rows
from tests.support.stops import stopping_at
from tests.support.tables import make_sheet_rows


@pytest.fixture
def calls(tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    return calls_dir


def make_recording_client_factory(calls_dir: Path, refuse: str = "nothing at all"):
    """Return a factory for a fake client that records each call in its own JSON file."""

    def client(messages, **settings):
        start_time = time.time()
        time.sleep(0.01)
        record = {
            "messages": messages,
            "settings": settings,
            "span": [start_time, time.time()],
        }
        (calls_dir / uuid.uuid4().hex).write_text(json.dumps(record))
        if refuse in messages[1]["content"]:
            raise TimeoutError
        return [messages[1]["content"].upper(), "second choice"]

    return lambda: client


def read_recorded_calls(calls_dir):
    return [json.loads(file.read_text()) for file in calls_dir.iterdir()]


def make_error_prompts(spark, errors):
    counts = [(segment, error, 1) for segment, error in enumerate(errors)]
    summary_df = create_literal_table(
        spark, counts, "segment int, error string, error_count int"
    )
    return build_prompts(summary_df, ["segment"])


def test_only_requests_without_response_are_retried(spark, calls, out):
    requests_df = make_error_prompts(spark, ["same", "same", "slow", "other"])
    first_run_df = fetch_model_responses(
        requests_df, out, make_recording_client_factory(calls, refuse="slow"), model="m"
    )
    assert collect_sorted_rows(first_run_df, "segment", "call_error") == [
        (0, None),
        (1, None),
        (2, "TimeoutError"),
        (3, None),
    ]
    assert len(read_recorded_calls(calls)) == 3

    second_run_df = fetch_model_responses(
        requests_df, out, make_recording_client_factory(calls), model="m"
    )
    assert all(
        row.response == row.user_message.upper() and not row.call_error
        for row in second_run_df.collect()
    )
    assert len(read_recorded_calls(calls)) == 4
    for call in read_recorded_calls(calls):
        assert call["settings"].pop("model") == "m"
        assert call["settings"] == {
            "temperature": 0.2,
            "top_p": 0.2,
            "max_tokens": 2048,
            "stream": False,
        }
        assert call["messages"][0] == {
            "role": "system",
            "content": "You are an experienced data analyst.",
        }


def test_resumed_run_repeats_at_most_one_batch_and_respects_concurrency_limit(
    spark, calls, out
):
    requests_df = make_error_prompts(spark, [f"error {n}" for n in range(60)])
    with stopping_at("wave-2$"):
        fetch_model_responses(
            requests_df,
            out,
            make_recording_client_factory(calls),
            max_calls=2,
            calls_per_wave=20,
        )
    responses_df = fetch_model_responses(
        requests_df,
        out,
        make_recording_client_factory(calls),
        max_calls=2,
        calls_per_wave=20,
    )
    assert responses_df.filter("response IS NOT NULL").count() == 60
    intervals = [call["span"] for call in read_recorded_calls(calls)]
    assert 60 < len(intervals) < 90
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )


def test_response_without_choices_is_recorded_as_call_error(spark):
    responses_df = run_inference(
        make_error_prompts(spark, ["error"]), lambda: lambda messages, **settings: [], 1
    )
    assert collect_sorted_rows(responses_df, "response", "call_error") == [
        (None, "the reply holds no text")
    ]


def test_model_receives_only_aggregate_counts_even_after_offline_run(
    spark, tables, calls, out
):
    payroll = make_sheet_rows(
        "payroll",
        {"iban": "ZZ-PRIVATE-1", "phone_number": None},
        {"iban": "ZZ-PRIVATE-2"},
    )
    interpret_audit_findings(spark, tables(payroll=payroll), out)
    interpret_audit_findings(
        spark, tables(payroll=payroll), out, make_recording_client_factory(calls)
    )
    expected_prompt = (
        "Analyze the data in One employee cannot have more than one account.: 1\n"
        "Phone number should not be empty.: 1 to generate key insights."
    )
    assert [call["messages"][1]["content"] for call in read_recorded_calls(calls)] == [
        expected_prompt
    ]
    insights_df = spark.read.parquet(f"{out}/audit_insights")
    assert collect_sorted_rows(insights_df.drop("model")) == [
        ("audit_payroll", expected_prompt, expected_prompt.upper(), None)
    ]


def test_response_cache_is_keyed_by_model_with_fallback_to_client(spark, out):
    def make_client_factory(prefix):
        return lambda: lambda messages, **settings: [
            f"{prefix} {settings.get('model')}"
        ]

    requests_df = make_error_prompts(spark, ["error"])
    cases = [("a", None), ("b", None), ("a", "small"), ("a", "large"), ("b", "large")]
    responses = [
        fetch_model_responses(
            requests_df, out, make_client_factory(prefix), model=model
        ).first()
        for prefix, model in cases
    ]
    assert [row.response for row in responses] == [
        "a None",
        "b None",
        "a small",
        "a large",
        "a large",
    ]
    assert responses[-1].model == "large"


def test_reply_parsing_allows_duplicate_json_keys_but_rejects_trailing_data(
    spark, tables
):
    body = '{"choices": [{"message": {"content": "text"}}], "usage": {"n": 1, "n": 2}}'
    bodies = enumerate([body, body + "{}"])
    replies = [
        {"reply_id": n, "request_id": n, "http_status": 200, "reply_body": text}
        for n, text in bodies
    ]
    responses_df = collect_model_replies(spark, tables(model_replies=replies))
    assert collect_sorted_rows(responses_df, "request_id", "response") == [
        (0, "text"),
        (1, None),
    ]


def test_every_audit_gets_offline_summary_without_model(spark, sample_dir):
    insights = interpret_audit_findings(spark, sample_dir).collect()
    assert len(insights) == 6
    assert all(
        row.response.splitlines()[1].split(" (")[0][2:] in row.user_message
        for row in insights
    )


def test_requests_without_valid_reply_are_listed_for_retry(spark, awkward_dir, out):
    responses_df = collect_model_replies(spark, awkward_dir, out)
    retry_ids = collect_sorted_rows(
        spark.read.parquet(f"{out}/requests_to_resend"), "request_id"
    )
    assert retry_ids and retry_ids == collect_sorted_rows(
        responses_df.filter("response IS NULL"), "request_id"
    )
