"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from auditloom.catalog import discover_jobs
from auditloom.plans.overview.audits import AUDITS
from auditloom.sources.tables import read_table
from auditloom.streaming.job import read_parquet_stream

ROOT = Path(__file__).parents[1]


def read_repo_file(name):
    return (ROOT / name).read_text(encoding="utf-8")


def test_readme_examples_run(spark, sample_dir, out):
    read_table(spark, sample_dir, "trial_balance").write.parquet(f"{out}/inbox")
    stream_df = read_parquet_stream(spark, f"{out}/inbox", 1)
    namespace = {
        "spark": spark,
        "data_dir": sample_dir,
        "output_dir": out,
        "arriving_rows": stream_df,
    }
    for example in re.findall(
        r"```python\n(.*?)```", read_repo_file("README.md"), re.DOTALL
    ):
        exec(example.replace("1 minute", "1 second"), namespace)
    try:
        namespace["query"].processAllAvailable()
    finally:
        namespace["query"].stop()
    assert namespace["routing"].clean.read().count() > 0


def test_every_rule_is_documented_with_its_message(spark):
    documented_rules = re.findall(
        r"^\| ([A-Z]{2}\d+) \| .* \| (.*) \|$",
        read_repo_file("docs/rules.md"),
        re.MULTILINE,
    )
    rules = [
        rule for audit in AUDITS.values() for rule in audit.status_suite().all_rules
    ]
    assert dict(documented_rules) == {rule.rule_id: rule.message for rule in rules}
