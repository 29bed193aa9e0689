"""LLM requests built from error counts. Prompts never include rows from an audited table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
)

# Prompt text. In the templates, %s is replaced with the error summary.
SYSTEM_MESSAGE = "You are an experienced data analyst."
KEY_INSIGHTS_PROMPT_TEMPLATE = "Analyze the data in %s to generate key insights."
INSIGHTS_PROMPT_TEMPLATE = "Analyze the data in %s and generate insights."


@dataclass(frozen=True)
class CallSettings:
    """Generation parameters passed to the model along with the messages."""

    temperature: float = 0.2
    top_p: float = 0.2
    max_tokens: int = 2048
    stream: bool = False


def _format_summary(order_by: str) -> Column:
    line = concat_ws(": ", "error", "error_count").alias("line")
    return array_join(sort_array(collect_list(struct(order_by, line))).line, "\n")


def build_prompts(
    summary_df: DataFrame,
    group_by: Sequence[str],
    template: str = KEY_INSIGHTS_PROMPT_TEMPLATE,
    order_by: str = "error",
    settings: CallSettings = CallSettings(),
) -> DataFrame:
    """Build one request per group, with ``system_message``, ``user_message`` and the call settings.

    The summary is formatted as complete ``<error>: <count>`` lines. Each group has one line per
    error message, regardless of how many rows failed.
    """
    requests_df = summary_df.groupBy(*group_by).agg(
        _format_summary(order_by).alias("summary")
    )
    return requests_df.filter(col("summary") != "").select(
        *group_by,
        lit(SYSTEM_MESSAGE).alias("system_message"),
        format_string(template, "summary").alias("user_message"),
        *(lit(value).alias(name) for name, value in asdict(settings).items()),
    )
