"""Parse raw LLM service logs, handling timeouts, error pages and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    lit,
    md5,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from auditloom.session import default_settings
from auditloom.sources.folders import resolve_output_folder, write_table
from auditloom.sources.tables import read_table

# JSON allows duplicate keys, but Spark's parser rejects them by default. With this setting, the last value is kept.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def _with_first_choice(replies_df: DataFrame) -> DataFrame:
    """Add ``choice``, the first choice of each HTTP 200 reply whose body is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped
    in an array and followed by its own hash, a sentinel it cannot contain. The sentinel is the second
    element only if there is no trailing content.
    """
    body = when(col("http_status") == 200, col("reply_body"))
    sentinel = md5("reply_body")
    parsed_array = try_parse_json(
        concat(lit("["), body, lit(',"'), sentinel, lit('"]'))
    )
    is_single_value = try_variant_get("sealed", "$[1]", "string") == sentinel
    choice = when(
        is_single_value, try_variant_get("sealed", "$[0].choices[0]", "variant")
    )
    return replies_df.withColumn("sealed", parsed_array).withColumn("choice", choice)


def _extract_choice_string(json_path: str) -> Column:
    """Extract the string at ``json_path`` in ``choice``, or null if the value is not a string."""
    value = try_variant_get("choice", json_path, "variant")
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _build_interpretations(replies_df: DataFrame) -> DataFrame:
    """Return one row per request with its earliest valid reply, or status ``retry`` if it has none."""
    parsed_df = _with_first_choice(replies_df).withColumns(
        {
            "response": _extract_choice_string("$.message.content"),
            "cut_short": _extract_choice_string("$.finish_reason").eqNullSafe("length"),
        }
    )
    reply_struct = struct("received_at", "reply_id", "response", "cut_short")
    requests_df = parsed_df.groupBy("request_id").agg(
        F.min("subject").alias("subject"),
        count_distinct("reply_id").alias("attempts"),
        F.min(when(col("response").isNotNull(), reply_struct)).alias("chosen"),
    )
    return requests_df.select(
        "request_id",
        "subject",
        when(col("chosen").isNull(), "retry").otherwise("answered").alias("status"),
        "attempts",
        "chosen.reply_id",
        "chosen.response",
        "chosen.cut_short",
    )


def collect_model_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one interpretation per logged request, plus a table of requests to retry.

    A reply is valid if it has status 200 and is a single JSON object with text in its first choice. The
    earliest valid reply is kept; ``cut_short`` flags responses truncated by the token limit.
    """
    output_path = resolve_output_folder(spark, output_dir)
    replies_df = read_table(spark, data_dir, "model_replies")
    with default_settings(spark, _ALLOW_DUPLICATE_KEYS_CONF):
        interpretations_df = write_table(
            _build_interpretations(replies_df), f"{output_path}/interpretations"
        )
    retry_df = interpretations_df.filter("status = 'retry'").select(
        "request_id", "subject", "attempts"
    )
    write_table(retry_df, f"{output_path}/requests_to_resend")
    return interpretations_df.drop("subject")
