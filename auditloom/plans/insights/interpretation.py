"""Fetch and cache LLM responses to avoid repeated calls.

Each request is keyed by a hash of its model, messages and settings. Duplicate requests share one call,
and a rerun sends only requests with no cached response, including those whose calls failed.
"""

from __future__ import annotations

import hashlib
import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, sha2, struct, to_json, xxhash64

from auditloom.operators.inference import (
    OUTCOME_COLUMNS,
    REQUEST_COLUMNS,
    ClientFactory,
    run_inference,
)
from auditloom.operators.joins import enrich
from auditloom.plans.insights.offline_clients import LargestErrorsClient, DryRunClient
from auditloom.plans.insights.requests import audit_requests, segment_requests
from auditloom.sources.batches import KeyedTable
from auditloom.sources.folders import resolve_output_folder, stage, write_table

MAX_CALLS = 8

# Responses are persisted after roughly this many calls, which limits the work lost if a run is interrupted.
CALLS_PER_BATCH = 50_000


def resolve_model_name(client_factory: ClientFactory, model: str | None = None) -> str:
    """Return the model name used in the cache key: ``model`` if set, otherwise the client factory's name.

    Factories without a unique name, such as closures, are identified by a hash of their pickled form.
    """
    if model:
        return model
    factory_name = getattr(client_factory, "__qualname__", "<object>")
    if "<" in factory_name or hasattr(client_factory, "__self__"):
        return f"unnamed client {hashlib.sha256(cloudpickle.dumps(client_factory)).hexdigest()[:16]}"
    return f"{client_factory.__module__}:{factory_name}"


def _get_pending_requests(
    requests_df: DataFrame, outcomes_table: KeyedTable
) -> DataFrame:
    distinct_df = requests_df.select("request_key", *REQUEST_COLUMNS).distinct()
    if not outcomes_table.batches():
        return distinct_df
    return distinct_df.join(
        outcomes_table.read().dropna(subset="response"), "request_key", "left_anti"
    )


def fetch_model_responses(
    requests_df: DataFrame,
    outcomes_path: str,
    client_factory: ClientFactory,
    max_calls: int = MAX_CALLS,
    calls_per_wave: int = CALLS_PER_BATCH,
    model: str | None = None,
) -> DataFrame:
    """Add ``model`` and either ``response`` or ``call_error`` to stored requests.

    At most ``max_calls`` calls run concurrently. Results are cached at ``outcomes_path``, which
    several models may share.
    """
    outcomes_table = KeyedTable(
        requests_df.sparkSession, outcomes_path, ["request_key"]
    )
    with_model_df = requests_df.withColumn(
        "model", lit(resolve_model_name(client_factory, model))
    )
    keyed_df = with_model_df.withColumn(
        "request_key", sha2(to_json(struct("model", *REQUEST_COLUMNS)), 256)
    )
    pending_df = stage(_get_pending_requests(keyed_df, outcomes_table))
    num_batches = max(1, math.ceil(pending_df.count() / calls_per_wave))
    pending_df = pending_df.withColumn(
        "wave", pmod(xxhash64("request_key"), lit(num_batches))
    )
    if num_batches > 1:
        pending_df = stage(pending_df.repartition("wave"), partition_by=["wave"])
    for batch_id in range(num_batches):
        responses_df = run_inference(
            pending_df.filter(col("wave") == batch_id), client_factory, max_calls, model
        )
        batch_name = f"wave-{len(outcomes_table.batches())}"
        outcomes_table.upsert(
            batch_name, responses_df.select("request_key", *OUTCOME_COLUMNS)
        )
    joined_df = enrich(
        keyed_df, outcomes_table.read(), ["request_key"], spread_by=requests_df.columns
    )
    return joined_df.drop("request_key")


def interpret_in_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client_factory: ClientFactory = DryRunClient,
    max_calls: int = MAX_CALLS,
    model: str | None = None,
) -> DataFrame:
    """Send each company's and vendor's request to a model, resuming where an earlier run stopped.

    Returns one row per request, with either the model's first choice or the call's error message.
    """
    output_path = resolve_output_folder(spark, output_dir)
    requests_df = segment_requests(spark, data_dir, output_path)
    responses_df = fetch_model_responses(
        requests_df,
        f"{output_path}/segment_outcomes",
        client_factory,
        max_calls,
        model=model,
    )
    return responses_df.select("subject", "segment", *OUTCOME_COLUMNS)


def store_insights(
    requests_df: DataFrame,
    output_path: str,
    client_factory: ClientFactory,
    max_calls: int = MAX_CALLS,
    model: str | None = None,
) -> DataFrame:
    """Fetch responses to the stored audit requests and write each with its prompt and model name."""
    responses_df = fetch_model_responses(
        requests_df,
        f"{output_path}/audit_outcomes",
        client_factory,
        max_calls,
        model=model,
    )
    insights_df = responses_df.select(
        "audit_name", "model", "user_message", *OUTCOME_COLUMNS
    )
    return write_table(insights_df, f"{output_path}/audit_insights")


def interpret_audit_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client_factory: ClientFactory = LargestErrorsClient,
    max_calls: int = 2,
    model: str | None = None,
) -> DataFrame:
    """Send each audit's error counts, never row-level data, to a model and store the responses.

    Returns one row per audit with errors. The default ``client_factory`` is an offline stub that lists
    the most frequent errors.
    """
    output_path = resolve_output_folder(spark, output_dir)
    return store_insights(
        audit_requests(spark, data_dir, output_path),
        output_path,
        client_factory,
        max_calls,
        model,
    )
