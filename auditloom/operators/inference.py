"""Batch inference over a DataFrame of requests, using a caller-supplied model client."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import fields
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from auditloom.operators.prompts import CallSettings
from auditloom.session import register_modules_by_value

SETTING_COLUMNS = tuple(setting.name for setting in fields(CallSettings))
REQUEST_COLUMNS = ("system_message", "user_message", *SETTING_COLUMNS)
OUTCOME_COLUMNS = ("response", "call_error")

register_modules_by_value(__name__)


class ModelClient(Protocol):
    """A chat client that returns the text of each choice and handles its own timeouts and retries."""

    def __call__(
        self, messages: list[dict[str, str]], **settings: object
    ) -> Sequence[str]: ...


ClientFactory = Callable[[], ModelClient]


def _call_model(
    client: ModelClient, request: dict, model: str | None
) -> tuple[str | None, str | None]:
    messages = [
        {"role": role, "content": request[f"{role}_message"]}
        for role in ("system", "user")
    ]
    settings = {name: request[name] for name in SETTING_COLUMNS} | (
        {"model": model} if model else {}
    )
    try:
        first_choice = next(iter(client(messages, **settings)), None)
    except Exception as error:
        return None, str(error) or type(error).__name__
    return (
        (first_choice, None)
        if isinstance(first_choice, str)
        else (None, "the reply holds no text")
    )


def run_inference(
    requests_df: DataFrame,
    client_factory: ClientFactory,
    max_concurrency: int,
    model: str | None = None,
) -> DataFrame:
    """Call the model for each request and add ``response`` (the first choice) and ``call_error``.

    Failed calls do not affect other requests. If set, ``model`` is passed along with the settings.

    Runs ``max_concurrency`` tasks, each with one client making sequential calls. Every action on
    the result calls the model again, so write the result once and read it back.
    """

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = None
        for batch in batches:
            client = client or client_factory()
            outcomes = [
                _call_model(client, row, model)
                for row in batch.select(REQUEST_COLUMNS).to_pylist()
            ]
            for index, name in enumerate(OUTCOME_COLUMNS):
                values = [outcome[index] for outcome in outcomes]
                batch = batch.append_column(name, pa.array(values, pa.string()))
            yield batch

    outcome_fields = [StructField(name, StringType()) for name in OUTCOME_COLUMNS]
    schema = StructType([*requests_df.schema, *outcome_fields])
    return requests_df.repartition(max_concurrency).mapInArrow(infer_batches, schema)
