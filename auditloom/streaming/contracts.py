"""Validate streaming player registrations against the static event calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditloom.operators.frames import fingerprint
from auditloom.operators.validation import row_failures
from auditloom.plans.players.contracts import (
    CONTRACT_TERM,
    PAIR_KEY,
    PLAYER_CATEGORY,
    build_contract_pairs,
    cover_suite,
    filter_signed_players,
)
from auditloom.sources.batches import AppendTable
from auditloom.sources.folders import stage
from auditloom.sources.sheets import PLAYERS, SPORT_EVENTS
from auditloom.sources.tables import (
    get_incremental_sheet_source,
    clean_sheet,
    read_sheet,
)
from auditloom.streaming.job import StreamingJob


class UncoveredEventsJob(StreamingJob):
    """Append to ``alerts`` each new player-event pair that the player's contract does not cover.

    The join runs per micro-batch rather than on the stream, so that skewed categories can be spread
    across tasks. Alerts are valid for one calendar version only, so each version has its own output
    folder, in which all players are reprocessed.
    """

    name = "stream_contract_cover"

    def __init__(
        self, spark: SparkSession, events_df: DataFrame, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self.events = events_df
        self.folder += f"/calendar-{fingerprint(events_df)[:16]}"
        self.alerts = AppendTable(spark, f"{self.folder}/alerts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        signed_players_df = filter_signed_players(clean_sheet(stream_df, PLAYERS))
        return signed_players_df.select(
            "player_row_id", PLAYER_CATEGORY, *CONTRACT_TERM, "player_blank"
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        pairs_df = build_contract_pairs(stage(batch_df), self.events).withColumnRenamed(
            PLAYER_CATEGORY, "category_id"
        )
        self.alerts.append(
            batch_name,
            row_failures(pairs_df, cover_suite(), [*PAIR_KEY, "category_id"]),
        )


def stream_contract_cover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming players against the event calendar and return the uncovered pairs.

    A player whose category has no events appears once, with a null ``event_row_id``.
    """
    job = UncoveredEventsJob(
        spark, read_sheet(spark, data_dir, SPORT_EVENTS), output_dir
    )
    job.catch_up(get_incremental_sheet_source(spark, data_dir, PLAYERS))
    return job.alerts.read().select(*PAIR_KEY, "category_id")
