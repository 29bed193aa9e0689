"""Check that each player's contract covers every event in the player's category.

Players and events have a many-to-many relationship. Only the report, which lists every pair, runs
the full join. All counts come from :func:`compute_coverage_per_player`, which avoids it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    when,
    zeroifnull,
)

from auditloom.functions.cells import read_timestamp
from auditloom.functions.columns import all_null, case_when, sum_or_zero
from auditloom.functions.dates import epoch_micros, from_epoch_micros
from auditloom.operators.checks import interval_covers
from auditloom.operators.frames import drop_sentinel_rows
from auditloom.operators.intervals import compute_interval_coverage
from auditloom.operators.joins import enrich, count_rows_per_key, lookup_join
from auditloom.operators.keys import key_cardinality, require_cardinality
from auditloom.operators.ordering import (
    SLICE_COLUMN,
    slice_by_id,
    with_preceding_aggregates,
)
from auditloom.operators.prompts import INSIGHTS_PROMPT_TEMPLATE, build_prompts
from auditloom.operators.rules import Rule, Suite
from auditloom.operators.summaries import union_summaries
from auditloom.operators.validation import annotate_first
from auditloom.operators.verdicts import with_status
from auditloom.plans.audit import Audit
from auditloom.plans.events.audit import EVENT_DATES
from auditloom.plans.players.audit import PLAYER_AUDIT
from auditloom.session import built_once, run_concurrently
from auditloom.sources.folders import resolve_output_folder, stage, write_table
from auditloom.sources.sheets import PLAYERS, SPORT_EVENTS

COVERAGE_RULE = "CT1"
COVERAGE_MESSAGE = "Player contract dates does not fall within the event period."

PLAYER_CATEGORY, EVENT_CATEGORY = CATEGORIES = (
    "player_event_category_id",
    "event_category_id",
)
SIGNED, EXPIRES = CONTRACT_DATES = (
    "player_contract_signing_date",
    "player_contract_end_date",
)
CONTRACT_TERM = ("contract_start", "contract_end")
PAIR_KEY = ("player_row_id", "event_row_id")


@built_once
def cover_suite() -> Suite:
    """Build the player-event coverage suite. A player with no events fails; a pair of blank rows passes."""
    covers_event = interval_covers(CONTRACT_TERM, EVENT_DATES)
    is_blank_pair = col("player_blank") & coalesce("event_blank", lit(True))
    return Suite(
        "contracts",
        [Rule(COVERAGE_RULE, COVERAGE_MESSAGE, covers_event | is_blank_pair)],
    )


def _prepare_join_side(
    df: DataFrame, side: str, join_key: str, business_columns: Sequence[str]
) -> DataFrame:
    """Drop rows with a placeholder join key, prefix metadata columns with ``side`` and add ``<side>_blank``."""
    is_blank = all_null([name for name in df.columns if name in business_columns])
    renames = {
        name: f"{side}_{name}" for name in df.columns if name not in business_columns
    }
    joinable_rows = drop_sentinel_rows(df, join_key)
    return joinable_rows.withColumnsRenamed(renames).withColumn(
        f"{side}_blank", is_blank
    )


def prepare_players_for_join(players: DataFrame) -> DataFrame:
    """Prepare players for the category join, parsing contract dates once per player instead of per pair."""
    dates = dict(zip(CONTRACT_TERM, map(read_timestamp, CONTRACT_DATES)))
    return _prepare_join_side(
        players, "player", PLAYER_CATEGORY, PLAYERS.columns
    ).withColumns(dates)


def prepare_events_for_join(events: DataFrame) -> DataFrame:
    return _prepare_join_side(events, "event", EVENT_CATEGORY, SPORT_EVENTS.columns)


def filter_signed_players(players: DataFrame) -> DataFrame:
    """Apply :func:`prepare_players_for_join` and drop players whose signing date is the placeholder."""
    return drop_sentinel_rows(prepare_players_for_join(players), SIGNED)


def build_contract_pairs(signed_players: DataFrame, events: DataFrame) -> DataFrame:
    """Left join the output of :func:`filter_signed_players` to events on category."""
    return lookup_join(
        signed_players, prepare_events_for_join(events), CATEGORIES, PAIR_KEY
    )


def build_numbered_pairs(players: DataFrame, events: DataFrame) -> DataFrame:
    """Build the same pairs as :func:`build_contract_pairs`, with a sequence number ``sno``.

    ``sno`` is the pair count of all preceding players, including unsigned ones, plus the event's
    position in its category. Both are computed before the join, so the joined pairs are never shuffled.
    """
    players, events = prepare_players_for_join(players), prepare_events_for_join(events)
    key_counts, player_slices, event_slices = run_concurrently(
        players.sparkSession,
        lambda: stage(count_rows_per_key(players, events, *CATEGORIES)),
        lambda: slice_by_id(
            players.select("player_row_id", PLAYER_CATEGORY), "player_row_id"
        ),
        lambda: slice_by_id(events, "event_row_id"),
    )
    player_keys = player_slices.withColumnRenamed(PLAYER_CATEGORY, "key")
    with_counts = enrich(
        player_keys,
        key_counts,
        ["key"],
        spread_by=["player_row_id"],
        counted_in="left_rows",
    )
    offsets = with_preceding_aggregates(
        with_counts, ["player_row_id"], {"_start": greatest("right_rows", lit(1))}
    )
    ranked_events = with_preceding_aggregates(
        event_slices, ["event_row_id"], {"_place": lit(1)}, within=[EVENT_CATEGORY]
    )
    offsets = offsets.select(
        "player_row_id", col("key").alias(PLAYER_CATEGORY), "_start"
    )
    signed_players = drop_sentinel_rows(players, SIGNED)
    pairs = lookup_join(
        signed_players,
        ranked_events.drop(SLICE_COLUMN),
        CATEGORIES,
        PAIR_KEY,
        key_counts,
        left_extras=offsets,
    )
    return pairs.withColumn("sno", col("_start") + zeroifnull("_place")).drop(
        "_start", "_place"
    )


def compute_coverage_per_player(players: DataFrame, events: DataFrame) -> DataFrame:
    """Count the events in each signed player's category and how many the contract does not cover."""

    def to_intervals(
        df: DataFrame,
        id_col: str,
        key_col: str,
        start_col: str,
        end_col: str,
        blank_col: str,
    ) -> DataFrame:
        return df.select(
            col(id_col).alias("row_id"),
            col(key_col).alias("key"),
            epoch_micros(start_col).alias("start"),
            epoch_micros(end_col).alias("end"),
            blank_col,
        )

    signed_players = filter_signed_players(players)
    coverage = compute_interval_coverage(
        to_intervals(
            signed_players, PAIR_KEY[0], PLAYER_CATEGORY, *CONTRACT_TERM, "player_blank"
        ),
        to_intervals(
            prepare_events_for_join(events),
            PAIR_KEY[1],
            EVENT_CATEGORY,
            *EVENT_DATES,
            "event_blank",
        ),
        per_key={"blank_events": count_if("event_blank")},
    )
    blank_pair_count = when(col("player_blank"), zeroifnull("blank_events"))
    return coverage.select(
        col("row_id").alias("player_row_id"),
        col("inner_count").alias("event_count"),
        (col("inner_count") - coalesce(blank_pair_count, "covered_count")).alias(
            "uncovered_events"
        ),
        from_epoch_micros("first_uncovered_start").alias("first_uncovered_start"),
        (col("start").isNotNull() & col("end").isNotNull()).alias("readable"),
        "player_blank",
    )


def pair_count_aggs() -> tuple[Column, Column]:
    """Return aggregate expressions for total and failed pair counts over :func:`compute_coverage_per_player`."""
    is_unmatched = (col("event_count") == 0) & ~col("player_blank")
    pair_count = sum_or_zero(greatest("event_count", lit(1)))
    return pair_count, sum_or_zero("uncovered_events") + count_if(is_unmatched)


class ContractAudit(Audit):
    """Audit of contract coverage for every player-event pair in the same category."""

    name = "audit_player_contracts"
    needs = {
        PLAYERS: (PLAYER_CATEGORY, *CONTRACT_DATES),
        SPORT_EVENTS: (EVENT_CATEGORY, *EVENT_DATES),
    }
    one_error_per_unit = True
    prompt = INSIGHTS_PROMPT_TEMPLATE

    def suite(self) -> Suite:
        return cover_suite()

    def report(self, players: DataFrame, events: DataFrame) -> DataFrame:
        findings = annotate_first(build_numbered_pairs(players, events), self.suite())
        return findings.drop("player_blank", "event_blank", *CONTRACT_TERM)

    def rule_status(self, players: DataFrame, events: DataFrame) -> DataFrame:
        checked_count, failed_count = pair_count_aggs()
        counts = compute_coverage_per_player(players, events).agg(
            lit(COVERAGE_RULE).alias("rule_id"),
            checked_count.alias("checked_units"),
            failed_count.alias("failed_units"),
        )
        return with_status(counts)

    def summary(self, players: DataFrame, events: DataFrame) -> DataFrame:
        failed_rules = self.rule_status(players, events).filter("failed_units > 0")
        return failed_rules.select(
            lit(COVERAGE_MESSAGE).alias("error"),
            col("failed_units").alias("error_count"),
        )


CONTRACT_AUDIT = ContractAudit()


def audit_player_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that contracts cover their category's events, and write a report of all pairs.

    Returns one row per pair. ``sno`` numbers the pairs by player, then event. It has gaps because it
    is assigned before players with a placeholder signing date are filtered out.
    """
    return CONTRACT_AUDIT.run(spark, data_dir, output_dir).report.select(
        "sno", *PAIR_KEY, "error"
    )


def contract_cover_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize contract coverage per player, with the uncovered event count and a verdict.

    ``verdict`` is the first match among ``no_event``, ``covered``, ``unreadable_contract``,
    ``uncovered`` (no events are covered) and ``partly_covered``.
    """
    event_count = col("event_count")
    uncovered_count = col("uncovered_events")
    verdict = case_when(
        (event_count == 0, "no_event"),
        (uncovered_count == 0, "covered"),
        (~col("readable"), "unreadable_contract"),
        (uncovered_count == event_count, "uncovered"),
        otherwise="partly_covered",
    )
    coverage = compute_coverage_per_player(*CONTRACT_AUDIT.read(spark, data_dir))
    return coverage.withColumn("verdict", verdict).drop("readable", "player_blank")


def check_join_cardinality(
    spark: SparkSession, data_dir: str, expect: str = "many_to_many"
) -> DataFrame:
    """Report the player-event join's cardinality and output row count per category, without running it.

    Raises :class:`auditloom.operators.keys.CardinalityError` if the cardinality violates ``expect``.
    """
    players, events = CONTRACT_AUDIT.read(spark, data_dir)
    cardinality = key_cardinality(
        prepare_players_for_join(players), prepare_events_for_join(events), *CATEGORIES
    )
    require_cardinality(cardinality, expect)
    return cardinality.replace(
        {"no_right": "no_event", "no_left": "no_player"}, subset="relation"
    ).select(
        col("key").alias("category_id"),
        col("left_rows").alias("player_rows"),
        col("right_rows").alias("event_rows"),
        "relation",
        (col("left_rows") * greatest("right_rows", lit(1))).alias("joined_rows"),
    )


def players_error_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the player and contract error summaries, and write the result and a single prompt for both.

    The ``players`` entries count rows and come first, ordered by message. The ``contracts`` entry
    counts pairs.
    """
    players, events = CONTRACT_AUDIT.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    summaries = {
        "players": PLAYER_AUDIT.summary(players),
        "contracts": CONTRACT_AUDIT.summary(players, events),
    }
    summary = write_table(union_summaries(summaries), f"{folder}/players_summary")
    request = build_prompts(summary, [], INSIGHTS_PROMPT_TEMPLATE, order_by="sno")
    write_table(request, f"{folder}/players_request")
    return summary
