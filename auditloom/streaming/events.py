"""Aggregate event errors by week. Late-arriving records update the week they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count

from auditloom.functions.dates import week_start
from auditloom.operators.summaries import error_count_map, explode_error_counts
from auditloom.plans.events.audit import EVENT_DATES, event_suite
from auditloom.sources.batches import KeyedTable
from auditloom.sources.sheets import SPORT_EVENTS
from auditloom.sources.tables import get_incremental_sheet_source, clean_sheet
from auditloom.streaming.job import StreamingJob, advance_state


class WeeklyErrorCountsJob(StreamingJob):
    """Upsert error counts into ``summary``. The state holds one row of counters per calendar week."""

    name = "stream_weekly_error_counts"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.summary = KeyedTable(spark, f"{self.folder}/summary", ["week_start"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = clean_sheet(stream_df, SPORT_EVENTS)
        week = week_start(coalesce(*EVENT_DATES, "loaded_at")).alias("week_start")
        return events_df.groupBy(week).agg(
            error_count_map(events_df, event_suite()).alias("tally"),
            count("*").alias("week_rows"),
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        if self.summary.has(batch_name):
            advance_state(batch_df)
            return
        self.summary.upsert(batch_name, explode_error_counts(batch_df))


def stream_weekly_error_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count event errors per week as records arrive, and return the stored summary.

    Events are assigned to a week by start date, falling back to end date and then load time.
    ``week_rows`` is the total number of events in the week.
    """
    job = WeeklyErrorCountsJob(spark, output_dir)
    job.catch_up(get_incremental_sheet_source(spark, data_dir, SPORT_EVENTS))
    return job.summary.read().select("week_start", "error", "error_count", "week_rows")
