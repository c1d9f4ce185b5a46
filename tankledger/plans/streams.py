"""Incremental jobs that process files added since their last run with the same `out_dir`.

Each job stops after processing the available files unless `every_seconds` sets a polling interval.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tankledger.jobs.refresh import cycle_tables
from tankledger.operators.quality import compute_control_totals
from tankledger.plans.defaults import TIME_ZONE
from tankledger.schemas import PERIOD_DAYS, PLAYERS, RESPONSES, TANK_HISTORY
from tankledger.sources.tables import stream_table
from tankledger.sources.warehouse import Warehouse
from tankledger.streaming import (
    changes,
    cycle,
    health,
    ingest,
    rosters,
    streaks,
    totals,
)
from tankledger.streaming.batches import StreamingJob


def stream_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    time_zone: str = TIME_ZONE,
    period_days: Sequence[int] = PERIOD_DAYS,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run the full daily cycle per local date as responses arrive, reprocessing past days for late-arriving data.

    Reads `api_responses` from `landing_dir`, which defaults to `data_dir`. Each micro-batch is published as one
    version of `out_dir`. Returns the row count and control total per table and day.
    """
    warehouse = Warehouse(spark, out_dir, data_dir)
    responses_df = stream_table(
        spark, landing_dir or data_dir, RESPONSES, files_per_batch
    )
    cycle.run_daily_cycles(
        responses_df,
        StreamingJob(warehouse, "daily_cycle", every_seconds),
        time_zone,
        period_days,
    )
    return compute_control_totals(
        {table: warehouse.read(table) for table in cycle_tables(period_days)},
        by_day=True,
    )


def stream_tank_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Incrementally ingest responses into the tank history."""
    job = StreamingJob(
        Warehouse(spark, out_dir, data_dir), "tank_ingest", every_seconds
    )
    ingest.ingest_tanks(stream_table(spark, data_dir, RESPONSES, files_per_batch), job)
    return job.warehouse.read(TANK_HISTORY)


def stream_player_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Incrementally ingest responses into the player history, joining clan lookups fetched around the same time."""
    job = StreamingJob(
        Warehouse(spark, out_dir, data_dir), "player_ingest", every_seconds
    )
    ingest.ingest_players(
        stream_table(spark, data_dir, RESPONSES, files_per_batch), job
    )
    return job.warehouse.read(PLAYERS)


def stream_roster_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a change feed of players joining and leaving clans as rosters arrive."""
    job = StreamingJob(Warehouse(spark, out_dir, data_dir), "rosters", every_seconds)
    rosters.track_rosters(
        stream_table(spark, data_dir, RESPONSES, files_per_batch), job
    )
    return job.warehouse.read(rosters.ROSTER_CHANGES).drop("fetch_day")


def stream_api_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain counts of responses, failures and requested IDs per endpoint in ten-minute tumbling windows."""
    job = StreamingJob(Warehouse(spark, out_dir), "api_health", every_seconds)
    health.track_api_health(
        stream_table(spark, data_dir, RESPONSES, files_per_batch), job
    )
    return job.warehouse.read(health.API_HEALTH).drop("fetch_day")


def stream_tank_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update each tank's lifetime totals on snapshot inserts and deletes, without re-aggregating the history."""
    job = StreamingJob(
        Warehouse(spark, out_dir, data_dir), "live_totals", every_seconds
    )
    totals.track_tank_totals(
        changes.subscribe_to_changes(job, TANK_HISTORY, files_per_batch)
    )
    return job.warehouse.read(totals.LIVE_TANK_TOTALS)


def stream_activity_streaks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update each player's activity streaks on snapshot inserts and deletes. A gap over three days ends a streak."""
    job = StreamingJob(Warehouse(spark, out_dir, data_dir), "streaks", every_seconds)
    return streaks.track_streaks(
        changes.subscribe_to_changes(job, PLAYERS, files_per_batch)
    )
