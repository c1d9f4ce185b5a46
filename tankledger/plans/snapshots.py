"""Snapshot queries over the history tables: current state, period baselines and period-end snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tankledger.functions.days import Period, midnight_epoch
from tankledger.jobs.settled import read_current, read_history_for_change_detection
from tankledger.operators import changes, periods, players, snapshots
from tankledger.plans.defaults import MIN_TIER, REPORT_DAYS, RUN_DAY
from tankledger.schemas import (
    BLACKLIST,
    PLAYER_TANK_KEY,
    PLAYERS,
    REPORT_COUNTERS,
    TANK_HISTORY,
    TANKS,
)
from tankledger.sources.tables import Folder, read_table, read_tables


def current_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's current account state."""
    return players.get_current_players(read_table(spark, data_dir, PLAYERS))


def current_player_tanks(
    spark: SparkSession, data_dir: str, min_tier: int = MIN_TIER
) -> DataFrame:
    """Return each player's current lifetime rates for each tank at or above `min_tier`."""
    return players.current_player_tanks(
        *read_current(spark, data_dir, TANK_HISTORY, TANKS), min_tier
    )


def player_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's high-water mark: the battle time a new snapshot must exceed to be stored."""
    return changes.player_high_water(
        read_history_for_change_detection(Folder(spark, data_dir), PLAYERS)
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each player-tank pair, with all columns."""
    return snapshots.latest_snapshot(
        *read_current(spark, data_dir, TANK_HISTORY), PLAYER_TANK_KEY
    )


def latest_in_period(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, days: int = REPORT_DAYS
) -> DataFrame:
    """Return each player-tank pair's latest snapshot in the period, used as the period-end snapshot."""
    period = Period(midnight_epoch(run_day), days)
    return periods.latest_in_period(
        *read_current(spark, data_dir, TANK_HISTORY, periods=[period]),
        PLAYER_TANK_KEY,
        period
    )


def latest_before_period(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, days: int = REPORT_DAYS
) -> DataFrame:
    """Return each player-tank pair's latest snapshot before the period, used as the baseline."""
    period = Period(midnight_epoch(run_day), days)
    return periods.latest_before_period(
        *read_current(spark, data_dir, TANK_HISTORY, periods=[period]),
        PLAYER_TANK_KEY,
        period
    )


def latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tank snapshots written by the most recent run."""
    return snapshots.get_latest_partition(
        read_table(spark, data_dir, TANK_HISTORY), "collected_date"
    )


def mode_counters(spark: SparkSession, data_dir: str, mode: str = "all") -> DataFrame:
    """Return the player history for one game mode (`all` or `rating`), with unprefixed counter names."""
    return snapshots.select_mode_counters(
        read_table(spark, data_dir, PLAYERS), mode
    ).select(*PLAYERS.key, *REPORT_COUNTERS)


def exclude_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tank history, excluding blacklisted player-tank pairs."""
    return snapshots.exclude_blacklist(
        *read_tables(spark, data_dir, TANK_HISTORY, BLACKLIST)
    )


def with_tier(
    spark: SparkSession, data_dir: str, min_tier: int = MIN_TIER
) -> DataFrame:
    """Return the history of tanks at or above `min_tier`, enriched with tank name and tier."""
    history_df = snapshots.with_tier(
        *read_tables(spark, data_dir, TANK_HISTORY, TANKS), min_tier=min_tier
    )
    return history_df.select(*TANK_HISTORY.columns, "tank_name", "tier")
