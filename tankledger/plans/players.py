"""Player analytics queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tankledger.functions.days import midnight_epoch
from tankledger.jobs.settled import read_current
from tankledger.operators import players, similarity
from tankledger.plans.defaults import REPORT_DAYS, REPORT_TIERS, RUN_DAY, TIME_ZONE
from tankledger.schemas import (
    BLACKLIST,
    PERIOD_DAYS,
    PLAYERS,
    RUN_DAYS,
    TANK_HISTORY,
    TANKS,
)
from tankledger.sources.tables import read_table, read_tables


def compare_all_players_by_tier(
    spark: SparkSession, data_dir: str, tiers: Sequence[int] = REPORT_TIERS
) -> DataFrame:
    """Compare every player's lifetime statistics with the tier average, including their percentile in the tier."""
    return players.compare_all_players_by_tier(
        *read_current(spark, data_dir, TANK_HISTORY, TANKS), tiers
    )


def player_performance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each player against the population average for the same mix of tanks."""
    return players.compute_performance_index(
        *read_current(spark, data_dir, TANK_HISTORY, BLACKLIST)
    )


def rating_ladder(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, days: int = REPORT_DAYS
) -> DataFrame:
    """Rank all rating-mode players by matchmaking rating, as of `run_day` and `days` days earlier."""
    return players.build_rating_ladder(
        read_table(spark, data_dir, PLAYERS), midnight_epoch(run_day), days
    )


def rolling_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active player counts for every run day."""
    return players.rolling_active_players(
        *read_tables(spark, data_dir, PLAYERS, RUN_DAYS)
    )


def local_period_bounds(
    spark: SparkSession, data_dir: str, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Count active players per calendar day in `time_zone`, with each day's start time and period cutoffs."""
    return players.active_players_by_local_day(
        read_table(spark, data_dir, PLAYERS), time_zone, PERIOD_DAYS
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of players first seen in the same week."""
    return players.retention_cohorts(read_table(spark, data_dir, PLAYERS))


def nickname_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all nickname changes so that players can be looked up by their previous names."""
    return players.find_nickname_changes(read_table(spark, data_dir, PLAYERS))


def similar_players(
    spark: SparkSession, data_dir: str, min_tanks: int = 10, threshold: float = 0.7
) -> DataFrame:
    """Find players with similar sets of tanks, to identify comparable peers or alternate accounts."""
    return similarity.find_similar_players(
        *read_current(spark, data_dir, TANK_HISTORY), min_tanks, threshold
    )
