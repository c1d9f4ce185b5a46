"""Clan analytics queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tankledger.functions.days import Period, midnight_epoch
from tankledger.jobs.settled import read_current
from tankledger.operators import clans
from tankledger.plans.defaults import REPORT_DAYS, RUN_DAY
from tankledger.schemas import CLAN_MEMBERS, CLANS, PLAYERS, TANK_HISTORY, TANKS
from tankledger.sources.tables import read_table, read_tables


def clan_leaderboard(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    days: int = REPORT_DAYS,
    min_battles: int = 100,
) -> DataFrame:
    """Rank clans by their current members' recent win rate."""
    period = Period(midnight_epoch(run_day), days)
    tables = read_current(
        spark, data_dir, PLAYERS, CLAN_MEMBERS, CLANS, periods=[period]
    )
    return clans.clan_leaderboard(*tables, period, min_battles)


def clan_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each player's clan membership intervals, since the membership table keeps no history."""
    return clans.build_membership_intervals(read_table(spark, data_dir, PLAYERS))


def clan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player transfers by source and destination clan."""
    return clans.count_clan_transfers(read_table(spark, data_dir, PLAYERS))


def clan_tier_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tank battles per tier, attributed to the player's clan at the time they were played."""
    return clans.clan_tier_activity(
        *read_tables(spark, data_dir, TANK_HISTORY, PLAYERS, TANKS)
    )


def discovery_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crawl rounds needed to reach each clan from the largest, traversing shared players."""
    return clans.discovery_rounds(
        *read_tables(spark, data_dir, PLAYERS, CLAN_MEMBERS, CLANS)
    )


def clan_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of clans linked by repeated player transfers, such as a main clan and its academies."""
    return clans.clan_families(read_table(spark, data_dir, PLAYERS))


def clan_prestige(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score each clan by its incoming player transfers, weighted by the prestige of the source clans."""
    return clans.clan_prestige(read_table(spark, data_dir, PLAYERS), iterations)
