"""Lifetime and period aggregates, and the tank profile."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tankledger.functions.days import Period
from tankledger.jobs import aggregates
from tankledger.jobs.run import Run
from tankledger.jobs.settled import read_history_for_periods
from tankledger.operators import periods, profile
from tankledger.operators.joins import union_all
from tankledger.operators.snapshots import with_tier
from tankledger.operators.totals import tank_period_totals
from tankledger.plans.defaults import MIN_TIER, REPORT_DAYS, REPORT_TIERS, RUN_DAY
from tankledger.schemas import (
    PAIR_FEATURES,
    PERIOD_DAYS,
    PLAYERS,
    TANK_HISTORY,
    TANK_LIFETIME_STATS,
    TANK_PROFILE,
    TANKS,
    Table,
    player_period_table,
    tank_period_table,
)
from tankledger.sources.tables import Folder, resolve_time_zone
from tankledger.sources.warehouse import Warehouse


def _read_periods(run: Run, get_table: Callable[[int], Table]) -> DataFrame:
    period_days = [period.days for period in run.periods]
    return union_all(
        run.warehouse.read(get_table(days)).selectExpr(f"{days} AS period_days", "*")
        for days in period_days
    )


def tank_lifetime_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Write each tank's lifetime totals for the run day, excluding blacklisted pairs."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    aggregates.store_tank_lifetime_stats(Run(warehouse, run_day))
    return warehouse.read(TANK_LIFETIME_STATS)


def tank_period_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
    period_days: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Write each tank's active player count and results per period, by default the last 30 and 90 days."""
    run = Run(Warehouse(spark, out_dir, data_dir), run_day, period_days)
    aggregates.store_tank_period_stats(run)
    return _read_periods(run, tank_period_table)


def player_period_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
    period_days: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Write each player's regular and rating battle results per period, by default the last 30 and 90 days."""
    run = Run(Warehouse(spark, out_dir, data_dir), run_day, period_days)
    aggregates.store_player_period_stats(run)
    return _read_periods(run, player_period_table)


def restate_tank_period_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Restate the run day's stored tank statistics to exclude blacklisted pairs.

    The run day and the previous day, which serves as a comparison, are backfilled first if missing.
    """
    warehouse = Warehouse(spark, out_dir, data_dir)
    table = tank_period_table(days)
    target_periods = [
        Period.ending(day, days, warehouse.zone)
        for day in (run_day - timedelta(1), run_day)
    ]
    if missing := [
        period
        for period in target_periods
        if warehouse.read(table, [period.as_of]).isEmpty()
    ]:
        totals = tank_period_totals(
            read_history_for_periods(warehouse, TANK_HISTORY, periods=missing), missing
        )
        warehouse.upsert(table, totals, [period.as_of for period in missing])
    aggregates.restate_without_blacklist(warehouse, target_periods[-1])
    return warehouse.read(table)


def backfill_tank_lifetime_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill each tank's lifetime totals for every past run day."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    aggregates.backfill_tank_lifetime_stats(warehouse)
    return warehouse.read(TANK_LIFETIME_STATS)


def backfill_tank_period_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Backfill each tank's period results for every past run day, using only the data available on that day."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    aggregates.backfill_tank_period_stats(warehouse, days)
    return warehouse.read(tank_period_table(days))


def pair_period_deltas(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    period_days: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Return counter deltas for each player-tank pair and period."""
    folder = Folder(spark, data_dir)
    target_periods = [
        Period.ending(run_day, days, resolve_time_zone([folder]))
        for days in period_days
    ]
    history = read_history_for_periods(folder, TANK_HISTORY, periods=target_periods)
    return periods.pair_deltas_strict(history, target_periods).drop("calculated_date")


def pair_deltas_from_zero(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    days: int = REPORT_DAYS,
    tiers: Sequence[int] = REPORT_TIERS,
) -> DataFrame:
    """Return each player's period deltas on high-tier tanks, treating a missing baseline as zero."""
    folder = Folder(spark, data_dir)
    period = Period.ending(run_day, days, resolve_time_zone([folder]))
    history = read_history_for_periods(folder, TANK_HISTORY, periods=[period])
    return periods.pair_deltas_from_zero(history, folder.read(TANKS), period, tiers)


def player_tank_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Write the account, lifetime and 30-day features per player-tank pair that feed the tank profile."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    aggregates.store_pair_features(Run(warehouse, run_day))
    return warehouse.read(PAIR_FEATURES)


def tank_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
    min_tier: int = MIN_TIER,
) -> DataFrame:
    """Write the day's features, then rebuild high-tier tanks' player and performance stats from the latest features."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    aggregates.store_pair_features(Run(warehouse, run_day))
    aggregates.rebuild_tank_profile(warehouse, min_tier)
    return warehouse.read(TANK_PROFILE)


def top_tanks(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    min_tier: int = MIN_TIER,
    count: int = 10,
    stored_profile: bool = False,
) -> DataFrame:
    """Return the top high-tier tanks by battle-weighted win rate over the last 30 days.

    If `stored_profile` is set, read the profile last written by `tank_profile`, ignoring `run_day` and `min_tier`.
    """
    folder = Folder(spark, data_dir)
    if stored_profile:
        return profile.top_tanks(folder.read(TANK_PROFILE), count)
    period = Period.ending(run_day, profile.FEATURE_DAYS, resolve_time_zone([folder]))
    tanks = folder.read(TANKS)
    players = read_history_for_periods(folder, PLAYERS, period.as_of)
    high_tier_history = with_tier(
        read_history_for_periods(folder, TANK_HISTORY, periods=[period]),
        tanks,
        min_tier=min_tier,
    )
    features = profile.player_tank_features(
        players, high_tier_history, period.as_of, period.zone
    )
    return profile.top_tanks(profile.tank_profile(features, tanks, min_tier), count)
