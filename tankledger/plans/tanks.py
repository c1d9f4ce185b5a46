"""Tank analytics queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tankledger.functions.days import midnight_epoch
from tankledger.jobs.settled import read_current
from tankledger.operators import similarity, tanks
from tankledger.plans.defaults import RUN_DAY
from tankledger.schemas import (
    AUDIENCE_SKETCHES,
    BLACKLIST,
    PLAYERS,
    TANK_HISTORY,
    TANKS,
)
from tankledger.sources.tables import read_table, read_tables
from tankledger.sources.warehouse import Warehouse


def daily_tank_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tank's player count and results by activity date."""
    return tanks.daily_tank_activity(read_table(spark, data_dir, TANK_HISTORY))


def tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lifetime player counts, battles and win rate by tank, by tier and overall."""
    return tanks.tier_rollup(
        *read_current(spark, data_dir, TANK_HISTORY, TANKS, BLACKLIST)
    )


def tank_trends(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compare each tank's activity and win rate over the last 30 days with the last 90 days."""
    input_dfs = read_current(
        spark,
        data_dir,
        TANK_HISTORY,
        TANKS,
        periods=tanks.trend_periods(midnight_epoch(run_day)),
    )
    return tanks.tank_trends(*input_dfs, midnight_epoch(run_day))


def tank_winrate_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tank's win rate by player skill band."""
    return tanks.tank_winrate_curves(
        *read_current(spark, data_dir, TANK_HISTORY, PLAYERS)
    )


def tank_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tank's results grouped by players' prior battle count on that tank."""
    return tanks.learning_curves(read_table(spark, data_dir, TANK_HISTORY))


def mastery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player count and median battle count by tank and mastery badge."""
    return tanks.mastery_profile(*read_current(spark, data_dir, TANK_HISTORY))


def tank_leaderboards(
    spark: SparkSession, data_dir: str, count: int = 10, min_battles: int = 100
) -> DataFrame:
    """Return the top players for each tank, ranked by damage per battle."""
    return tanks.tank_leaderboards(
        *read_current(spark, data_dir, TANK_HISTORY, PLAYERS, BLACKLIST),
        count,
        min_battles
    )


def tank_co_play(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """For each tank, return the other tanks with the highest player overlap."""
    return similarity.tank_co_play(*read_current(spark, data_dir, TANK_HISTORY), count)


def blacklist_candidates(
    spark: SparkSession, data_dir: str, min_battles: int = 50, limit: float = 3.0
) -> DataFrame:
    """Find blacklist candidates: player-tank pairs whose win rate is an outlier among that tank's players."""
    return tanks.blacklist_candidates(
        *read_current(spark, data_dir, TANK_HISTORY, BLACKLIST), min_battles, limit
    )


def detect_balance_changes(
    spark: SparkSession, data_dir: str, min_battles: int = 100
) -> DataFrame:
    """Find the day of each tank's largest win rate shift, which may indicate a balance change."""
    return tanks.balance_changes(read_table(spark, data_dir, TANK_HISTORY), min_battles)


def skill_adjusted_tank_strength(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate each tank's effect on win rate, controlling for player skill."""
    return tanks.skill_adjusted_strength(
        *read_current(spark, data_dir, TANK_HISTORY, BLACKLIST), iterations
    )


def approx_tank_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly player sketches for each tank and use them to estimate distinct players at each rollup level."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    warehouse.replace(
        AUDIENCE_SKETCHES, tanks.build_audience_sketches(warehouse.read(TANK_HISTORY))
    )
    return tanks.audience_rollup(warehouse.read(AUDIENCE_SKETCHES))


def approx_tank_damage_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (10, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of players' damage per battle for each tank."""
    return tanks.damage_quantiles(
        *read_current(spark, data_dir, TANK_HISTORY, BLACKLIST), percentiles
    )
