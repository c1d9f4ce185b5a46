"""Tank profiles: player base and performance statistics for each tank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tankledger.functions.days import Period, day_literal
from tankledger.functions.metrics import (
    round_two_decimals,
    weighted_mean,
    rounded_integer_mean,
)
from tankledger.operators.periods import get_boundary_snapshots_bulk, strict_delta_sql
from tankledger.operators.ranking import top_rows
from tankledger.operators.snapshots import (
    filter_as_of,
    latest_snapshot,
    get_latest_by_condition,
    with_tier,
)
from tankledger.schemas import PLAYER_TANK_KEY, PAIR_FEATURES, PLAYER_KEY

FEATURE_DAYS = 30

_COUNTERS = ["battles", "wins", "damage_dealt"]


def player_tank_features(
    players: DataFrame, history: DataFrame, as_of: int, zone: str = "UTC"
) -> DataFrame:
    """Compute win rate (0 to 1), battle count and damage features for each player-tank pair.

    Features cover the account's lifetime, the pair's lifetime and the pair's last 30 days. The 30-day values are null
    unless the pair has a baseline and its battle count has increased since.
    """
    period = Period(as_of, FEATURE_DAYS, zone)
    conditions = {"newest": "true", "end_row": period.inside, "baseline": period.before}
    pairs = get_latest_by_condition(
        filter_as_of(history, as_of), PLAYER_TANK_KEY, _COUNTERS, **conditions
    )
    joined = pairs.join(
        latest_snapshot(filter_as_of(players, as_of), PLAYER_KEY), PLAYER_KEY, "left"
    )
    return _compute_features(joined.withColumn("calculated_date", day_literal(as_of)))


def player_tank_features_by_day(
    players: DataFrame, history: DataFrame, days: Sequence[int], zone: str
) -> DataFrame:
    """Compute `player_tank_features` for all given run days in a single pass over each history table."""
    periods = [Period(day, FEATURE_DAYS, zone) for day in days]
    join_keys = [*PLAYER_KEY, "calculated_date"]
    accounts = get_boundary_snapshots_bulk(
        players, PLAYER_KEY, [f"stat_all_{name}" for name in _COUNTERS], periods
    )
    pairs = get_boundary_snapshots_bulk(history, PLAYER_TANK_KEY, _COUNTERS, periods)
    return _compute_features(
        pairs.join(accounts.select(*join_keys, "newest.*"), join_keys, "left")
    )


def _compute_features(pairs: DataFrame) -> DataFrame:
    """Derive features from each pair's `newest`, `end_row` and `baseline` snapshots and its account counters."""
    features = pairs.withColumn("recent", expr(strict_delta_sql(_COUNTERS))).selectExpr(
        *PAIR_FEATURES.key,
        "try_divide(stat_all_wins, stat_all_battles) AS player_winrate",
        "stat_all_battles AS player_battles",
        "stat_all_damage_dealt AS player_damage_dealt",
        "try_divide(newest.wins, newest.battles) AS player_tank_winrate",
        "newest.battles AS player_tank_battles",
        "newest.damage_dealt AS player_tank_damage_dealt",
        "recent.wins / recent.battles AS player_tank_winrate_30d",
        "recent.battles AS player_tank_battles_30d",
        "recent.damage_dealt AS player_tank_damage_dealt_30d",
    )
    return features.select(PAIR_FEATURES.columns)


def tank_profile(features: DataFrame, tanks: DataFrame, min_tier: int = 7) -> DataFrame:
    """Compute simple and battle-weighted means of one day's `player_tank_features` per tank at or above `min_tier`."""
    profile = (
        with_tier(features, tanks, min_tier=min_tier)
        .groupBy("tank_id", "tank_name")
        .agg(
            expr("count(*) AS players_count"),
            expr("avg(player_winrate) AS players_avg_winrate"),
            weighted_mean("player_winrate", "player_battles").alias(
                "players_weighted_winrate"
            ),
            expr("sum(player_tank_battles) AS tank_battles"),
            expr("sum(player_tank_damage_dealt) AS tank_damage_dealt"),
            rounded_integer_mean("player_damage_dealt").alias(
                "players_avg_damage_dealt"
            ),
            rounded_integer_mean("player_damage_dealt", "player_battles").alias(
                "players_weighted_damage_dealt"
            ),
            expr("sum(player_tank_battles_30d) AS tank_battles_30d"),
            expr("sum(player_tank_damage_dealt_30d) AS tank_damage_dealt_30d"),
            expr("avg(player_tank_winrate) AS tank_avg_winrate"),
            weighted_mean("player_tank_winrate", "player_tank_battles").alias(
                "tank_weighted_winrate"
            ),
            expr("avg(player_tank_winrate_30d) AS tank_avg_winrate_30d"),
            weighted_mean("player_tank_winrate_30d", "player_tank_battles_30d").alias(
                "tank_weighted_winrate_30d"
            ),
        )
    )
    return profile.fillna({"tank_name": "Unknown"})


def top_tanks(profile: DataFrame, count: int = 10) -> DataFrame:
    """Return the top tanks by 30-day weighted win rate, with rates as percentages rounded to two decimals."""
    # Floating-point sums are order-dependent, so treat rates that match to nine decimals as ties.
    order_by = [
        F.round("tank_weighted_winrate_30d", 9).desc_nulls_last(),
        col("tank_id"),
    ]
    return top_rows(profile, order_by, count).select(
        "position",
        "tank_id",
        "tank_name",
        "players_count",
        round_two_decimals("players_avg_winrate", 100).alias("avg_wr"),
        round_two_decimals("players_weighted_winrate", 100).alias("weighted_wr"),
        "tank_battles",
        "tank_battles_30d",
        round_two_decimals("tank_weighted_winrate_30d", 100).alias("weighted_wr_30d"),
    )
