"""Per-tank analytics.

Player-tank pairs can be heavily skewed towards one tank. They are therefore partially aggregated before being
shuffled by tank, and windows partitioned by tank run only on the reduced data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    hll_sketch_agg,
    lit,
    percentile_approx,
    trunc,
)

from tankledger.functions.days import Period, utc_date
from tankledger.functions.metrics import (
    derived_metrics,
    safe_ratio,
    sum_columns,
    sum_columns_or_zero,
    weighted_mean,
)
from tankledger.operators.joins import broadcast_if_small, prepare_lookup, spread
from tankledger.operators.players import with_nickname
from tankledger.operators.ranking import top_rows_per_group
from tankledger.operators.snapshots import (
    get_current_pairs,
    compute_counter_deltas,
    latest_snapshot,
    with_tier,
)
from tankledger.operators.totals import tank_period_totals
from tankledger.schemas import PLAYER_TANK_KEY, PLAYER_KEY
from tankledger.sources.scratch import checkpoint, checkpoint_with_metrics

# 2^13 registers: a sketch of about 4 KB with a standard error near 1%.
SKETCH_PRECISION = 13
# A percentile's relative rank error within a tank's players is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Inclusive lower bound of each experience band, in battles.
EXPERIENCE_BANDS = (0, 10, 25, 50, 100, 250, 500, 1_000)


def daily_tank_activity(history: DataFrame) -> DataFrame:
    """Aggregate player counts and results per tank and day, by battle date rather than collection date."""
    counters = ["battles", "wins", "damage_dealt", "frags"]
    return (
        compute_counter_deltas(history, PLAYER_TANK_KEY, counters)
        .groupBy(
            "tank_id",
            utc_date("coalesce(last_battle_time, collected_date)").alias(
                "activity_date"
            ),
        )
        .agg(expr("count(DISTINCT player_id) AS players_count"), *sum_columns(counters))
    )


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup of empty input still produces a grand total."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def tier_rollup(
    history: DataFrame, tanks: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Roll up lifetime player counts and results at tank, tier and overall `grain`. Unknown tanks have a null tier."""
    counters = ["battles", "wins", "damage_dealt"]
    player_window = "OVER (PARTITION BY player_id ORDER BY tier)"
    # Flag one pair per player, and one per player and tier, so that distinct counts become additive in the rollup.
    per_tank = (
        get_current_pairs(history.repartition("player_id"), blacklist)
        .join(tanks, "tank_id", "left")
        .selectExpr(
            "*",
            f"row_number() {player_window} = 1 AS is_first",
            f"lag(tier) {player_window} AS previous_tier",
        )
        .groupBy("tier", "tank_id")
        .agg(
            expr("count(*) AS tank_players"),
            expr(
                "count_if(is_first OR tier IS DISTINCT FROM previous_tier) AS tier_players"
            ),
            expr("count_if(is_first) AS all_players"),
            *sum_columns(counters),
        )
    )
    player_count_sql = "CASE grouping_id() WHEN 0 THEN sum(tank_players) WHEN 1 THEN sum(tier_players) ELSE sum(all_players) END"
    return (
        _append_null_row(per_tank)
        .rollup("tier", "tank_id")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'tank' WHEN 1 THEN 'tier' ELSE 'all' END AS grain"
            ),
            expr(f"coalesce({player_count_sql}, 0) AS players_count"),
            *sum_columns_or_zero(counters),
        )
        .filter("players_count > 0 OR grain = 'all'")
        .select("grain", "tier", "tank_id", "players_count", *counters)
        .withColumns(derived_metrics(["winrate"]))
    )


def trend_periods(as_of: int) -> list[Period]:
    """Return the periods that `tank_trends` compares."""
    return [Period(as_of, 30), Period(as_of, 90)]


def tank_trends(history: DataFrame, tanks: DataFrame, as_of: int) -> DataFrame:
    """Compare each tank's win rate and share of its tier's battles between the last 30 and 90 days."""
    totals = tank_period_totals(history, trend_periods(as_of), ["battles", "wins"])
    metric_templates = {
        "battles": "coalesce(sum(battles) {}, 0)",
        "winrate": "max(wins / battles * 100) {}",
    }
    pivoted = totals.groupBy("tank_id").agg(
        *[
            expr(template.format(f"FILTER (WHERE period_days = {days})")).alias(
                f"{name}_{days}d"
            )
            for name, template in metric_templates.items()
            for days in (30, 90)
        ]
    )
    tier_battles = {
        days: f"sum(battles_{days}d) OVER (PARTITION BY tier)" for days in (30, 90)
    }
    shares = {
        f"share_{days}d": safe_ratio(f"battles_{days}d", total, 100)
        for days, total in tier_battles.items()
    }
    return (
        with_tier(pivoted, tanks)
        .withColumns(shares)
        .selectExpr(
            "tank_id",
            "tier",
            "battles_30d",
            "battles_90d",
            "share_30d",
            "share_90d",
            "share_30d - share_90d AS share_change",
            "winrate_30d",
            "winrate_90d",
            "winrate_30d - winrate_90d AS winrate_change",
        )
    )


def tank_winrate_curves(history: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each tank's win rate per two-percentage-point `band` of its players' overall win rate.

    A curve above `owners_winrate` means players perform better on this tank than on their other tanks.
    """
    # Integer division assigns a player exactly on a boundary to the higher band.
    scaled_wins = "CAST(stat_all_wins AS DECIMAL(19, 0)) * 50"
    player_bands = (
        latest_snapshot(players, PLAYER_KEY)
        .filter("stat_all_battles > 0 AND stat_all_wins IS NOT NULL")
        .selectExpr(
            "player_id",
            f"2 * (({scaled_wins} - pmod({scaled_wins}, stat_all_battles)) DIV stat_all_battles) AS band",
            "stat_all_wins / stat_all_battles * 100 AS overall_winrate",
        )
    )
    return (
        get_current_pairs(history)
        .filter("battles > 0 AND wins IS NOT NULL")
        .join(player_bands, PLAYER_KEY)
        .groupBy("tank_id", "band")
        .agg(
            expr("count(*) AS players_count"),
            *sum_columns(["battles"]),
            expr("sum(wins) / sum(battles) * 100 AS tank_winrate"),
            weighted_mean("overall_winrate", "battles").alias("owners_winrate"),
        )
    )


def learning_curves(history: DataFrame) -> DataFrame:
    """Aggregate each tank's results by `experience`, the band of the player's prior battle count on that tank.

    This shows how long a tank takes to learn, which lifetime rates hide by combining early and later battles.
    """
    counters = ["battles", "wins", "damage_dealt"]
    prior_battles = "lifetime_battles - battles"
    band_cases = " ".join(
        f"WHEN {prior_battles} >= {start} THEN {start}"
        for start in reversed(EXPERIENCE_BANDS)
    )
    return (
        compute_counter_deltas(history, PLAYER_TANK_KEY, counters)
        .filter(
            f"{prior_battles} >= 0 AND wins BETWEEN 0 AND battles AND damage_dealt >= 0"
        )
        .groupBy("tank_id", expr(f"CASE {band_cases} END AS experience"))
        .agg(expr("count(DISTINCT player_id) AS players_count"), *sum_columns(counters))
        .withColumns(derived_metrics(["winrate", "avg_damage_dealt"]))
        .drop("wins", "damage_dealt")
    )


def mastery_profile(history: DataFrame) -> DataFrame:
    """Compute the player count, share of the tank's players and exact median battles per tank and mastery badge.

    The median is computed from a histogram of battle counts, whose size does not grow with the number of players.
    """
    group_keys = ["tank_id", "mark_of_mastery"]
    histogram = (
        get_current_pairs(history)
        .filter("mark_of_mastery IS NOT NULL AND battles > 0")
        .groupBy(*group_keys, "battles")
        .agg(expr("count(*) AS players"))
    )
    badge_window = Window.partitionBy(*group_keys)
    count_cols = {
        "so_far": F.sum("players").over(badge_window.orderBy("battles")),
        "players_count": F.sum("players").over(badge_window),
    }
    median_low, median_high = [
        f"min(battles) FILTER (WHERE 2 * so_far {op} players_count)"
        for op in (">=", ">")
    ]
    return (
        histogram.withColumns(count_cols)
        .groupBy(*group_keys, "players_count")
        .agg(expr(f"{median_low} / 2 + {median_high} / 2 AS median_battles"))
        .withColumn(
            "share",
            expr("players_count / sum(players_count) OVER (PARTITION BY tank_id)"),
        )
        .select(*group_keys, "players_count", "share", "median_battles")
    )


def tank_leaderboards(
    history: DataFrame,
    players: DataFrame,
    blacklist: DataFrame,
    top_n: int = 10,
    min_battles: int = 100,
) -> DataFrame:
    """Return each tank's top players by damage per battle, with their current nicknames."""
    eligible_pairs = (
        get_current_pairs(history, blacklist)
        .filter(f"battles >= {max(min_battles, 1)} AND damage_dealt IS NOT NULL")
        .withColumn("avg_damage_dealt", expr("damage_dealt / battles"))
    )
    order_by = [desc("avg_damage_dealt"), desc("battles"), col("player_id")]
    return (
        top_rows_per_group(eligible_pairs, "tank_id", order_by, top_n)
        .transform(with_nickname, players)
        .select(
            "tank_id",
            "position",
            "player_id",
            "nickname",
            "battles",
            "avg_damage_dealt",
        )
    )


def blacklist_candidates(
    history: DataFrame,
    blacklist: DataFrame,
    min_battles: int = 50,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Find non-blacklisted pairs whose absolute win rate z-score among the tank's players exceeds `z_threshold`."""
    pairs = checkpoint(
        get_current_pairs(history, blacklist)
        .filter(f"battles >= {max(min_battles, 1)} AND wins IS NOT NULL")
        .selectExpr(*PLAYER_TANK_KEY, "battles", "wins / battles * 100 AS winrate")
    )
    tank_stats = (
        pairs.groupBy("tank_id")
        .agg(
            expr("avg(winrate) AS tank_mean"),
            expr("stddev_samp(winrate) AS tank_stddev"),
            expr("min(winrate) < max(winrate) AS varies"),
        )
        .filter("varies")
    )
    return (
        pairs.join(prepare_lookup(tank_stats), "tank_id")
        .withColumn("z_score", expr("try_divide(winrate - tank_mean, tank_stddev)"))
        .filter(F.abs("z_score") > z_threshold)
        .select(
            *PLAYER_TANK_KEY,
            "battles",
            "winrate",
            "tank_mean",
            "tank_stddev",
            "z_score",
        )
    )


def balance_changes(history: DataFrame, min_battles: int = 100) -> DataFrame:
    """Find the date of each tank's most significant win rate change point, using a two-proportion z-test."""
    daily_totals = (
        compute_counter_deltas(history, PLAYER_TANK_KEY, ["battles", "wins"])
        .filter("wins BETWEEN 0 AND battles")
        .groupBy("tank_id", "collected_date")
        .agg(*sum_columns(["battles", "wins"]))
    )
    running_window = "OVER (PARTITION BY tank_id ORDER BY collected_date)"
    tank_window = "OVER (PARTITION BY tank_id)"
    splits = (
        daily_totals.selectExpr(
            "tank_id",
            "collected_date AS change_date",
            *[
                f"sum({name}) {running_window} - {name} AS {name}_before"
                for name in ("battles", "wins")
            ],
            *[
                f"sum({name}) {tank_window} - sum({name}) {running_window} + {name} AS {name}_after"
                for name in ("battles", "wins")
            ],
            f"sum(wins) {tank_window} / sum(battles) {tank_window} AS pooled",
        )
        .filter(
            f"least(battles_before, battles_after) >= {max(min_battles, 1)} AND pooled > 0 AND pooled < 1"
        )
        .withColumns(
            {
                f"winrate_{side}": expr(f"wins_{side} / battles_{side}")
                for side in ("before", "after")
            }
        )
    )
    standard_error = (
        "sqrt(pooled * (1 - pooled) * (1 / battles_before + 1 / battles_after))"
    )
    scored_splits = splits.withColumn(
        "z_score", expr(f"(winrate_after - winrate_before) / {standard_error}")
    )
    order_by = [expr("round(abs(z_score), 9)").desc(), col("change_date")]
    return top_rows_per_group(scored_splits, "tank_id", order_by, 1).select(
        "tank_id",
        "change_date",
        "battles_before",
        "battles_after",
        "winrate_before",
        "winrate_after",
        "z_score",
    )


def build_audience_sketches(history: DataFrame) -> DataFrame:
    """Compute the snapshot count and a HyperLogLog sketch of player IDs per tank and UTC battle month."""
    return (
        history.filter("last_battle_time > 0")
        .groupBy(
            "tank_id", trunc(utc_date("last_battle_time"), "month").alias("month_start")
        )
        .agg(
            expr("count(*) AS snapshots"),
            hll_sketch_agg("player_id", SKETCH_PRECISION).alias("players"),
        )
    )


def audience_rollup(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct players per tank and month, per tank, per month and overall."""
    grain = "element_at(array('tank_month', 'tank', 'month', 'all'), int(grouping_id()) + 1)"
    return (
        _append_null_row(sketches)
        .cube("tank_id", "month_start")
        .agg(
            expr(grain).alias("grain"),
            *sum_columns_or_zero(["snapshots"]),
            expr("hll_sketch_estimate(hll_union_agg(players)) AS approx_players"),
        )
        .filter("snapshots > 0 OR grain = 'all'")
        .select("grain", "tank_id", "month_start", "snapshots", "approx_players")
    )


def damage_quantiles(
    history: DataFrame, blacklist: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of damage per battle across each tank's players."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        get_current_pairs(history, blacklist)
        .filter("battles > 0 AND damage_dealt IS NOT NULL")
        .groupBy("tank_id")
        .agg(
            expr("count(*) AS players_count"),
            percentile_approx(
                expr("damage_dealt / battles"), fractions, QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .selectExpr(
            "tank_id",
            "players_count",
            "posexplode(quantiles) AS (place, avg_damage_dealt)",
        )
        .select(
            "tank_id",
            get(lit(list(percentiles)), "place").alias("pct"),
            "players_count",
            "avg_damage_dealt",
        )
    )


def skill_adjusted_strength(
    history: DataFrame,
    blacklist: DataFrame,
    iterations: int = 10,
    prior_battles: int = 100,
) -> DataFrame:
    """Estimate each tank's win rate, controlling for player skill.

    A pair's win rate is modelled as the overall mean plus the player's skill plus the tank's effect. Skills and
    effects are fitted alternately, each shrunk towards 0 as if it had `prior_battles` more battles at the mean.

    Pairs are partitioned by player and cached, so each iteration computes skills locally and shuffles only
    per-tank sums.
    """
    pairs = get_current_pairs(history, blacklist).filter(
        "battles > 0 AND wins BETWEEN 0 AND battles"
    )
    pairs, pair_count = checkpoint_with_metrics(
        pairs.select(*PLAYER_TANK_KEY, "battles", "wins"), "count(*)"
    )
    # Spark does not coalesce small cached partitions, so derive the partition count from the row count.
    pairs = (
        spread(pairs, "player_id", at_most=pair_count // 20_000 + 1)
        .sortWithinPartitions("player_id")
        .persist()
    )
    player_window = "OVER (PARTITION BY player_id)"
    skill = f"sum(wins - battles * adjusted_winrate) {player_window} / (sum(battles) {player_window} + {prior_battles})"
    try:
        per_tank = pairs.groupBy("tank_id").agg(
            expr("count(*) AS players_count"), *sum_columns(["battles", "wins"])
        )
        per_tank, tank_count, mean = checkpoint_with_metrics(
            per_tank, "count(*)", "coalesce(sum(wins) / sum(battles), 0)"
        )
        tank_effect = f"sum(wins - battles * ({mean}D + skill)) / (sum(battles) + {prior_battles})"
        adjusted_winrates = per_tank.selectExpr(
            "tank_id", f"{mean}D AS adjusted_winrate"
        )
        for _ in range(iterations):
            adjusted_winrates = checkpoint(
                pairs.join(broadcast_if_small(adjusted_winrates, tank_count), "tank_id")
                .withColumn("skill", expr(skill))
                .groupBy("tank_id")
                .agg(expr(f"{mean}D + {tank_effect} AS adjusted_winrate"))
            )
    finally:
        pairs.unpersist()
    return per_tank.join(adjusted_winrates, "tank_id").selectExpr(
        "tank_id",
        "players_count",
        "battles",
        "wins / battles AS raw_winrate",
        "adjusted_winrate",
    )
