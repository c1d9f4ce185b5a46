"""Per-player analytics and player base trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    expr,
    lag,
    lead,
    row_number,
    trunc,
)

from tankledger.functions.days import SECONDS_PER_DAY, utc_day_start, utc_date
from tankledger.functions.metrics import (
    RATES,
    derived_metrics,
    sum_columns,
    sum_columns_or_zero,
)
from tankledger.operators.joins import broadcast_if_small, prepare_lookup
from tankledger.operators.periods import with_period_bounds
from tankledger.operators.ranking import with_rank_counts
from tankledger.operators.snapshots import (
    filter_as_of,
    get_current_pairs,
    latest_snapshot,
    get_latest_by_condition,
    select_mode_counters,
    history_window,
    with_tier,
)
from tankledger.schemas import PLAYER_TANK_KEY, PLAYER_KEY, REPORT_COUNTERS
from tankledger.sources.scratch import checkpoint, checkpoint_with_metrics


def get_current_players(players: DataFrame) -> DataFrame:
    """Return each player's latest state for regular battles, snapshot count and maximum `last_battle_time`."""
    state_cols = ["collected_date", "nickname", "clan_id", "last_battle_time"]
    return (
        select_mode_counters(players)
        .groupBy(PLAYER_KEY)
        .agg(
            expr(
                f"max_by(struct({', '.join([*state_cols, *REPORT_COUNTERS])}), collected_date) AS newest"
            ),
            expr("max(last_battle_time) AS max_last_battle_time"),
            expr("count(*) AS snapshots"),
        )
        .select("*", "newest.*")
        .select(
            "player_id",
            *state_cols,
            "max_last_battle_time",
            "snapshots",
            *REPORT_COUNTERS,
        )
    )


def with_nickname(rows: DataFrame, players: DataFrame) -> DataFrame:
    """Add each player's current `nickname`. If `rows` is small, only the matching players' history is shuffled."""
    rows, row_count = checkpoint_with_metrics(rows, "count(*)")
    matched = players.join(
        broadcast_if_small(rows.select(PLAYER_KEY), row_count), PLAYER_KEY, "left_semi"
    )
    return rows.join(
        latest_snapshot(matched, PLAYER_KEY).select("player_id", "nickname"),
        PLAYER_KEY,
        "left",
    )


def current_player_tanks(
    history: DataFrame, tanks: DataFrame, min_tier: int = 7
) -> DataFrame:
    """Return each player's current lifetime rates for every tank at or above `min_tier`."""
    # Filter by tier before the shuffle and add tank names after it.
    filtered_history = with_tier(history, tanks, min_tier=min_tier).select(
        history.columns
    )
    return (
        with_tier(get_current_pairs(filtered_history), tanks)
        .withColumns(derived_metrics())
        .select(
            *PLAYER_TANK_KEY,
            "tank_name",
            "tier",
            "collected_date",
            "mark_of_mastery",
            "battles",
            *RATES,
        )
    )


def compare_all_players_by_tier(
    history: DataFrame, tanks: DataFrame, tiers: Sequence[int]
) -> DataFrame:
    """Compute lifetime rates, deltas from the tier-wide rates and the exact damage percentile per player and tier."""
    counters = ["battles", "wins", "hits", "shots", "damage_dealt"]
    rates = ["winrate", "accuracy", "avg_damage_dealt"]
    # Repartition by player so that selecting the latest snapshots and aggregating them share one shuffle.
    tier_history = with_tier(history, tanks, tiers).repartition("player_id")
    per_player = checkpoint(
        latest_snapshot(tier_history, [*PLAYER_TANK_KEY, "tier"])
        .groupBy("player_id", "tier")
        .agg(*sum_columns_or_zero(counters))
        .withColumns(derived_metrics(rates))
    )
    tier_rates = {f"tier_{name}": rate for name, rate in derived_metrics(rates).items()}
    per_tier = (
        per_player.groupBy("tier")
        .agg(*sum_columns(counters))
        .withColumns(tier_rates)
        .drop(*counters)
    )
    return (
        with_rank_counts(per_player, "avg_damage_dealt", ["tier"])
        .join(broadcast(per_tier), "tier")
        .selectExpr(
            "player_id",
            "tier",
            "battles",
            *rates,
            *[f"{name} - tier_{name} AS {name}_delta" for name in rates],
            "(peers - above) / peers * 100 AS damage_percentile",
        )
    )


def compute_performance_index(history: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute each player's ratios of actual to expected results, where 1 is average.

    Expected results are the all-player averages for the same number of battles on the same tanks.
    """
    metrics = ["wins", "damage_dealt", "frags", "spotted"]
    pairs = checkpoint(
        get_current_pairs(history, blacklist)
        .select(*PLAYER_TANK_KEY, "battles", *metrics)
        .dropna()
        .filter("battles > 0")
    )
    tank_averages = pairs.groupBy("tank_id").agg(
        *[expr(f"sum({c}) / sum(battles) AS {c}_norm") for c in metrics]
    )
    ratios = [
        expr(f"try_divide(sum({c}), greatest(sum(battles * {c}_norm), 0)) AS {c}_ratio")
        for c in metrics
    ]
    return (
        pairs.join(prepare_lookup(tank_averages), "tank_id")
        .groupBy(PLAYER_KEY)
        .agg(expr("count(*) AS tanks_count"), *sum_columns(["battles"]), *ratios)
    )


def build_rating_ladder(
    players: DataFrame, as_of: int, days_back: int = 30
) -> DataFrame:
    """Rank rating-mode players by matchmaking rating at `as_of` and `days_back` days earlier. Ties share a rank."""
    columns = ["nickname", "stat_rating_battles", "stat_rating_mm_rating"]
    earlier_condition = f"collected_date <= {as_of - days_back * SECONDS_PER_DAY}"
    rated_players = checkpoint(
        get_latest_by_condition(
            filter_as_of(players, as_of),
            PLAYER_KEY,
            columns,
            now="true",
            earlier=earlier_condition,
        )
        .selectExpr(
            "player_id", "stack(2, true, now, false, earlier) AS (is_current, state)"
        )
        .filter(
            "state.stat_rating_battles > 0 AND NOT isnan(state.stat_rating_mm_rating)"
        )
        .selectExpr(
            "player_id",
            "is_current",
            "state.nickname",
            "state.stat_rating_mm_rating AS mm_rating",
        )
        .filter("mm_rating IS NOT NULL")
    )
    return (
        with_rank_counts(rated_players, "mm_rating", ["is_current"])
        .withColumn("ladder_rank", expr("above + 1"))
        .withColumn(
            "previous_rank",
            lag("ladder_rank").over(
                Window.partitionBy(PLAYER_KEY).orderBy("is_current")
            ),
        )
        .filter("is_current")
        .select("player_id", "nickname", "mm_rating", "ladder_rank", "previous_rank")
        .withColumn("places_gained", expr("previous_rank - ladder_rank"))
    )


def rolling_active_players(
    players: DataFrame, run_days: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact active player counts over rolling windows (1, 7 and 30 days by default) ending on each run day.

    Each active day starts an interval that ends before the player's next one. A player's intervals never overlap, so
    no distinct count is needed. Intervals are pre-aggregated by start and length before being exploded into days.
    """
    next_day = lead("day").over(Window.partitionBy(PLAYER_KEY).orderBy("day"))
    intervals = (
        players.filter("last_battle_time > 0")
        .withColumn("day", utc_day_start("last_battle_time"))
        .withColumn("next_day", next_day)
        .groupBy(
            "day",
            expr(
                f"least((next_day - day) DIV {SECONDS_PER_DAY}, {max(windows)}) AS length"
            ),
        )
        .agg(expr("count(*) AS players"))
        .filter("length > 0")
    )
    active_counts = (
        intervals.selectExpr("*", "explode(sequence(0, length - 1)) AS idle_days")
        .groupBy(expr(f"day + idle_days * {SECONDS_PER_DAY} AS date_int"))
        .agg(
            *[
                expr(
                    f"sum(players) FILTER (WHERE idle_days < {days}) AS active_{days}d"
                )
                for days in windows
            ]
        )
    )
    return run_days.select("date_int").join(active_counts, "date_int", "left").fillna(0)


def active_players_by_local_day(
    players: DataFrame, zone: str, period_days: Sequence[int]
) -> DataFrame:
    """Count active players per calendar date in `zone`, including each date's start time and period cutoffs."""
    # Compute the bounds once per date; any battle time on that date gives the same result.
    daily_counts = (
        with_period_bounds(
            players.filter("last_battle_time > 0"), "last_battle_time", [], zone
        )
        .groupBy("local_date")
        .agg(
            expr("min(last_battle_time) AS some_time"),
            expr("count(DISTINCT player_id) AS players_count"),
        )
    )
    cutoff_cols = [f"cutoff_{days}d" for days in period_days]
    bounds = with_period_bounds(daily_counts, "some_time", period_days, zone)
    return bounds.select("local_date", "day_start", *cutoff_cols, "players_count")


def retention_cohorts(players: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of the first snapshot. Weeks run Monday to Sunday."""
    per_player = players.groupBy(PLAYER_KEY).agg(
        F.min(trunc(utc_date("collected_date"), "week")).alias("cohort_week"),
        collect_set(trunc(utc_date("last_battle_time"), "week")).alias("weeks"),
    )
    # Append a null sentinel week for every player; its count gives the cohort size.
    weekly_counts = (
        per_player.selectExpr(
            "cohort_week", "explode(array_append(weeks, NULL)) AS week"
        )
        .groupBy("cohort_week", "week")
        .agg(expr("count(*) AS active_players"))
        .withColumn(
            "cohort_size",
            F.max("active_players").over(Window.partitionBy("cohort_week")),
        )
    )
    return weekly_counts.filter("week >= cohort_week").selectExpr(
        "cohort_week",
        "int(datediff(week, cohort_week) DIV 7) AS week_number",
        "cohort_size",
        "active_players",
        "active_players / cohort_size AS retention",
    )


def find_nickname_changes(players: DataFrame) -> DataFrame:
    """Return all nickname changes, numbered per player. Snapshots with a null nickname are skipped."""
    return (
        players.filter("nickname IS NOT NULL")
        .withColumn("old_nickname", lag("nickname").over(history_window(PLAYER_KEY)))
        .filter("nickname != old_nickname")
        .withColumn("change_number", row_number().over(history_window(PLAYER_KEY)))
        .selectExpr(
            "player_id",
            "collected_date",
            "change_number",
            "old_nickname",
            "nickname AS new_nickname",
        )
    )
