"""Detect account boosting: multi-week performance spikes that suggest a stronger player took over.

Performance is normalized by per-tank averages across all players, so switching to a stronger tank is not flagged.
Every range of two or more weeks, with no maximum length, is then tested against the rest of the player's history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct, trunc

from tankledger.functions.days import utc_date
from tankledger.functions.metrics import sum_columns
from tankledger.operators.joins import prepare_lookup
from tankledger.operators.players import with_nickname
from tankledger.operators.ranking import top_rows_per_group
from tankledger.operators.snapshots import compute_counter_deltas
from tankledger.schemas import PLAYER_TANK_KEY, PLAYER_KEY
from tankledger.sources.scratch import checkpoint

# Active weeks required outside a range to establish the player's baseline, capped at the length of the range.
BASELINE_WEEKS = 4
# Battles required both inside and outside a range.
MIN_BATTLES = 20
# Minimum damage relative to the player's baseline, over the whole range and in its worst week respectively.
MIN_LIFT, MIN_WEEKLY_LIFT = 1.3, 1.15
# Prior weight, in weeks, for shrinking a player's weekly variance toward the pooled variance.
PRIOR_WEEKS = 10

_SUM_COLUMNS = ["weeks", "battles", "wins", "extra_wins", "form_sum"]


def compute_weekly_form(history: DataFrame) -> DataFrame:
    """Compute battles, wins, `extra_wins` over the tank averages and `form` (log relative damage) per player-week."""
    deltas = compute_counter_deltas(
        history, PLAYER_TANK_KEY, ["battles", "wins", "damage_dealt"]
    )
    deltas = checkpoint(
        deltas.filter("wins BETWEEN 0 AND battles AND damage_dealt >= 0")
    )
    tank_baselines = deltas.groupBy("tank_id").agg(
        expr("sum(wins) / sum(battles) AS win_norm"),
        expr("sum(damage_dealt) / sum(battles) AS damage_norm"),
    )
    return (
        deltas.join(prepare_lookup(tank_baselines.filter("damage_norm > 0")), "tank_id")
        .groupBy(
            "player_id",
            trunc(utc_date("coalesce(last_battle_time, collected_date)"), "week").alias(
                "week"
            ),
        )
        .agg(
            *sum_columns(["battles", "wins"]),
            expr("sum(wins - battles * win_norm) AS extra_wins"),
            expr(
                "ln(greatest(sum(damage_dealt / damage_norm) / sum(battles), 0.1)) AS form"
            ),
        )
    )


def _build_week_ranges(weekly: DataFrame) -> DataFrame:
    """Build every range of a player's consecutive active weeks, with range (`inside`) and player (`overall`) totals.

    Range totals are differences of cumulative sums. The calendar bounds the weeks per player, and so the self-join.
    """
    player_window = Window.partitionBy(PLAYER_KEY)
    running_totals = [
        F.sum(name).over(player_window.orderBy("week")).alias(name)
        for name in _SUM_COLUMNS
    ]
    player_totals = [
        F.sum(name).over(player_window).alias(name)
        for name in [*_SUM_COLUMNS, "form_squares"]
    ]
    weeks = weekly.selectExpr(
        "*",
        "1 AS weeks",
        "battles * form AS form_sum",
        "battles * form * form AS form_squares",
    )
    weeks = weeks.withColumn("so_far", struct(*running_totals))
    range_starts = weeks.select(
        "player_id",
        col("week").alias("first_week"),
        expr(
            f"struct({', '.join(f'so_far.{name} - {name} AS {name}' for name in _SUM_COLUMNS)}) AS before"
        ),
        struct(
            *player_totals, F.max("week").over(player_window).alias("last_week")
        ).alias("overall"),
    )
    inside_sums = ", ".join(
        f"so_far.{name} - before.{name} AS {name}" for name in _SUM_COLUMNS
    )
    return (
        range_starts.join(
            weeks.select("player_id", "week", "form", "so_far"), PLAYER_KEY
        )
        .filter("week >= first_week")
        .withColumn(
            "weakest",
            expr("min(form) OVER (PARTITION BY player_id, first_week ORDER BY week)"),
        )
        .selectExpr(
            "player_id",
            "first_week",
            "overall",
            f"struct({inside_sums}, week AS last_week, weakest) AS inside",
        )
        .filter("inside.weeks > 1")
    )


def _estimate_pooled_variance(weekly: DataFrame) -> float:
    """Estimate the pooled within-player variance of weekly form, scaled to a single battle."""
    rss = "sum(battles * form * form) - pow(sum(battles * form), 2) / sum(battles)"
    per_player = weekly.groupBy(PLAYER_KEY).agg(
        expr(f"{rss} AS scatter"), expr("count(*) - 1 AS freedom")
    )
    # Only players with enough weeks for a range and an equally long baseline are tested.
    eligible_players = per_player.filter("freedom >= 3")
    return max(
        eligible_players.selectExpr("try_divide(sum(scatter), sum(freedom))").first()[0]
        or 0.0,
        1e-6,
    )


def detect_boosted_accounts(
    history: DataFrame, players: DataFrame, min_score: float = 4.5
) -> DataFrame:
    """Return each flagged player's highest-scoring week range, with evidence for manual review before blacklisting.

    A range must show clearly higher damage in every week, and more wins, than the player's tank-adjusted baseline.
    `damage_z` and `win_z` are the z-scores of these increases. `score` combines them, giving damage double weight
    because it needs far fewer battles to show an effect. `ongoing` marks a range that ends in the player's latest
    week, which may also reflect real improvement.
    """
    weekly = checkpoint(compute_weekly_form(history))
    outside_sums = ", ".join(
        f"overall.{name} - inside.{name} AS {name}" for name in _SUM_COLUMNS
    )
    explained_ss = " + ".join(
        f"pow({side}.form_sum, 2) / {side}.battles" for side in ("inside", "outside")
    )
    smoothed_rss = f"overall.form_squares - ({explained_ss}) + {PRIOR_WEEKS * _estimate_pooled_variance(weekly)}D"
    flagged_ranges = (
        _build_week_ranges(weekly)
        .withColumn("outside", expr(f"struct({outside_sums})"))
        .filter(f"least(inside.battles, outside.battles) >= {MIN_BATTLES}")
        .filter(f"outside.weeks >= least(inside.weeks, {BASELINE_WEEKS})")
        .selectExpr(
            "*",
            "outside.form_sum / outside.battles AS usual_form",
            "inside.form_sum / inside.battles - usual_form AS form_rise",
            "inside.extra_wins / inside.battles - outside.extra_wins / outside.battles AS win_rise",
            "1 / inside.battles + 1 / outside.battles AS scarcity",
            f"({smoothed_rss}) / (overall.weeks - 2 + {PRIOR_WEEKS}) AS noise",
            "form_rise / sqrt(noise * scarcity) AS damage_z",
            "win_rise / sqrt(scarcity / 4) AS win_z",
            "(2 * damage_z + win_z) / sqrt(5) AS score",
        )
        .filter(
            f"exp(form_rise) >= {MIN_LIFT} AND exp(inside.weakest - usual_form) >= {MIN_WEEKLY_LIFT}"
        )
        .filter(f"score >= {min_score} AND win_z > 0")
    )
    sort_order = [desc("score"), col("first_week"), col("inside.last_week")]
    return (
        top_rows_per_group(flagged_ranges, "player_id", sort_order, 1)
        .transform(with_nickname, players)
        .selectExpr(
            "player_id",
            "nickname",
            "first_week",
            "inside.last_week",
            "inside.battles",
            "inside.wins / inside.battles * 100 AS winrate",
            "outside.wins / outside.battles * 100 AS usual_winrate",
            "exp(form_rise) AS damage_lift",
            "damage_z",
            "win_z",
            "score",
            "inside.last_week = overall.last_week AS ongoing",
        )
    )
