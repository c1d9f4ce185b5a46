"""Forecast a player's win rate on a tank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from tankledger.functions.days import SECONDS_PER_DAY
from tankledger.models.linear import fit_linear
from tankledger.operators.joins import prepare_lookup
from tankledger.operators.snapshots import get_latest_by_condition
from tankledger.schemas import PLAYER_TANK_KEY
from tankledger.sources.scratch import checkpoint

# Training labels come from battles in this many days before the split; their features use all earlier history.
TRAINING_DAYS = 30

_PLAYER_WINDOW = "OVER (PARTITION BY is_training, player_id)"
# Each feature is a per-battle deviation from the average. The pseudocount added to battles shrinks small samples.
FEATURES = {
    "tank_edge": "tank_winrate - mean_winrate",
    "pair_edge": "(past.wins - past.battles * mean_winrate) / (past.battles + 200)",
    "win_skill": f"sum(past.wins - past.battles * tank_winrate) {_PLAYER_WINDOW} / (sum(past.battles) {_PLAYER_WINDOW} + 100)",
    # Damage is far less noisy than win rate, so it needs fewer battles to estimate skill.
    "damage_skill": f"sum(past.battles * (relative_damage - 1)) {_PLAYER_WINDOW} / (sum(past.battles) {_PLAYER_WINDOW} + 20)",
}


def _build_examples(history: DataFrame, split_ts: int, training_days: int) -> DataFrame:
    """Build training and test examples from each player-tank pair's `past` counters and subsequent battles and wins."""
    snapshot_conditions = {
        "earlier": f"collected_date < {split_ts - training_days * SECONDS_PER_DAY}",
        "at_split": f"collected_date < {split_ts}",
        "newest": "true",
    }
    return (
        get_latest_by_condition(
            history,
            PLAYER_TANK_KEY,
            ["battles", "wins", "damage_dealt"],
            **snapshot_conditions,
        )
        .selectExpr(
            *PLAYER_TANK_KEY,
            "stack(2, true, earlier, at_split, false, at_split, newest) AS (is_training, past, later)",
        )
        .filter("past IS NOT NULL")
        .selectExpr(
            *PLAYER_TANK_KEY,
            "is_training",
            "later.battles - past.battles AS battles",
            "later.wins - past.wins AS wins",
            "if(past.battles > 0 AND past.wins BETWEEN 0 AND past.battles, past, NULL) AS past",
        )
    )


def _compute_tank_baselines(examples: DataFrame) -> DataFrame:
    split_window = "OVER (PARTITION BY is_training)"
    return (
        examples.groupBy("is_training", "tank_id")
        .agg(
            *[
                F.expr(f"coalesce(sum(past.{name}), 0) AS {name}")
                for name in ("battles", "wins", "damage_dealt")
            ]
        )
        .withColumn(
            "mean_winrate",
            F.expr(
                f"(sum(wins) {split_window} + 1) / (sum(battles) {split_window} + 2)"
            ),
        )
        .selectExpr(
            "is_training",
            "tank_id",
            "mean_winrate",
            "(wins + 500 * mean_winrate) / (battles + 500) AS tank_winrate",
            "try_divide(damage_dealt, battles) AS tank_damage",
        )
    )


def forecast_winrate(
    history: DataFrame, split_ts: int, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Return the predicted win rate and actual battles and wins for each player-tank pair active after `split_ts`.

    Trains a battle-weighted regression on tank, player and pair features over the last `training_days` before the
    split. Rows collected at or after the split do not affect the prediction.
    """
    examples = checkpoint(_build_examples(history, split_ts, training_days))
    relative_damage = "least(greatest(coalesce(try_divide(past.damage_dealt / past.battles, tank_damage), 1), 0), 4)"
    dataset = checkpoint(
        examples.join(
            prepare_lookup(_compute_tank_baselines(examples)),
            ["is_training", "tank_id"],
        )
        .withColumn("relative_damage", F.expr(relative_damage))
        .withColumns(
            {name: F.expr(f"coalesce({expr}, 0D)") for name, expr in FEATURES.items()}
        )
        .filter("battles > 0 AND wins BETWEEN 0 AND battles")
        .select(
            *PLAYER_TANK_KEY,
            "is_training",
            "battles",
            "wins",
            "mean_winrate",
            *FEATURES,
        )
        .selectExpr(
            "*", "wins / battles - mean_winrate AS label", "double(battles) AS weight"
        )
    )
    predictor = fit_linear(dataset.filter("is_training"), FEATURES, "gaussian")
    winrate_delta = col("pair_edge") if predictor is None else predictor
    clipped = F.round(
        least(greatest(col("mean_winrate") + winrate_delta, lit(0.0)), lit(1.0)), 6
    )
    return dataset.filter("NOT is_training").select(
        *PLAYER_TANK_KEY, "battles", "wins", clipped.alias("predicted_winrate")
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Return one row with the pair count and the battle-weighted MSE of the model and of the best constant baseline."""
    return forecasts.selectExpr(
        "count(*) AS pairs",
        "sum(battles * pow(wins / battles - predicted_winrate, 2)) / sum(battles) AS model_error",
        "sum(wins / battles * wins) / sum(battles) - pow(sum(wins) / sum(battles), 2) AS constant_error",
    )
