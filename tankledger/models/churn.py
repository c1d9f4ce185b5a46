"""Churn prediction for active players."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, explode, lit

from tankledger.functions.days import SECONDS_PER_DAY
from tankledger.models.linear import fit_linear
from tankledger.sources.scratch import checkpoint

HORIZON = 30 * SECONDS_PER_DAY
# Training cutoffs, in days before the split. Each allows for a full horizon plus time to collect its last
# battles, so that late-arriving data is not labeled as churn.
TRAINING_LEADS = (35, 50, 65)

# Mostly recency and frequency: how long a player has been inactive relative to how often they usually play.
FEATURES = {
    "idle": "idle_days / 30",
    "log_idle": "log1p(idle_days)",
    "log_week": "log1p(sightings_7d)",
    "log_month": "log1p(sightings_30d)",
    "log_two_months": "log1p(sightings_60d)",
    "overdue": "log1p(idle_days) * log1p(sightings_60d)",
    "log_known": "log1p(least(known_days, 60))",
    "log_battles": "log1p(greatest(battles, 0))",
    "has_clan": "double(clan_id IS NOT NULL)",
}


def _build_examples(
    players: DataFrame, split_ts: int, training_leads: Sequence[int]
) -> DataFrame:
    """Build features and churn labels for the players active at each cutoff (`cut`): the split and each training day.

    To avoid leakage, features use only rows collected before the cutoff, and training labels only rows collected
    before the split.
    """
    cutoffs = [
        split_ts,
        *[split_ts - lead * SECONDS_PER_DAY for lead in training_leads],
    ]
    before_cutoff = "collected_date < cut"
    usable_for_label = f"(cut = {split_ts} OR collected_date < {split_ts})"
    active_in_horizon = f"{usable_for_label} AND last_battle_time >= cut AND last_battle_time < cut + {HORIZON}"
    agg_exprs = [
        f"max(last_battle_time) FILTER (WHERE {before_cutoff}) AS last_battle",
        f"(cut - min(collected_date)) / {SECONDS_PER_DAY} AS known_days",
        f"max(stat_all_battles) FILTER (WHERE {before_cutoff}) AS battles",
        f"max_by(clan_id, collected_date) FILTER (WHERE {before_cutoff}) AS clan_id",
        *[
            f"count_if({before_cutoff} AND last_battle_time >= cut - {days * SECONDS_PER_DAY}) AS sightings_{days}d"
            for days in (7, 30, 60)
        ],
        f"count_if({active_in_horizon}) = 0 AS churned",
    ]
    return (
        players.repartition("player_id")
        .withColumn("cut", explode(lit(cutoffs).cast("array<bigint>")))
        .groupBy("player_id", "cut")
        .agg(*map(F.expr, agg_exprs))
        .filter(f"last_battle >= cut - {HORIZON}")
        .withColumn(
            "idle_days", F.expr(f"greatest(cut - last_battle, 0) / {SECONDS_PER_DAY}")
        )
        .selectExpr(
            "player_id",
            "cut",
            "churned",
            *[f"{expr} AS {name}" for name, expr in FEATURES.items()],
        )
    )


def predict_churn(
    players: DataFrame, split_ts: int, training_leads: Sequence[int] = TRAINING_LEADS
) -> DataFrame:
    """Predict the probability that a player active in the 30 days before `split_ts` is inactive in the 30 days after.

    Trains a logistic regression on examples from `training_leads` days before the split. `churned` is the actual
    outcome according to the available history; it does not affect the prediction.
    """
    examples = checkpoint(_build_examples(players, split_ts, training_leads))
    training_set = examples.filter(f"cut < {split_ts}").selectExpr(
        *FEATURES, "double(churned) AS label", "1D AS weight"
    )
    log_odds = fit_linear(training_set, FEATURES, "binomial")
    if log_odds is None:
        probability = lit(
            training_set.selectExpr(
                "(count_if(label = 1) + 1) / (count(*) + 2)"
            ).first()[0]
        )
    else:
        probability = 1 / (1 + exp(-log_odds))
    return examples.filter(f"cut = {split_ts}").select(
        "player_id", "churned", probability.alias("churn_probability")
    )


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the player count, the actual and predicted churn rates, and the ROC AUC.

    The AUC is computed from a 10,000-bin histogram to avoid a global sort.
    """
    histogram = predictions.groupBy(
        F.expr("floor(churn_probability * 10000) AS step")
    ).agg(
        F.expr("count_if(churned) AS churned"),
        F.expr("count_if(NOT churned) AS stayed"),
        F.expr("sum(churn_probability) AS predicted"),
    )
    return histogram.withColumn(
        "stayed_so_far", F.sum("stayed").over(Window.orderBy("step"))
    ).selectExpr(
        "coalesce(sum(churned + stayed), 0) AS players",
        "sum(churned) / sum(churned + stayed) AS churned_share",
        "sum(predicted) / sum(churned + stayed) AS mean_probability",
        "try_divide(sum(churned * (stayed_so_far - stayed / 2)), double(sum(churned)) * sum(stayed)) AS area_under_roc",
    )
