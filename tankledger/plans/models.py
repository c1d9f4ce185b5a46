"""Machine learning entry points. Runs also export and log any model evaluation metrics."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tankledger.functions.days import midnight_epoch
from tankledger.jobs.settled import read_current
from tankledger.models import boosting, churn, playstyles, recommendations, winrate
from tankledger.plans.defaults import SPLIT_DAY
from tankledger.schemas import PLAYERS, TANK_HISTORY, TANKS
from tankledger.sources.exports import export_single_dataset_report
from tankledger.sources.scratch import checkpoint
from tankledger.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def _export_summary(summary: DataFrame, out_dir: str | None, name: str) -> None:
    """Export a small summary DataFrame and log its rows."""
    for row in export_single_dataset_report(summary, out_dir, name, "json").collect():
        log.info("%s: %s", name, row.asDict())


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_day: date = SPLIT_DAY,
    training_leads: Sequence[int] = churn.TRAINING_LEADS,
) -> DataFrame:
    """Predict the probability that each active player will not play in the next 30 days.

    The model is trained on players who were active `training_leads` days before `split_day`.
    """
    predictions = churn.predict_churn(
        read_table(spark, data_dir, PLAYERS), midnight_epoch(split_day), training_leads
    )
    _export_summary(churn.churn_quality(predictions), out_dir, "churn_quality")
    return predictions


def forecast_pair_winrate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_day: date = SPLIT_DAY,
    training_days: int = winrate.TRAINING_DAYS,
) -> DataFrame:
    """Return the forecast and actual win rate for each player-tank pair.

    The model is trained on battles from the last `training_days` days before `split_day`.
    """
    forecasts = winrate.forecast_winrate(
        read_table(spark, data_dir, TANK_HISTORY),
        midnight_epoch(split_day),
        training_days,
    )
    _export_summary(winrate.forecast_quality(forecasts), out_dir, "forecast_quality")
    return forecasts


def playstyle_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, styles: int = 4
) -> DataFrame:
    """Cluster players by their shooting, spotting and survival statistics."""
    clusters = playstyles.cluster_playstyles(
        *read_current(spark, data_dir, PLAYERS), styles
    )
    _export_summary(playstyles.describe_styles(clusters), out_dir, "playstyles")
    return clusters


def recommend_tanks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_day: date = SPLIT_DAY,
    count: int = 5,
) -> DataFrame:
    """Recommend the tanks that each player is most likely to start playing next."""
    history, tanks = read_tables(spark, data_dir, TANK_HISTORY, TANKS)
    garages = recommendations.split_garages(history, tanks, midnight_epoch(split_day))
    model = recommendations.fit_tank_model(garages, tanks)
    model_recs = checkpoint(recommendations.recommend(garages, model, count))
    popularity_recs = recommendations.recommend(
        garages.filter("size(later) > 0"), model.by_popularity(), count
    )
    _export_summary(
        recommendations.recommendation_quality(garages, model_recs, popularity_recs),
        out_dir,
        "recommendation_quality",
    )
    return model_recs.drop("hit")


def detect_boosted_accounts(
    spark: SparkSession, data_dir: str, min_score: float = 4.5
) -> DataFrame:
    """Detect accounts with a multi-week performance spike that suggests someone else was playing."""
    return boosting.detect_boosted_accounts(
        *read_tables(spark, data_dir, TANK_HISTORY, PLAYERS), min_score
    )
