"""Models are evaluated on held-out outcomes and must not leak data from after the split."""

import random
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tankledger.functions.days import midnight_epoch
from tankledger.models import (
    boosting,
    churn,
    linear,
    playstyles,
    recommendations,
    winrate,
)
from tankledger.plans import models
from tankledger.plans.common_sql import LATEST_PAIRS, LATEST_PLAYERS, PAIR_KEY, newest
from tankledger.plans.defaults import SPLIT_DAY
from tankledger.schemas import PLAYERS, TANK_HISTORY, TANKS
from tankledger.sources.tables import read_table
from tests.support import assert_matches_sql, day, connect_duckdb, make_df, values

SPLIT_TIMESTAMP = midnight_epoch(SPLIT_DAY)


@pytest.fixture
def large(samples):
    return str(samples / "sf0.1")


def perturb_after_split(df, column, replacement_expr):
    """Replace a column's value in rows collected on or after the split day."""
    return df.withColumn(
        column,
        expr(f"if(collected_date >= {SPLIT_TIMESTAMP}, {replacement_expr}, {column})"),
    )


def test_fit_linear_ignores_constant_features_and_returns_none_on_insufficient_data(
    spark,
):
    train_df = spark.range(20).selectExpr(
        "double(id) AS x", "7D AS constant", "3 - 2D * id AS label", "1D AS weight"
    )
    predictions = train_df.select(
        "label", linear.fit_linear(train_df, ["constant", "x"], "gaussian")
    ).collect()
    assert all(
        prediction == pytest.approx(label, abs=0.01)
        for label, prediction in predictions
    )
    assert linear.fit_linear(train_df, ["constant"], "gaussian") is None
    assert linear.fit_linear(train_df.limit(1), ["x"], "gaussian") is None


def test_churn_covers_active_players_with_correct_labels(spark, data_dir):
    result = models.predict_churn(spark, data_dir)
    sql = f"""
        SELECT player_id, count(*) FILTER (last_battle_time BETWEEN {SPLIT_TIMESTAMP} AND {day(0) - 1}) = 0 AS churned
        FROM players
        GROUP BY 1 HAVING bool_or(collected_date < {SPLIT_TIMESTAMP} AND last_battle_time >= {day(-60)})"""
    assert_matches_sql(result.drop("churn_probability"), data_dir, sql)
    assert all(0 <= row.churn_probability <= 1 for row in result.collect())


def test_churn_meets_auc_and_calibration_thresholds_without_leakage(spark, large):
    players = read_table(spark, large, PLAYERS)
    result = churn.predict_churn(players, SPLIT_TIMESTAMP)
    pdf = result.toPandas()
    churned = pdf.churn_probability[pdf.churned].to_numpy()
    retained = pdf.churn_probability[~pdf.churned].to_numpy()
    auc = (churned[:, None] > retained).mean()
    assert auc >= 0.7 and abs(pdf.churn_probability.mean() - pdf.churned.mean()) <= 0.05
    assert churn.churn_quality(result).first().area_under_roc == pytest.approx(
        auc, abs=1e-3
    )
    perturbed_result = churn.predict_churn(
        perturb_after_split(players, "last_battle_time", SPLIT_TIMESTAMP - 1),
        SPLIT_TIMESTAMP,
    )
    assert values(perturbed_result.drop("churned")) == values(result.drop("churned"))


def test_forecasts_cover_pairs_active_after_split(spark, data_dir):
    result = models.forecast_pair_winrate(spark, data_dir)
    sql = f"""
        SELECT * FROM (
            SELECT {PAIR_KEY}, n.battles - o.battles AS battles, n.wins - o.wins AS wins
            FROM {LATEST_PAIRS} n
            JOIN {newest("player_tanks_stats", PAIR_KEY, f"collected_date < {SPLIT_TIMESTAMP}")} o USING ({PAIR_KEY})
        ) WHERE battles > 0 AND wins BETWEEN 0 AND battles"""
    assert_matches_sql(result.drop("predicted_winrate"), data_dir, sql)
    assert all(0 <= row.predicted_winrate <= 1 for row in result.collect())


def test_forecasts_beat_constant_baseline_without_leakage(spark, large):
    history = read_table(spark, large, TANK_HISTORY)
    result = winrate.forecast_winrate(history, SPLIT_TIMESTAMP)
    pdf = result.toPandas()
    predictions = [pdf.predicted_winrate, pdf.wins.sum() / pdf.battles.sum()]
    model_mse, baseline_mse = (
        np.average((pdf.wins / pdf.battles - pred) ** 2, weights=pdf.battles)
        for pred in predictions
    )
    assert model_mse <= 0.95 * baseline_mse
    assert tuple(winrate.forecast_quality(result).first()) == pytest.approx(
        (len(pdf), model_mse, baseline_mse)
    )
    perturbed_result = winrate.forecast_winrate(
        perturb_after_split(history, "battles", "battles + 1000"), SPLIT_TIMESTAMP
    )
    assert set(values(result.drop("battles", "wins"))) <= set(
        values(perturbed_result.drop("battles", "wins"))
    )


def test_playstyles_assign_experienced_players_to_nearest_centroid(spark, data_dir):
    result = models.playstyle_clusters(spark, data_dir)
    sql = f"""
        SELECT * FROM (
            SELECT player_id, stat_all_hits / stat_all_shots * 100 AS accuracy,
                stat_all_survived_battles / stat_all_battles * 100 AS avg_survived,
                stat_all_spotted / stat_all_battles AS avg_spotted, stat_all_shots / stat_all_battles AS avg_shots
            FROM {LATEST_PLAYERS} WHERE stat_all_battles >= 100 AND stat_all_shots > 0
        ) WHERE COLUMNS(*) IS NOT NULL"""
    assert_matches_sql(result.drop("style_id"), data_dir, sql)
    pdf = result.toPandas()
    if len(pdf):
        scaled = (pdf[playstyles.FEATURES] - pdf[playstyles.FEATURES].mean()) / pdf[
            playstyles.FEATURES
        ].std()
        centroids = scaled.groupby(pdf.style_id).mean()
        nearest = (
            ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        assert (
            list(centroids.index) == [0, 1, 2, 3]
            and (nearest == pdf.style_id).mean() >= 0.98
        )


def make_players_with_shots(spark, shots):
    counters = dict(
        stat_all_battles=100,
        stat_all_hits=0,
        stat_all_survived_battles=30,
        stat_all_spotted=10,
    )
    rows = [
        dict(player_id=n, collected_date=day(0), stat_all_shots=count, **counters)
        for n, count in enumerate(shots)
    ]
    return make_df(spark, PLAYERS, rows)


@pytest.mark.parametrize(
    "shots",
    [
        [500],
        [500, 500, 900],
        [500] * 300 + [600, 700, 90_000],
        [1000 * (n % 4 + 1) + n % 7 for n in range(400)],
    ],
)
def test_playstyles_recover_synthetic_clusters_despite_constant_features(spark, shots):
    styles = [
        style
        for _, style in values(
            playstyles.cluster_playstyles(make_players_with_shots(spark, shots)),
            "player_id",
            "style_id",
        )
    ]
    true_labels = [count // 100 for count in shots]
    assert (
        len(set(zip(true_labels, styles))) == len(set(true_labels)) == len(set(styles))
    )


def test_recommends_top_five_unowned_catalogue_tanks_per_player(spark, data_dir):
    conn = connect_duckdb(data_dir)
    catalogue = {
        tank for (tank,) in conn.execute("SELECT tank_id FROM tanks").fetchall()
    }
    sql = f"""
        SELECT player_id, list(tank_id) FROM player_tanks_stats SEMI JOIN tanks USING (tank_id)
        WHERE collected_date < {SPLIT_TIMESTAMP} GROUP BY 1"""
    owned = dict(conn.execute(sql).fetchall())
    recs_by_player = {player: [] for player in owned}
    for player, *rec in values(models.recommend_tanks(spark, data_dir)):
        recs_by_player[player].append(rec)
    for player, recs in recs_by_player.items():
        unowned = catalogue - set(owned[player])
        scores = [score for _, _, score in recs]
        assert [position for position, _, _ in recs] == list(
            range(1, min(5, len(unowned)) + 1)
        )
        assert len({tank for _, tank, _ in recs} & unowned) == len(recs)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline_without_leakage(spark, large):
    history = read_table(spark, large, TANK_HISTORY)
    tanks = read_table(spark, large, TANKS)
    garages = recommendations.split_garages(history, tanks, SPLIT_TIMESTAMP)
    model = recommendations.fit_tank_model(garages, tanks)
    model_recs, baseline_recs = (
        recommendations.recommend(garages, scorer)
        for scorer in (model, model.by_popularity())
    )
    metrics = recommendations.recommendation_quality(
        garages, model_recs, baseline_recs
    ).first()

    popularity_ranking = [
        tank for _, tank in sorted(zip(-model.owners, model.tank_ids))
    ]
    baseline_hits = sum(
        len(
            set([t for t in popularity_ranking if t not in row.tanks][:5])
            & set(row.later)
        )
        for row in garages.collect()
    )
    assert (
        metrics.most_owned_hits == baseline_hits
        and metrics.model_hits > 1.5 * baseline_hits
    )
    assert values(
        recommendations.recommend(garages, model, block_cells=480 * 130)
    ) == values(model_recs)

    pre_split_garages = recommendations.split_garages(
        history.where(f"collected_date < {SPLIT_TIMESTAMP}"), tanks, SPLIT_TIMESTAMP
    )
    pre_split_recs = recommendations.recommend(
        pre_split_garages, recommendations.fit_tank_model(pre_split_garages, tanks)
    )
    assert values(pre_split_recs.drop("hit")) == values(model_recs.drop("hit"))


def test_rarest_of_5000_tanks_contributes_to_recommendation_scores(spark):
    owned = (
        [[2 * n, 2 * n + 1] for n in range(2499) for _ in range(3)]
        + [[4998, 4999]] * 2
        + [[4998]]
    )
    rows = [
        dict(player_id=n, tank_id=tank, collected_date=day(-99))
        for n, tanks in enumerate(owned)
        for tank in tanks
    ]
    tanks = make_df(spark, TANKS, [dict(tank_id=tank) for tank in range(5000)])
    garages = recommendations.split_garages(
        make_df(spark, TANK_HISTORY, rows), tanks, SPLIT_TIMESTAMP
    )
    model = replace(recommendations.fit_tank_model(garages, tanks), base=np.zeros(5000))
    recs = recommendations.recommend(garages.where("size(tanks) = 1"), model, count=1)
    assert values(recs, "tank_id", "score") == [
        (4999, pytest.approx(np.log(1.2), abs=1e-3))
    ]


def simulate_player_history(player, boosted=(), strong_tank=()):
    """Yield 20 weeks of synthetic snapshots. Tank 2 and boosting each double damage and raise the win rate."""
    rng = random.Random(player)
    totals = {1: [0, 0, 0], 2: [0, 0, 0]}
    for tank in totals:
        yield dict(
            player_id=player,
            tank_id=tank,
            collected_date=day(-147),
            battles=0,
            wins=0,
            damage_dealt=0,
        )
    for week in range(20):
        tank, timestamp = 2 if week in strong_tank else 1, day(7 * (week - 20))
        advantage = (tank == 2) + (week in boosted)
        deltas = [
            30,
            sum(rng.random() < 0.45 + 0.25 * advantage for _ in range(30)),
            int(rng.gauss(30_000, 3000) * 2**advantage),
        ]
        battles, wins, damage = totals[tank] = [
            sum(pair) for pair in zip(totals[tank], deltas)
        ]
        yield dict(
            player_id=player,
            tank_id=tank,
            collected_date=timestamp,
            battles=battles,
            wins=wins,
            damage_dealt=damage,
        )


def test_flags_boosting_but_not_stronger_tank_or_single_week_outlier(spark):
    rows = [
        row
        for player in range(10, 60)
        for row in simulate_player_history(
            player, strong_tank=range(player % 15, player % 15 + 4)
        )
    ]
    rows += [
        *simulate_player_history(1, boosted=[8, 9, 10]),
        *simulate_player_history(2, boosted=[18, 19]),
        *simulate_player_history(3, boosted=[5]),
    ]
    flagged = boosting.detect_boosted_accounts(
        make_df(spark, TANK_HISTORY, rows), make_df(spark, PLAYERS, [])
    )
    assert values(
        flagged, "player_id", "first_week", "last_week", "battles", "ongoing"
    ) == [
        (1, date(2024, 2, 5), date(2024, 2, 19), 90, False),
        (2, date(2024, 4, 15), date(2024, 4, 22), 60, True),
    ]


def test_reports_full_date_range_of_long_boost(spark):
    rows = [
        row
        for player in range(10, 60)
        for row in simulate_player_history(
            player, strong_tank=range(player % 15, player % 15 + 4)
        )
    ]
    rows += [
        *simulate_player_history(1, boosted=range(8, 16)),
        *simulate_player_history(2, boosted=range(3, 15)),
        *simulate_player_history(3, boosted=range(5, 20)),
    ]
    flagged = boosting.detect_boosted_accounts(
        make_df(spark, TANK_HISTORY, rows), make_df(spark, PLAYERS, [])
    )
    assert values(flagged, "player_id", "first_week", "last_week", "battles") == [
        (1, date(2024, 2, 5), date(2024, 3, 25), 240),
        (2, date(2024, 1, 1), date(2024, 3, 18), 360),
        (3, date(2024, 1, 15), date(2024, 4, 22), 450),
    ]


def test_flags_few_accounts_without_duplicates(spark, data_dir):
    flagged = [
        row.player_id
        for row in models.detect_boosted_accounts(spark, data_dir).collect()
    ]
    assert len(set(flagged)) == len(flagged) <= 10


def test_flags_boosted_account_injected_into_sample(spark, samples):
    data_dir = str(samples / "sf0.01")
    injected_df = make_df(
        spark, TANK_HISTORY, simulate_player_history(-1, boosted=range(6, 13))
    ).withColumn("tank_id", -col("tank_id"))
    history = read_table(spark, data_dir, TANK_HISTORY)
    players = read_table(spark, data_dir, PLAYERS)
    flagged = [
        row.player_id
        for row in boosting.detect_boosted_accounts(
            history.union(injected_df), players
        ).collect()
    ]
    assert -1 in flagged and len(set(flagged)) == len(flagged) <= 11
