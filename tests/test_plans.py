"""Regression tests for the query plan properties that jobs rely on at scale."""

import re

import pytest

from tankledger.plans import (
    aggregates,
    players,
    quality,
    reports,
    responses,
    snapshots,
    tanks,
)


@pytest.fixture
def plan_of(spark, samples, capsys):
    def explain(query, mode="simple"):
        spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
        query(spark, str(samples / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain


def test_all_periods_share_one_scan_and_one_shuffle(plan_of):
    plan = plan_of(aggregates.pair_period_deltas)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_latest_snapshot_scan_prunes_unused_columns(plan_of):
    plan = plan_of(tanks.mastery_profile)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == [
        "player_id",
        "tank_id",
        "collected_date",
        "mark_of_mastery",
        "battles",
    ]


def test_date_and_endpoint_filters_are_pushed_down_to_response_scan(plan_of):
    plan = plan_of(responses.changed_tank_stats)
    assert (
        "GreaterThanOrEqual(fetched_at," in plan
        and "EqualTo(endpoint,tanks/stats/)" in plan
    )


@pytest.mark.parametrize(
    "query, ways",
    [
        (responses.decode_envelopes, 2),
        (responses.decode_players, 2),
        (responses.decode_tank_stats, 2),
        (responses.rejected_entries, 1),
    ],
)
def test_response_body_is_parsed_once(plan_of, query, ways):
    optimized_plan = plan_of(query, "cost").split("== Physical Plan ==")[0]
    # Queries that deduplicate redeliveries have two branches: one for unique responses and one for duplicated ones.
    shared, *branches = re.split("Union|Join LeftAnti", optimized_plan)
    parse_counts = [
        (path.count("from_json("), path.count("parseJson("))
        for path in (shared + branch for branch in branches or [""])
    ]
    assert parse_counts == [(1, 1)] * ways


def test_unique_responses_are_parsed_without_shuffle(plan_of):
    unique_branch = plan_of(responses.decode_players).split("FileScan")[0]
    assert (
        "LeftAnti" in unique_branch
        and "from_json(" in unique_branch
        and not re.search("Exchange|Sort", unique_branch)
    )


def test_leaderboards_apply_partial_group_limit_before_shuffle(plan_of, monkeypatch):
    # Stub out the nickname join: it checkpoints the ranking, which would hide its plan.
    monkeypatch.setattr(
        "tankledger.operators.tanks.with_nickname",
        lambda df, _: df.selectExpr("*", "'' nickname"),
    )
    assert re.search(
        r"WindowGroupLimit \[tank_id.*Partial", plan_of(tanks.tank_leaderboards)
    )


@pytest.mark.parametrize(
    "query",
    [
        players.rating_ladder,
        players.compare_all_players_by_tier,
        players.rolling_active_players,
        players.similar_players,
        quality.counter_anomalies,
        reports.compare_by_tank,
        responses.payload_fields,
        snapshots.current_player_tanks,
        tanks.tier_rollup,
    ],
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, samples, plans_run, query
):
    query(spark, str(samples / "sf0.001")).collect()
    assert "Scan parquet" in plans_run()
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InArrow|InPandas", plans_run()
    )
