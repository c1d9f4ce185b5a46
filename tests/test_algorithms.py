"""Test ranking, graph, similarity and sketch algorithms against brute-force implementations."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode
from hypothesis import given, settings
from hypothesis import strategies as st

from tankledger.operators import graph, joins, similarity
from tankledger.operators.joins import salted, skew_join
from tankledger.operators.ranking import with_rank_counts
from tankledger.plans import players, tanks
from tankledger.plans.common_sql import LATEST_PAIRS, without_blacklisted, utc_date
from tankledger.schemas import TANK_HISTORY
from tests.support import assert_same_rows, day, connect_duckdb, make_df, values


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark, monkeypatch):
    """Run with both broadcast and shuffle joins to cover data that is too large to broadcast."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.booleans(), st.none() | st.floats(allow_nan=False) | st.floats(50, 50.01)
        ),
        min_size=10,
    )
)
def test_rank_counts_strictly_greater_values(spark, rows):
    rows = [(n, *row) for n, row in enumerate(rows * 2)]
    ranked_df = with_rank_counts(
        spark.createDataFrame(rows, "n int, side boolean, x double"), "x", ["side"]
    )
    expected = []
    for n, side, x in rows:
        peers = [y for _, other_side, y in rows if other_side == side and y is not None]
        expected.append(
            (n, None, None) if x is None else (n, sum(y > x for y in peers), len(peers))
        )
    assert values(ranked_df, "n", "above", "peers") == expected


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def test_connected_components_of_chain_star_and_isolated_nodes(spark, either_join):
    chain = [(n, n + 1) for n in range(30)]
    star = [(200, n) for n in range(201, 260)]
    edges = [*chain, *star, (270, 270), (280, 281), (281, 280)]
    components_df = graph.connected_components(
        spark.range(300).toDF("node"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    groups = itertools.groupby(
        values(components_df, "component", "node"), key=lambda row: row[0]
    )
    assert {
        frozenset(node for _, node in group) for _, group in groups
    } == reference_components(range(300), edges)


def test_connected_components_of_long_chain_does_not_stall_planner(spark):
    edges_df = spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    components_df = graph.connected_components(
        spark.range(20_001).toDF("node"), edges_df
    )
    assert components_df.select("component").distinct().count() == 1


def test_shared_neighbor_edges_match_all_pairs_connectivity(spark, either_join):
    rng = random.Random(1)
    edges = {(rng.randrange(80), rng.randrange(90)) for _ in range(170)}
    edges |= {(0, via) for via in range(0, 90, 4)} | {
        (node, 1) for node in range(0, 80, 5)
    }
    shared_counts = Counter(
        (a, b)
        for (a, via), (b, other_via) in itertools.permutations(edges, 2)
        if via == other_via
    )
    expected = reference_components(
        range(80), [pair for pair, count in shared_counts.items() if count > 1]
    )
    result_df = graph.build_shared_neighbor_edges(
        spark.createDataFrame(sorted(edges), "node long, via long")
    )
    assert reference_components(range(80), values(result_df)) == expected
    assert 5 < len(expected) < 75


def test_hop_distances_in_cycle_graph(spark, either_join):
    edges = [(node % 9, via) for via in range(9) for node in (via, via + 1)] + [
        (50, 50),
        (51, 50),
    ]
    distances_df = graph.compute_hop_distances(
        spark.createDataFrame(edges, "node long, via long"), spark.range(1).toDF("node")
    )
    assert values(distances_df) == [(node, min(node, 9 - node)) for node in range(9)]


def test_pagerank_matches_reference_power_iteration(spark, either_join):
    edges = [(0, 1, 0.25), (0, 2, 0.75), (1, 2, 1.0), (2, 0, 0.5), (2, 3, 0.5)]
    scores = [0.2] * 5
    for _ in range(7):
        contributions = [
            sum(scores[src] * weight for src, dst, weight in edges if dst == node)
            for node in range(5)
        ]
        scores = [
            0.15 / 5 + 0.85 * (contribution + (scores[3] + scores[4]) / 5)
            for contribution in contributions
        ]
    result_df = graph.pagerank(
        spark.range(5).toDF("node"),
        spark.createDataFrame(edges, "src long, dst long, share double"),
        7,
    )
    assert_same_rows(values(result_df), enumerate(scores), 1e-12)


def test_co_occurrence_aggregates_across_chunks_and_partial_results(spark, monkeypatch):
    monkeypatch.setattr(similarity, "GARAGES_PER_PRODUCT", 3)
    monkeypatch.setattr(similarity, "TANKS_PER_RESULT", 15)
    rng = random.Random(2)
    garages = [rng.sample(range(-5, 25), rng.randint(0, 6)) for _ in range(200)]
    expected = Counter(
        pair for garage in garages for pair in itertools.product(garage, repeat=2)
    )
    result_df = similarity.compute_co_occurrence(
        spark.createDataFrame([(garage,) for garage in garages], "tanks array<long>")
    )
    assert {(a, b): count for a, b, count in values(result_df)} == expected


def check_similar_players(result_df, garages):
    eligible_garages = sorted(
        (player_id, set(tank_ids))
        for player_id, tank_ids in garages.items()
        if len(set(tank_ids)) >= 10
    )
    pairs = (
        (p, q, len(a & b), len(a & b) / len(a | b))
        for (p, a), (q, b) in itertools.combinations(eligible_garages, 2)
    )
    expected = {pair for pair in pairs if pair[3] >= 0.7}
    actual = values(result_df)
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(false_negatives) <= math.ceil(len(expected) / 50) and all(
        pair[3] < 1 for pair in false_negatives
    )
    return len(expected)


def test_similar_players_with_duplicate_garages_and_skewed_buckets(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 4)
    rng = random.Random(3)
    garages = {player_id: range(12) for player_id in range(40)}
    garages |= {
        player_id: [*rng.sample(range(12), 11), rng.randrange(20, 40)]
        for player_id in range(40, 80)
    }
    garages |= {
        player_id: rng.sample(range(60), rng.randint(9, 30))
        for player_id in range(80, 120)
    }
    garages |= {
        120: range(100, 114),
        121: range(100, 120),
        122: range(9),
        123: range(9),
    }
    rows = [
        dict(player_id=p, tank_id=t, collected_date=day(n))
        for p in garages
        for t in garages[p]
        for n in (0, 1)
    ]
    assert (
        check_similar_players(
            similarity.find_similar_players(make_df(spark, TANK_HISTORY, rows)), garages
        )
        > 2000
    )


def test_similar_players_on_full_tables(spark, data_dir):
    sql = "SELECT player_id, list(tank_id) FROM player_tanks_stats GROUP BY 1"
    garages = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    check_similar_players(players.similar_players(spark, data_dir), garages)


def test_audience_estimates_are_close_to_exact_counts(spark, data_dir):
    sql = f"""
        SELECT tank_id, date_trunc('month', {utc_date("last_battle_time")})::DATE AS month_start,
            count(*), count(DISTINCT player_id)
        FROM player_tanks_stats WHERE last_battle_time > 0 GROUP BY CUBE (tank_id, month_start)"""
    exact_counts = {
        (tank_id, month): counts
        for tank_id, month, *counts in connect_duckdb(data_dir).execute(sql).fetchall()
    }
    rows = tanks.approx_tank_audience(spark, data_dir).collect()
    assert Counter((row.tank_id, row.month_start) for row in rows) == Counter(
        exact_counts.keys()
    )
    for row in rows:
        snapshot_count, distinct_players = exact_counts[row.tank_id, row.month_start]
        dimensions = [
            name
            for name, value in [("tank", row.tank_id), ("month", row.month_start)]
            if value is not None
        ]
        assert (row.grain, row.snapshots) == (
            "_".join(dimensions) or "all",
            snapshot_count,
        )
        assert abs(row.approx_players - distinct_players) <= max(
            0.05 * distinct_players, 2
        )


def test_damage_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""
        SELECT tank_id, list_sort(list(damage_dealt / battles)) FROM {without_blacklisted(LATEST_PAIRS)}
        WHERE battles > 0 AND damage_dealt IS NOT NULL GROUP BY 1"""
    damage_by_tank = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    rows = values(tanks.approx_tank_damage_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        itertools.product(damage_by_tank, [10, 50, 75, 90, 99])
    )
    for tank_id, pct, count, estimate in rows:
        rank_bounds = [
            math.floor((pct - 0.5) * count / 100),
            math.ceil((pct + 0.5) * count / 100) + 1,
        ]
        low, high = (
            damage_by_tank[tank_id][min(max(rank, 1), count) - 1]
            for rank in rank_bounds
        )
        assert count == len(damage_by_tank[tank_id]) and low <= estimate <= high


def test_hop_distance_plan_size_is_bounded_on_long_chain(spark, plans_run):
    edges_df = spark.range(40, numPartitions=1).selectExpr(
        "id AS node", "explode(array(id, id + 1)) AS via"
    )
    distances_df = graph.compute_hop_distances(edges_df, edges_df.filter("via = 0"))
    assert values(distances_df) == [(node, node) for node in range(40)]
    assert (
        max(plan.count("Scan ") for plan in plans_run().split("== Physical Plan =="))
        < 25
    )


@pytest.mark.parametrize("joins", ["salted"], indirect=True)
def test_skew_join_salts_hot_null_key_and_matches_regular_join(spark, joins):
    left_df = spark.range(60).selectExpr("id", "if(id < 50, NULL, id % 5) AS key")
    right_df = spark.range(3).selectExpr("id AS key", "-id AS value")
    assert (
        salted(left_df, right_df, ["key"], ["id"])[0]
        .filter("key IS NULL")
        .select("_salt")
        .distinct()
        .count()
        > 10
    )
    assert values(skew_join(left_df, right_df, ["key"], ["id"], "left")) == values(
        left_df.join(right_df, "key", "left")
    )


def test_minhash_bucket_collisions_grow_subquadratically(spark):
    def count_collisions(num_garages: int) -> int:
        tanks_expr = "array_distinct(transform(sequence(1, 14), n -> bigint(pow(pmod(xxhash64(id, n), 1000), 2) / 9000)))"
        garages_df = spark.range(num_garages, numPartitions=8).selectExpr(
            f"explode(array({tanks_expr})) AS tanks"
        )
        buckets_df = (
            garages_df.select(
                explode(similarity.minhash_buckets(0.7, 0.995, num_garages))
            )
            .groupBy("col")
            .count()
        )
        return buckets_df.selectExpr("sum(count * (count - 1))").first()[0]

    assert 0 < count_collisions(9000) < 81 / 5 * count_collisions(1000)
