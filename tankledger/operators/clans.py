"""Clan-level analytics and player movement between clans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    row_number,
)

from tankledger.functions.days import Period
from tankledger.functions.metrics import (
    derived_metrics,
    sum_columns,
    sum_columns_or_zero,
)
from tankledger.operators import graph
from tankledger.operators.joins import prepare_lookup, union_all
from tankledger.operators.periods import player_period_deltas
from tankledger.operators.ranking import with_rank_counts
from tankledger.operators.snapshots import (
    compute_counter_deltas,
    select_mode_counters,
    history_window,
    with_tier,
)
from tankledger.schemas import PLAYER_TANK_KEY, PLAYER_KEY
from tankledger.sources.scratch import checkpoint


def clan_leaderboard(
    players: DataFrame,
    members: DataFrame,
    clans: DataFrame,
    period: Period,
    min_battles: int = 100,
) -> DataFrame:
    """Aggregate current members' period results per clan, and rank clans with at least `min_battles` by win rate."""
    counters = ["battles", "wins", "damage_dealt"]
    results = select_mode_counters(
        player_period_deltas(
            players, [period], [f"stat_all_{name}" for name in counters]
        )
    )
    totals = checkpoint(
        members.filter("clan_id IS NOT NULL")
        .join(results.filter("battles > 0"), PLAYER_KEY, "left")
        .groupBy("clan_id")
        .agg(
            expr("count(*) AS members"),
            expr("count(battles) AS active_members"),
            *sum_columns_or_zero(counters),
        )
        .withColumns(derived_metrics(["winrate", "avg_damage_dealt"]))
        .withColumn(
            "ranked_winrate", expr(f"if(battles >= {min_battles}, winrate, NULL)")
        )
        .join(clans.select("clan_id", "tag"), "clan_id", "left")
    )
    output_columns = [
        "clan_id",
        "tag",
        "members",
        "active_members",
        "battles",
        "wins",
        "winrate",
        "avg_damage_dealt",
    ]
    return with_rank_counts(totals, "ranked_winrate", []).selectExpr(
        *output_columns, "above + 1 AS clan_rank"
    )


def build_membership_intervals(players: DataFrame) -> DataFrame:
    """Build each player's clan membership history (SCD Type 2), including intervals without a clan.

    `valid_to` is exclusive, and null for the current interval.
    """
    window = history_window(PLAYER_KEY)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = players.withColumns(
        {
            "number": row_number().over(window),
            "total": count("*").over(unbounded_window),
            "previous_clan_id": lag("clan_id").over(window),
        }
    )
    return numbered.filter(
        "number = 1 OR clan_id IS DISTINCT FROM previous_clan_id"
    ).select(
        "player_id",
        col("collected_date").alias("valid_from"),
        lead("collected_date").over(window).alias("valid_to"),
        "clan_id",
        (coalesce(lead("number").over(window), col("total") + 1) - col("number")).alias(
            "snapshots"
        ),
    )


def count_clan_transfers(players: DataFrame) -> DataFrame:
    """Count transfers per source and destination clan, ignoring any time without a clan in between."""
    return (
        players.filter("clan_id IS NOT NULL")
        .withColumn("from_clan_id", lag("clan_id").over(history_window(PLAYER_KEY)))
        .filter("clan_id != from_clan_id")
        .groupBy("from_clan_id", col("clan_id").alias("to_clan_id"))
        .agg(
            expr("count(*) AS moves"),
            expr("count(DISTINCT player_id) AS players_count"),
            expr("min(collected_date) AS first_date"),
            expr("max(collected_date) AS last_date"),
        )
    )


def clan_tier_activity(
    history: DataFrame, players: DataFrame, tanks: DataFrame
) -> DataFrame:
    """Aggregate tank results per clan and tier, attributed to the player's last known clan as of the battle time."""
    counters = ["battles", "wins", "damage_dealt"]
    deltas = with_tier(
        compute_counter_deltas(history, PLAYER_TANK_KEY, counters), tanks
    ).filter("last_battle_time IS NOT NULL")
    # As-of join: union player snapshots and deltas into one timeline. The struct stops `ignorenulls` from skipping
    # snapshots with a null clan. Player snapshots have a null tier, so they sort before deltas with the same timestamp.
    events = [
        players.selectExpr(
            "player_id", "collected_date AS at", "struct(clan_id) AS sighting"
        ),
        deltas.selectExpr("player_id", "last_battle_time AS at", "tier", *counters),
    ]
    as_of_window = (
        Window.partitionBy(PLAYER_KEY)
        .orderBy("at", "tier")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all(events)
        .withColumn(
            "clan_id", last("sighting", ignorenulls=True).over(as_of_window)["clan_id"]
        )
        .filter("tier IS NOT NULL AND clan_id IS NOT NULL")
        .groupBy("clan_id", "tier")
        .agg(expr("count(DISTINCT player_id) AS players_count"), *sum_columns(counters))
    )


def _filter_multi_clan_links(links: DataFrame) -> DataFrame:
    """Return (`node`, `via`) links for players with more than one clan, since only they can connect clans."""
    multi_clan_players = links.groupBy(PLAYER_KEY).count().filter("count > 1")
    return checkpoint(
        links.join(multi_clan_players, PLAYER_KEY, "left_semi").selectExpr(
            "clan_id AS node", "player_id AS via"
        )
    )


def discovery_rounds(
    players: DataFrame, members: DataFrame, clans: DataFrame
) -> DataFrame:
    """Count the crawl rounds from the largest clan to each clan through shared players; null if unreachable."""
    links = checkpoint(
        players.select("clan_id", "player_id")
        .unionByName(members)
        .unionByName(
            clans.selectExpr("clan_id", "explode_outer(members_ids) AS player_id")
        )
        .filter("clan_id IS NOT NULL")
        .distinct()
    )
    clan_sizes = links.groupBy("clan_id").agg(
        expr("count(player_id) AS linked_players")
    )
    seed = (
        clan_sizes.orderBy(desc("linked_players"), "clan_id")
        .limit(1)
        .selectExpr("clan_id AS node")
    )
    distances = graph.compute_hop_distances(_filter_multi_clan_links(links), seed)
    return clan_sizes.join(
        distances.toDF("clan_id", "discovery_round"), "clan_id", "left"
    )


def clan_families(players: DataFrame) -> DataFrame:
    """Group clans into connected components, where two clans are adjacent if at least two players have been in both.

    `family_id` is the smallest clan id in the component.
    """
    links = checkpoint(
        players.filter("clan_id IS NOT NULL").select("clan_id", "player_id").distinct()
    )
    nodes = links.selectExpr("clan_id AS node").distinct()
    edges = graph.build_shared_neighbor_edges(_filter_multi_clan_links(links))
    components = checkpoint(
        graph.connected_components(nodes, edges).withColumnRenamed("node", "clan_id")
    )
    families = (
        links.join(components, "clan_id")
        .groupBy("component")
        .agg(
            expr("min(clan_id) AS family_id"),
            expr("count(DISTINCT clan_id) AS family_clans"),
            expr("count(DISTINCT player_id) AS family_players"),
        )
    )
    return components.join(prepare_lookup(families), "component").drop("component")


def clan_prestige(players: DataFrame, iterations: int = 20) -> DataFrame:
    """Score clans by PageRank over player transfers, so that recruiting from high-scoring clans counts for more."""
    transfers = checkpoint(
        count_clan_transfers(players).selectExpr(
            "from_clan_id AS src", "to_clan_id AS dst", "moves"
        )
    )
    transfer_totals = checkpoint(
        transfers.selectExpr(
            "stack(2, dst, moves, 0L, src, 0L, moves) AS (node, moves_in, moves_out)"
        )
        .union(players.filter("clan_id IS NOT NULL").selectExpr("clan_id", "0L", "0L"))
        .groupBy("node")
        .agg(*sum_columns(["moves_in", "moves_out"]))
    )
    edges = transfers.join(transfer_totals, expr("src = node")).withColumn(
        "share", expr("moves / moves_out")
    )
    scores = graph.pagerank(transfer_totals.select("node"), edges, iterations)
    return transfer_totals.join(scores, "node").selectExpr(
        "node AS clan_id", "moves_in", "moves_out", "score AS prestige"
    )
