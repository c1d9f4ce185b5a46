"""Change detection: determine which of a day's API responses need a new snapshot.

Accounts and tanks follow different rules. An account is compared with its high-water mark (the maximum stored battle
time), and a null incoming time counts as a change. A tank is compared with its latest snapshot, and a null incoming
time does not. Both count as changed when there is no stored time to compare with.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from tankledger.operators.crawl import classify_id_outcomes, find_pending_players
from tankledger.operators.joins import prepare_lookup, union_all
from tankledger.operators.membership import get_refreshed_clans
from tankledger.operators.snapshots import (
    get_latest_fetched,
    latest_snapshot,
    repeated_snapshots,
)
from tankledger.schemas import PLAYER_TANK_KEY, PLAYER_KEY, PLAYERS, TANK_HISTORY
from tankledger.sources.responses import (
    ACCOUNT_INFO,
    CLAN_INFO,
    TANK_STATS,
    ResponseDecoder,
    filter_by_endpoints,
    explode_played_tanks,
)

CLAN_COLUMNS = ["clan_id", "clan_tag", "clan_name"]

ACCOUNT_CHANGED = (
    "known_time IS NULL OR last_battle_time IS NULL OR last_battle_time > known_time"
)
TANK_CHANGED = "known_time IS NULL OR coalesce(last_battle_time > known_time, false)"


def player_high_water(players: DataFrame) -> DataFrame:
    """Return each player's maximum stored battle time as `known_time`."""
    return players.groupBy(PLAYER_KEY).agg(
        F.max("last_battle_time").alias("known_time")
    )


def pair_known_times(history: DataFrame) -> DataFrame:
    """Return the battle time of each player-tank pair's latest snapshot as `known_time`."""
    return latest_snapshot(history, PLAYER_TANK_KEY).selectExpr(
        *PLAYER_TANK_KEY, "last_battle_time AS known_time"
    )


def flag_changed_players(incoming: DataFrame, players: DataFrame) -> DataFrame:
    """Add a `changed` flag marking incoming account rows with activity not yet in the history."""
    return incoming.join(player_high_water(players), PLAYER_KEY, "left").withColumn(
        "changed", expr(ACCOUNT_CHANGED)
    )


def flag_changed_tanks(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Add a `changed` flag marking incoming tank rows with activity not yet in the history."""
    return incoming.join(pair_known_times(history), PLAYER_TANK_KEY, "left").withColumn(
        "changed", expr(TANK_CHANGED)
    )


def enrich_player_clan(accounts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add the clan from each player's latest lookup. It is null if there is none, so a failed lookup clears it."""
    return accounts.join(
        get_latest_fetched(lookups, PLAYER_KEY).select("player_id", *CLAN_COLUMNS),
        PLAYER_KEY,
        "left",
    )


def build_incoming_players(decoder: ResponseDecoder, players: DataFrame) -> DataFrame:
    """Build a history row from each player's latest account response of the day, with clan and `changed` columns."""
    accounts = enrich_player_clan(
        get_latest_fetched(decoder.players(), PLAYER_KEY), decoder.player_clans()
    )
    return flag_changed_players(accounts, players).selectExpr(
        *PLAYERS.columns, "changed"
    )


def build_incoming_tanks(
    decoder: ResponseDecoder, players: DataFrame, history: DataFrame
) -> DataFrame:
    """Build history rows from each pending player's latest tank list of the day, with a `changed` flag.

    Duplicate tanks within a list are deduplicated, keeping the last occurrence.
    """
    date_filter = f"collected_date = {decoder.as_of}"
    pending = prepare_lookup(
        find_pending_players(
            players.filter(date_filter), history.filter(date_filter)
        ).select(PLAYER_KEY)
    )
    tank_lists = get_latest_fetched(decoder.tank_lists(), PLAYER_KEY)
    tanks = latest_snapshot(
        explode_played_tanks(tank_lists.join(pending, PLAYER_KEY, "left_semi")),
        PLAYER_TANK_KEY,
        "position",
    )
    flagged = flag_changed_tanks(tanks, history.join(pending, PLAYER_KEY, "left_semi"))
    return flagged.selectExpr(*TANK_HISTORY.columns, "changed")


def summarize_ingest(
    decoder: ResponseDecoder, players: DataFrame, history: DataFrame
) -> DataFrame:
    """Count the ID outcomes for each stage of a day's ingestion, and the rows it would save, skip and deduplicate.

    This is a dry run: nothing is written, and each stage is evaluated independently against the current tables.
    """
    stages = {CLAN_INFO: "clans", ACCOUNT_INFO: "players", TANK_STATS: "tanks"}
    metrics = [
        "ids_answered",
        "ids_null",
        "ids_failed",
        "rows_saved",
        "rows_unchanged",
        "duplicates_removed",
    ]
    stage_when_clauses = " ".join(
        f"WHEN '{endpoint}' THEN '{stage}'" for endpoint, stage in stages.items()
    )
    row_outcome = "if(changed, 'rows_saved', 'rows_unchanged')"
    id_outcomes = classify_id_outcomes(filter_by_endpoints(decoder.responses, *stages))
    all_stages = players.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(stages.values())))
    )
    metric_dfs = [
        all_stages.selectExpr("col", "'nothing'"),
        id_outcomes.selectExpr(
            f"CASE endpoint {stage_when_clauses} END", "concat('ids_', outcome)"
        ),
        get_refreshed_clans(decoder).selectExpr("'clans'", "'rows_saved'"),
        build_incoming_players(decoder, players).selectExpr("'players'", row_outcome),
        build_incoming_tanks(decoder, players, history).selectExpr(
            "'tanks'", row_outcome
        ),
        repeated_snapshots(players, PLAYER_KEY).selectExpr(
            "'players'", "'duplicates_removed'"
        ),
        repeated_snapshots(history, PLAYER_TANK_KEY).selectExpr(
            "'tanks'", "'duplicates_removed'"
        ),
    ]
    return (
        union_all(df.toDF("stage", "measure") for df in metric_dfs)
        .groupBy("stage")
        .agg(
            *[expr(f"count_if(measure = '{metric}') AS {metric}") for metric in metrics]
        )
    )
