"""Reconcile current clan membership with newly fetched rosters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_json

from tankledger.operators.joins import prepare_lookup, skew_join
from tankledger.operators.snapshots import get_latest_fetched
from tankledger.schemas import PLAYER_KEY
from tankledger.sources.responses import ResponseDecoder


def get_refreshed_clans(decoder: ResponseDecoder) -> DataFrame:
    """Return each clan's latest usable record of the day, ignoring null payloads and failed requests."""
    return get_latest_fetched(decoder.clans(), ["clan_id"])


def explode_rosters(clans: DataFrame) -> DataFrame:
    """Explode each clan's roster into one row per distinct, non-null `player_id`."""
    return clans.withColumn(
        "player_id", expr("explode(array_distinct(members_ids))")
    ).filter("player_id IS NOT NULL")


def roster_as_json(clans: DataFrame) -> DataFrame:
    """Serialize the roster as a JSON string such as `[5,3,3]`, for consumers without an array type."""
    return clans.withColumn("members_ids", to_json("members_ids"))


def _resolve_clan_assignments(refreshed_clans: DataFrame) -> DataFrame:
    """Assign each player to the most recently fetched roster that lists them, breaking ties by highest clan id."""
    latest_clan_id = expr("max_by(clan_id, struct(fetched_at, clan_id)) AS new_clan_id")
    return explode_rosters(refreshed_clans).groupBy(PLAYER_KEY).agg(latest_clan_id)


def reconcile_members(members: DataFrame, refreshed_clans: DataFrame) -> DataFrame:
    """Upsert refreshed rosters into the membership table. Departed players keep a row with a null `clan_id`.

    `changed` flags inserted and updated rows.
    """
    return (
        skew_join(
            members,
            refreshed_clans.selectExpr("clan_id", "true AS refreshed"),
            ["clan_id"],
            PLAYER_KEY,
            "left",
        )
        .join(_resolve_clan_assignments(refreshed_clans), PLAYER_KEY, "full")
        .withColumn(
            "result", expr("coalesce(new_clan_id, if(refreshed, NULL, clan_id))")
        )
        .selectExpr(
            "player_id",
            "result AS clan_id",
            "result IS DISTINCT FROM clan_id AS changed",
        )
    )


def find_departed_members(members: DataFrame, refreshed_clans: DataFrame) -> DataFrame:
    """Find stored members missing from their clan's refreshed roster, along with their new clan, if any."""
    return (
        members.join(
            prepare_lookup(refreshed_clans.select("clan_id")), "clan_id", "left_semi"
        )
        .join(explode_rosters(refreshed_clans), ["clan_id", "player_id"], "left_anti")
        .join(_resolve_clan_assignments(refreshed_clans), PLAYER_KEY, "left")
        .select("player_id", "clan_id", "new_clan_id")
    )
