"""Find and remove player references in stored tables and landed responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tankledger.operators.joins import prepare_lookup, union_all
from tankledger.operators.snapshots import get_latest_fetched
from tankledger.sources.responses import (
    ACCOUNT_INFO,
    CLAN_INFO,
    FETCH_ORDER,
    ResponseDecoder,
    entry_id_sql,
    validate_entries,
)

# Sources that store player ids in lists. A reference's `holder` is the id of the containing clan or response.
LIST_SOURCES = ["stored_rosters", "landed_rosters", "requests", "entries"]


def find_deleted_accounts(responses: DataFrame) -> DataFrame:
    """Find players whose latest account entry is null, which is how the API reports an unknown account."""
    entries = (
        ResponseDecoder(responses).entries(ACCOUNT_INFO).filter("entity_id IS NOT NULL")
    )
    latest = get_latest_fetched(
        entries.select("entity_id", *FETCH_ORDER, "verdict"), ["entity_id"]
    )
    return latest.filter("verdict = 'empty'").selectExpr("entity_id AS player_id")


def find_list_references(clans: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the `place`, `holder`, fetch `day` and `player_id` of each player reference in `LIST_SOURCES`."""
    response_columns = [
        "response_id AS holder",
        "fetched_at - pmod(fetched_at, 86400) AS day",
    ]
    player_responses = responses.filter(col("endpoint") != CLAN_INFO)
    reference_dfs = [
        clans.selectExpr("clan_id AS holder", "explode(members_ids) AS player_id"),
        ResponseDecoder(responses)
        .clans()
        .selectExpr(*response_columns, "explode(members_ids) AS player_id"),
        player_responses.selectExpr(
            *response_columns, "explode(requested_ids) AS player_id"
        ),
        validate_entries(player_responses).selectExpr(
            *response_columns, "entity_id AS player_id"
        ),
    ]
    return union_all(
        df.withColumn("place", lit(source))
        for source, df in zip(LIST_SOURCES, reference_dfs)
    )


def _is_retained_sql(player_id: str) -> str:
    return f"array_contains(gone, {player_id}) IS NOT TRUE"


def _with_removed_players(
    df: DataFrame, id_column: str, references: DataFrame
) -> DataFrame:
    """Add the player ids to remove from each row (`gone`) and whether any occur in its body (`in_body`).

    The size of the collected array is bounded by the size of the row itself.
    """
    removals = references.groupBy(col("holder").alias(id_column)).agg(
        expr("collect_set(player_id) AS gone"),
        expr("bool_or(place != 'requests') AS in_body"),
    )
    return df.join(prepare_lookup(removals), id_column, "left")


def remove_players_from_clans(clans: DataFrame, references: DataFrame) -> DataFrame:
    """Remove the given player references (from `find_list_references`) from clan rosters."""
    with_removals = _with_removed_players(
        clans, "clan_id", references.filter("place = 'stored_rosters'")
    )
    return with_removals.withColumn(
        "members_ids", expr(f"filter(members_ids, id -> {_is_retained_sql('id')})")
    )


def _replace_json_field_sql(object_sql: str, field: str, value_sql: str) -> str:
    """Return SQL that replaces one field of a JSON object. `value_sql` can refer to the old value by the field name."""
    map_sql = f"CAST({object_sql} AS map<string, variant>)"
    return f"to_variant_object(transform_values({map_sql}, (key, {field}) -> if(key = '{field}', {value_sql}, {field})))"


def remove_players_from_responses(
    responses: DataFrame, references: DataFrame
) -> DataFrame:
    """Remove the given player references (from `find_list_references`) from responses.

    Only bodies that contain one of the references are rewritten.
    """
    is_member_retained = _is_retained_sql(
        "try_cast(try_cast(member AS string) AS bigint)"
    )
    purged_roster = f"to_variant_object(filter(CAST(members_ids AS array<variant>), member -> {is_member_retained}))"
    has_roster = f"{entry_id_sql('id')} IS NOT NULL AND try_variant_get(clan, '$.members_ids', 'array<string>') IS NOT NULL"
    entries = "CAST(data AS map<string, variant>)"
    purged_clan = _replace_json_field_sql("clan", "members_ids", purged_roster)
    purged_data = f"""to_variant_object(if(endpoint = '{CLAN_INFO}',
        transform_values({entries}, (id, clan) -> if({has_roster}, {purged_clan}, clan)),
        map_filter({entries}, (id, payload) -> {_is_retained_sql(entry_id_sql("id"))})))"""
    updated_columns = {
        "requested_ids": expr(
            f"filter(requested_ids, id -> endpoint = '{CLAN_INFO}' OR {_is_retained_sql('id')})"
        ),
        "body": expr(
            f"if(in_body, to_json({_replace_json_field_sql('try_parse_json(body)', 'data', purged_data)}), body)"
        ),
    }
    return _with_removed_players(
        responses, "response_id", references.filter("place != 'stored_rosters'")
    ).withColumns(updated_columns)
