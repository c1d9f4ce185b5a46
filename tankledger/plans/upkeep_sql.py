"""DuckDB reference SQL for the jobs in `upkeep`."""

from tankledger.plans.common_sql import AS_OF, PAIR_KEY, baselines, newest
from tankledger.plans.responses_sql import CLAN_DOCUMENTS, ENTRIES, LATEST_FETCH_ORDER

_ARCHIVE_CUTOFF = AS_OF - 90 * 86400


def _archive_status_sql(
    table: str, keys: str, tank_id_expr: str, battles_column: str
) -> str:
    retained_sql = f"(FROM {newest(table, keys, f'collected_date <= {AS_OF}')} UNION FROM {baselines(table, keys, 90)})"
    return f"""
        SELECT '{table}' AS table_name, player_id, {tank_id_expr} AS tank_id, collected_date, last_battle_time,
            {battles_column} AS battles,
            NOT coalesce(collected_date >= {_ARCHIVE_CUTOFF} OR last_battle_time >= {_ARCHIVE_CUTOFF} OR needed, false) AS archived
        FROM {table}
        LEFT JOIN (SELECT {keys}, collected_date, true AS needed FROM {retained_sql}) USING ({keys}, collected_date)"""


ARCHIVE_OLD_SNAPSHOTS = f"""
    {_archive_status_sql("players", "player_id", "NULL::BIGINT", "stat_all_battles")}
    UNION ALL {_archive_status_sql("player_tanks_stats", PAIR_KEY, "tank_id", "battles")}"""

_PLAYER_REFERENCE_QUERIES = {
    **{
        name: f"SELECT player_id FROM {name}"
        for name in ("players", "player_tanks_stats", "clan_members", "blacklist")
    },
    "stored_rosters": "SELECT unnest(members_ids) FROM clans",
    "landed_rosters": f"SELECT unnest(members_ids) FROM {CLAN_DOCUMENTS} JOIN api_responses USING (response_id)",
    "requests": "SELECT unnest(requested_ids) FROM about_players",
    "entries": f"SELECT entity_id FROM {ENTRIES} JOIN about_players USING (response_id)",
}

PURGE_DELETED_ACCOUNTS = f"""
    WITH about_players AS (FROM api_responses WHERE endpoint != 'clans/info/'),
        gone AS (FROM {newest(ENTRIES, "entity_id", "endpoint = 'account/info/'", LATEST_FETCH_ORDER)} WHERE kind = 'NULL')
""" + " UNION ALL ".join(
    f"""SELECT '{location}' AS place, count(entity_id) AS mentions_removed, count(id) - count(entity_id) AS mentions_kept,
        count(DISTINCT id) - count(DISTINCT entity_id) AS players_kept
    FROM ({player_ids_sql}) mentioned(id) LEFT JOIN gone ON id = entity_id"""
    for location, player_ids_sql in _PLAYER_REFERENCE_QUERIES.items()
)
