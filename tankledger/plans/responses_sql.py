"""DuckDB SQL equivalents of the queries in `responses`."""

from tankledger.plans.common_sql import (
    AS_OF,
    PAIR_KEY,
    day,
    expand_template,
    newest,
    utc_date,
)

LATEST_FETCH_ORDER = "fetched_at DESC, response_id DESC"


def _extract_json_scalar(path: str) -> str:
    return f"if(json_type(payload, '$.{path}') IN ('OBJECT', 'ARRAY'), NULL, payload->>'$.{path}')"


RESPONSES = """(
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN (doc->>'status') = 'ok' THEN 'ok' ELSE 'api_error' END
        AS status
    FROM (
        SELECT * EXCLUDE (body),
            CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
        FROM (SELECT DISTINCT * FROM api_responses)))"""

ENTRIES = f"""(
    SELECT response_id, endpoint, fetched_at, {day("fetched_at")} AS collected_date,
        TRY_CAST(entry.key AS BIGINT) AS entity_id, entry.value AS payload,
        coalesce(json_type(entry.value), 'NULL') AS kind
    FROM (
        SELECT *, unnest(map_entries(TRY_CAST(doc->'data' AS MAP(VARCHAR, JSON)))) AS entry
        FROM {RESPONSES} WHERE status = 'ok' AND json_type(doc, '$.data') = 'OBJECT')
    WHERE regexp_full_match(entry.key, '-?[0-9]+'))"""

REQUESTS = f"""(
    SELECT DISTINCT *
    FROM (SELECT response_id, endpoint, fetched_at, unnest(requested_ids) AS entity_id FROM {RESPONSES})
    WHERE entity_id IS NOT NULL)"""

_USABLE_ROSTER = "coalesce(json_type(payload, '$.members_ids'), 'ARRAY') = 'ARRAY'"

CLAN_DOCUMENTS = f"""(
    SELECT response_id, entity_id AS clan_id, fetched_at, collected_date, {_extract_json_scalar("name")} AS name,
        {_extract_json_scalar("tag")} AS tag,
        TRY_CAST(payload->>'members_count' AS INT) AS members_count, {_extract_json_scalar("leader_name")} AS leader_name,
        TRY_CAST(payload->>'$.members_ids[*]' AS BIGINT[]) AS members_ids
    FROM {ENTRIES} WHERE endpoint = 'clans/info/' AND kind = 'OBJECT' AND {_USABLE_ROSTER})"""

DECODE_ENVELOPES = f"""
    SELECT response_id, entity_id, endpoint, fetched_at, if(kind = 'NULL', 'null_payload', 'ok') AS outcome,
        NULL::VARCHAR AS error_code, NULL::VARCHAR AS error_field, NULL::VARCHAR AS error_message
    FROM {ENTRIES}
    UNION ALL
    SELECT response_id, entity_id, endpoint, fetched_at, status, doc->>'$.error.code',
        if(status = 'api_error', coalesce(doc->>'$.error.field', 'unknown'), NULL),
        if(status = 'api_error', coalesce(doc->>'$.error.message', 'unknown'), NULL)
    FROM {RESPONSES} JOIN {REQUESTS} USING (response_id, endpoint, fetched_at) WHERE status != 'ok'"""

DECODE_CLANS = f"SELECT * REPLACE (to_json(members_ids)::VARCHAR AS members_ids) FROM {CLAN_DOCUMENTS}"

DECODE_PLAYERS = f"""
    SELECT response_id, entity_id AS player_id, fetched_at, collected_date, {_extract_json_scalar("nickname")} AS nickname,
        TRY_CAST(payload->>'last_battle_time' AS BIGINT) AS last_battle_time,
        {expand_template("TRY_CAST(payload->>'$.statistics.all.#' AS BIGINT) AS stat_all_#")},
        {expand_template("TRY_CAST(payload->>'$.statistics.rating.#' AS BIGINT) AS stat_rating_#")},
        TRY_CAST(payload->>'$.statistics.rating.capture_points' AS BIGINT) AS stat_rating_capture_points,
        TRY_CAST(payload->>'$.statistics.rating.mm_rating' AS DOUBLE) AS stat_rating_mm_rating
    FROM {ENTRIES} WHERE endpoint = 'account/info/' AND kind = 'OBJECT'"""

DECODE_PLAYER_CLANS = f"""
    SELECT response_id, entity_id AS player_id, fetched_at, TRY_CAST(payload->>'$.clan_id' AS BIGINT) AS clan_id,
        {_extract_json_scalar("clan.name")} AS clan_name, {_extract_json_scalar("clan.tag")} AS clan_tag
    FROM {ENTRIES} WHERE endpoint = 'clans/accountinfo/'"""

DECODE_TANK_STATS = f"""SELECT * FROM (
    SELECT response_id, entity_id AS player_id, (place - 1)::INT AS position, fetched_at,
        TRY_CAST(tank->>'$.tank_id' AS BIGINT) AS tank_id, collected_date,
        nullif(TRY_CAST(tank->>'$.last_battle_time' AS BIGINT), 0) AS last_battle_time,
        TRY_CAST(tank->>'$.mark_of_mastery' AS INT) AS mark_of_mastery,
        {expand_template("if(json_exists(tank, '$.all.#'), TRY_CAST(tank->>'$.all.#' AS BIGINT), 0) AS #")}
    FROM (
        SELECT * EXCLUDE (payload), unnest(payload->'$[*]') AS tank, generate_subscripts(payload->'$[*]', 1) AS place
        FROM {ENTRIES} WHERE endpoint = 'tanks/stats/' AND kind = 'ARRAY')
) WHERE tank_id IS NOT NULL AND battles IS DISTINCT FROM 0"""

REJECTED_ENTRIES = f"""SELECT * FROM (
    SELECT response_id, entity_id, endpoint, fetched_at, CASE
        WHEN endpoint = 'tanks/stats/' AND kind != 'ARRAY' THEN 'not_a_list'
        WHEN endpoint IN ('clans/info/', 'account/info/') AND kind NOT IN ('OBJECT', 'NULL') THEN 'not_a_document'
        WHEN endpoint = 'clans/info/' AND NOT {_USABLE_ROSTER} THEN 'unusable_roster' END AS reason
    FROM {ENTRIES}
) WHERE reason IS NOT NULL"""

PAYLOAD_FIELDS = rf"""
    SELECT endpoint, regexp_replace(replace(node.fullkey, '"', ''), '\[\d+\]', '[]', 'g') AS path,
        CASE WHEN node.type = 'ARRAY' THEN 'list' WHEN node.type = 'VARCHAR' THEN 'text'
            WHEN node.type IN ('OBJECT', 'NULL', 'BOOLEAN') THEN lower(node.type) ELSE 'number' END AS kind,
        count(*) AS occurrences, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
    FROM {ENTRIES} e, json_tree(coalesce(e.payload, 'null')) node GROUP BY 1, 2, 3"""


def _latest_of_day(relation: str, key: str, as_of: int) -> str:
    """Build SQL for the latest row per key in the 24 hours from `as_of`, with `collected_date` set to `as_of`."""
    latest = newest(
        relation, key, f"fetched_at - {as_of} BETWEEN 0 AND 86399", LATEST_FETCH_ORDER
    )
    return f"(SELECT COLUMNS(lambda name: name != 'collected_date'), {as_of}::BIGINT AS collected_date FROM {latest})"


def refreshed_clans(as_of: int) -> str:
    return _latest_of_day(CLAN_DOCUMENTS, "clan_id", as_of)


def clan_assignments(clans: str) -> str:
    members = (
        f"(SELECT unnest(members_ids) AS player_id, clan_id, fetched_at FROM {clans})"
    )
    return newest(
        members, "player_id", "player_id IS NOT NULL", "fetched_at DESC, clan_id DESC"
    )


def flag_changed_players(as_of: int, players: str = "players") -> str:
    return f"""(
        SELECT player_id, collected_date, nickname, clan_id, clan_tag, clan_name, last_battle_time, COLUMNS('^stat_'),
            NOT coalesce(last_battle_time <= (
                SELECT max(p.last_battle_time) FROM {players} p WHERE p.player_id = d.player_id), false) AS saved
        FROM {_latest_of_day(f"({DECODE_PLAYERS})", "player_id", as_of)} d
        LEFT JOIN {_latest_of_day(f"({DECODE_PLAYER_CLANS})", "player_id", as_of)} USING (player_id, collected_date))"""


def flag_changed_tanks(
    as_of: int, players: str = "players", history: str = "player_tanks_stats"
) -> str:
    tank_lists = _latest_of_day(
        f"(FROM {ENTRIES} WHERE endpoint = 'tanks/stats/' AND kind = 'ARRAY')",
        "entity_id",
        as_of,
    )
    incoming_tanks = f"""(
        SELECT t.* REPLACE (l.collected_date AS collected_date) FROM ({DECODE_TANK_STATS}) t JOIN {tank_lists} l
            ON l.response_id = t.response_id AND l.entity_id = t.player_id
        WHERE player_id IN (SELECT player_id FROM {players} WHERE collected_date = {as_of})
            AND player_id NOT IN (SELECT player_id FROM {history} WHERE collected_date = {as_of}))"""
    return f"""(
        SELECT e.* EXCLUDE (response_id, position, fetched_at),
            n.last_battle_time IS NULL OR coalesce(e.last_battle_time > n.last_battle_time, false) AS saved
        FROM {newest(incoming_tanks, PAIR_KEY, order="position DESC")} e
        LEFT JOIN {newest(history, PAIR_KEY)} n ON n.player_id = e.player_id AND n.tank_id = e.tank_id)"""


CHANGED_PLAYERS = (
    f"SELECT * EXCLUDE (saved) FROM {flag_changed_players(AS_OF)} WHERE saved"
)

CHANGED_TANK_STATS = (
    f"SELECT * EXCLUDE (saved) FROM {flag_changed_tanks(AS_OF)} WHERE saved"
)

DEPARTED_MEMBERS = f"""
    WITH refreshed AS {refreshed_clans(AS_OF)}
    SELECT m.player_id, m.clan_id, p.clan_id AS new_clan_id
    FROM clan_members m JOIN refreshed r USING (clan_id) LEFT JOIN {clan_assignments("refreshed")} p USING (player_id)
    WHERE NOT list_contains(r.members_ids, m.player_id)"""


def _summarize_stage(
    stage: str,
    endpoint: str,
    valid_expr: str,
    flagged_rows: str,
    duplicate_count_sql: str,
) -> str:
    stage_filter = f"endpoint = '{endpoint}' AND {day('fetched_at')} = {AS_OF}"
    return f"""
        SELECT '{stage}' AS stage, count(*) FILTER (best = 1) AS ids_answered, count(*) FILTER (best = 2) AS ids_null,
            count(*) FILTER (best = 3) AS ids_failed,
            (SELECT count(*) FROM {flagged_rows} WHERE saved) AS rows_saved,
            (SELECT count(*) FROM {flagged_rows} WHERE NOT saved) AS rows_unchanged,
            ({duplicate_count_sql})::BIGINT AS duplicates_removed
        FROM (
            SELECT min(class) AS best FROM (
                SELECT entity_id, CASE WHEN {valid_expr} THEN 1 WHEN kind = 'NULL' AND '{stage}' != 'tanks' THEN 2
                    ELSE 3 END AS class
                FROM {ENTRIES} WHERE {stage_filter}
                UNION ALL SELECT entity_id, 3 FROM {REQUESTS} WHERE {stage_filter})
            GROUP BY entity_id)"""


_DUPLICATE_COUNT_TEMPLATE = "SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT {1}, last_battle_time FROM {0})) FROM {0}"
_ALL_SAVED = f"(SELECT true AS saved FROM {refreshed_clans(AS_OF)})"

INGEST_SUMMARY = " UNION ALL ".join(
    [
        _summarize_stage(
            "clans",
            "clans/info/",
            f"kind = 'OBJECT' AND {_USABLE_ROSTER}",
            _ALL_SAVED,
            "0",
        ),
        _summarize_stage(
            "players",
            "account/info/",
            "kind = 'OBJECT'",
            flag_changed_players(AS_OF),
            _DUPLICATE_COUNT_TEMPLATE.format("players", "player_id"),
        ),
        _summarize_stage(
            "tanks",
            "tanks/stats/",
            "kind = 'ARRAY'",
            flag_changed_tanks(AS_OF),
            _DUPLICATE_COUNT_TEMPLATE.format("player_tanks_stats", PAIR_KEY),
        ),
    ]
)

CRAWL_WORKLISTS = """
    SELECT 'clan' AS kind, clan_id AS entity_id, clan_id NOT IN (SELECT clan_id FROM clans) AS is_new
    FROM (SELECT clan_id FROM clans UNION SELECT clan_id FROM clan_members) WHERE clan_id IS NOT NULL
    UNION ALL
    SELECT 'player', player_id, player_id NOT IN (SELECT player_id FROM players)
    FROM (SELECT player_id FROM players UNION SELECT player_id FROM clan_members)"""

CRAWL_SCHEDULE = f"""
    SELECT *, (
        SELECT DATE '1970-01-01' + min(n)::INT FROM range({AS_OF // 86400 + 1}, {AS_OF // 86400 + 30}) days(n)
        WHERE (n - player_id) % interval_days = 0) AS next_request
    FROM (
        SELECT player_id, CASE WHEN count(collected_date) > 0 THEN greatest(({AS_OF} - coalesce(
                max(coalesce(last_battle_time, collected_date)) FILTER (last_battle_time IS DISTINCT FROM 0),
                min(collected_date))) // 86400, 0) END AS idle_days,
            CASE WHEN idle_days > 180 THEN 29 WHEN idle_days > 30 THEN 7 ELSE 1 END AS interval_days
        FROM (FROM players WHERE collected_date <= {AS_OF}) FULL JOIN clan_members USING (player_id) GROUP BY 1)"""

ACTIVE_PLAYERS = "SELECT DISTINCT collected_date, player_id FROM players"

PENDING_PLAYERS = (
    f"{ACTIVE_PLAYERS} EXCEPT SELECT collected_date, player_id FROM player_tanks_stats"
)

RETRY_WORKLIST = f"""
    SELECT endpoint, fetch_date, entity_id, count(*) AS attempts, max(fetched_at) AS last_attempt_at
    FROM (SELECT *, {utc_date("fetched_at")} AS fetch_date FROM {REQUESTS})
    ANTI JOIN (SELECT endpoint, entity_id, {utc_date("fetched_at")} AS fetch_date FROM {ENTRIES})
        USING (endpoint, fetch_date, entity_id)
    GROUP BY ALL"""

ERROR_LOG_SUMMARY = f"""
    SELECT log_date, endpoint, error_code, count(*) AS errors, min(logged_at) AS first_at, max(logged_at) AS last_at,
        first(error_message ORDER BY uses DESC, error_message) AS top_message
    FROM (
        SELECT *, count(*) OVER (PARTITION BY log_date, endpoint, error_code, error_message) AS uses
        FROM (SELECT *, {utc_date("logged_at")} AS log_date FROM error_log))
    GROUP BY ALL"""
