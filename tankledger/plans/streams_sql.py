"""DuckDB SQL batch equivalents of the jobs in `streams`, computed over the full input."""

from tankledger.plans.common_sql import (
    LATEST_PAIRS,
    PAIR_KEY,
    expand_template,
    newest,
    without_blacklisted,
)
from tankledger.plans.refresh_sql import berlin_control_totals
from tankledger.plans.responses_sql import (
    CLAN_DOCUMENTS,
    DECODE_PLAYER_CLANS,
    DECODE_PLAYERS,
    DECODE_TANK_STATS,
    LATEST_FETCH_ORDER,
    RESPONSES,
)

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

STREAM_TANK_INGEST = f"""
    WITH judged AS (
        SELECT *, greatest(stored, max(last_battle_time) OVER earlier) AS known
        FROM ({DECODE_TANK_STATS})
        LEFT JOIN (SELECT {PAIR_KEY}, last_battle_time AS stored FROM {LATEST_PAIRS}) USING ({PAIR_KEY})
        WINDOW earlier AS (PARTITION BY {PAIR_KEY} ORDER BY fetched_at, response_id, position {_PRECEDING_ROWS_FRAME})),
    changed AS (SELECT * FROM judged WHERE known IS NULL OR last_battle_time > known),
    saved AS {newest("changed", f"{PAIR_KEY}, collected_date", order=f"{LATEST_FETCH_ORDER}, position DESC")}
    SELECT * FROM player_tanks_stats ANTI JOIN saved USING ({PAIR_KEY}, collected_date)
    UNION ALL BY NAME SELECT * EXCLUDE (response_id, position, fetched_at, stored, known) FROM saved"""

STREAM_PLAYER_INGEST = f"""
    WITH judged AS (
        SELECT *, coalesce(last_battle_time <= greatest(stored, max(last_battle_time) OVER earlier), false) AS skipped
        FROM ({DECODE_PLAYERS})
        LEFT JOIN (SELECT player_id, max(last_battle_time) AS stored FROM players GROUP BY ALL) USING (player_id)
        WINDOW earlier AS (PARTITION BY player_id ORDER BY fetched_at, response_id {_PRECEDING_ROWS_FRAME})),
    saved AS (
        SELECT d.* EXCLUDE (response_id, fetched_at, stored, skipped), clan_id, clan_tag, clan_name
        FROM {newest("judged", "player_id, collected_date", "NOT skipped", LATEST_FETCH_ORDER)} d
        LEFT JOIN ({DECODE_PLAYER_CLANS}) l
            ON l.player_id = d.player_id AND l.fetched_at BETWEEN d.fetched_at - 600 AND d.fetched_at + 600
        QUALIFY 1 = row_number() OVER (
            PARTITION BY d.player_id, d.collected_date ORDER BY l.fetched_at DESC, l.response_id DESC))
    SELECT * FROM players ANTI JOIN saved USING (player_id, collected_date) UNION ALL BY NAME SELECT * FROM saved"""

STREAM_ROSTER_CHANGES = f"""
    WITH rosters AS (
        SELECT *, list_distinct(members_ids) AS roster,
            coalesce(list_distinct(lag(members_ids) OVER clan), stored, []) AS previous
        FROM {CLAN_DOCUMENTS}
        LEFT JOIN (SELECT clan_id, list(player_id) AS stored FROM clan_members GROUP BY ALL) USING (clan_id)
        WINDOW clan AS (PARTITION BY clan_id ORDER BY fetched_at, response_id))
    SELECT response_id, clan_id, player_id, fetched_at,
        if(list_contains(roster, player_id), 'joined', 'left') AS movement
    FROM (SELECT *, unnest(roster || previous) AS player_id FROM rosters)
    WHERE list_contains(roster, player_id) != list_contains(previous, player_id)"""

STREAM_API_HEALTH = f"""
    SELECT floor(fetched_at / 600)::BIGINT * 600 AS window_start, endpoint, count(*) AS responses,
        count(*) FILTER (status = 'ok') AS ok_responses, count(*) FILTER (status = 'api_error') AS api_errors,
        count(*) FILTER (status = 'malformed') AS malformed, sum(len(requested_ids))::BIGINT AS ids_requested,
        count(*) FILTER (status != 'ok') / count(*) AS failure_rate
    FROM {RESPONSES} GROUP BY ALL"""

STREAM_TANK_TOTALS = f"""
    SELECT tank_id, max(collected_date) AS last_collected_date, count(*) AS players_count, {expand_template("sum(#)::BIGINT AS #")}
    FROM {without_blacklisted(LATEST_PAIRS)} GROUP BY tank_id"""

STREAM_ACTIVITY_STREAKS = """
    SELECT player_id, min(played) AS first_battle_time, max(played) AS last_battle_time, count(*) AS sightings
    FROM (
        SELECT *, count(*) FILTER (pause > 259200) OVER (PARTITION BY player_id ORDER BY played) AS streak
        FROM (
            SELECT *, played - lag(played) OVER (PARTITION BY player_id ORDER BY played) AS pause
            FROM (SELECT DISTINCT player_id, last_battle_time AS played FROM players WHERE last_battle_time > 0)))
    GROUP BY player_id, streak"""

# Expected output of `stream_daily_cycle` for responses fetched from 2024-04-29 through 2024-05-02, Berlin time.
CYCLES_OF_FOUR_BERLIN_DAYS = berlin_control_totals(1714341600, 4, (30, 90))
