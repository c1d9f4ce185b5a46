"""DuckDB reference SQL for the queries in `quality`."""

from tankledger.plans.common_sql import (
    COUNTER_DELTAS,
    LATEST_PAIRS,
    LATEST_PLAYERS,
    PAIR_KEY,
    expand_template,
    utc_date,
)
from tankledger.schemas import COUNTERS, FOREIGN_KEYS, INPUT_TABLES, STRING

_DUPLICATE_GROUPS = f"""(
    SELECT {PAIR_KEY}, battles, count(*) AS row_count, min(collected_date) AS first_date, max(collected_date) AS last_date
    FROM player_tanks_stats GROUP BY ALL HAVING count(*) > 1)"""

DUPLICATE_AUDIT = f"""
    SELECT count(*) AS duplicate_groups, coalesce(sum(row_count - 1), 0)::BIGINT AS total_extra_rows,
        coalesce(sum(row_count), 0)::BIGINT AS total_rows_in_duplicates
    FROM {_DUPLICATE_GROUPS}"""

TOP_DUPLICATE_GROUPS = f"""
    SELECT row_number() OVER (ORDER BY row_count DESC, {PAIR_KEY}, battles NULLS LAST)::INT AS position, *
    FROM {_DUPLICATE_GROUPS} QUALIFY position <= 10"""

_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in INPUT_TABLES
)

TABLE_ROW_COUNTS = (
    f"{_COUNTS} UNION ALL SELECT 'total', sum(row_count)::BIGINT FROM ({_COUNTS})"
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {position} AS position,
        '{data_type.simpleString()}' AS data_type, count(*) FILTER ({name} IS NULL) AS null_count,
        {f"max(length({name}))" if data_type == STRING else "NULL"}::INT AS max_length FROM {table.name}"""
    for table in INPUT_TABLES
    for position, (name, data_type) in enumerate(table.types.items(), 1)
)

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, key_value, count(*) AS row_count, contains(key_value, 'null') AS has_null
        FROM (SELECT concat_ws(',', {expand_template("coalesce(#::VARCHAR, 'null')", table.key)}) AS key_value FROM {table.name})
        GROUP BY key_value HAVING row_count > 1 OR has_null"""
    for table in INPUT_TABLES
    if table.key
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child.name}' AS child_table, '{column}' AS child_column, {column} AS key_value,
        '{parent.name}' AS parent_table, count(*) AS row_count FROM {child.name}
        WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent.name}) GROUP BY {column}"""
    for child, column, parent in FOREIGN_KEYS
)

COUNTER_ANOMALIES = f"""
    SELECT {PAIR_KEY}, collected_date, rule_name FROM (
        UNPIVOT (
            SELECT {PAIR_KEY}, collected_date,
                {" OR ".join(f"{name} < 0" for name in COUNTERS)} AS negative_counter,
                wins + losses > battles AS results_exceed_battles,
                hits > shots AS hits_exceed_shots,
                win_and_survived > wins OR win_and_survived > survived_battles AS survival_mismatch,
                battles < lag(battles) OVER pair AS battles_decreased,
                last_battle_time < lag(last_battle_time) OVER pair AS time_went_back,
                last_battle_time - collected_date >= 86400 AS time_in_future
            FROM player_tanks_stats WINDOW pair AS (PARTITION BY {PAIR_KEY} ORDER BY collected_date)
        ) ON COLUMNS(* EXCLUDE ({PAIR_KEY}, collected_date)) INTO NAME rule_name VALUE broken
    ) WHERE broken"""

ACCOUNT_TANK_RECONCILIATION = f"""
    SELECT player_id, stat_all_battles AS account_battles, coalesce(pairs, 0) AS tanks_count, tank_battles,
        stat_all_battles - tank_battles AS difference,
        CASE WHEN collected_date IS NULL THEN 'no_account' WHEN pairs IS NULL THEN 'no_tanks'
            WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'match'
            WHEN difference > 0 THEN 'tanks_behind' ELSE 'tanks_ahead' END AS status
    FROM {LATEST_PLAYERS}
    FULL JOIN (
        SELECT player_id, count(*) AS pairs, sum(battles)::BIGINT AS tank_battles FROM {LATEST_PAIRS} GROUP BY ALL
    ) USING (player_id)"""

ROSTER_CONSISTENCY = """
    SELECT clan_id, members_count, len(roster) AS roster_size, len(members) AS member_rows,
        len(roster) - len(list_intersect(roster, members)) AS only_on_roster,
        len(members) - len(list_intersect(roster, members)) AS only_in_members,
        coalesce(only_on_roster = 0 AND only_in_members = 0 AND members_count = roster_size, false) AS consistent
    FROM (
        SELECT clan_id, members_count, coalesce(list_distinct(members_ids), []) AS roster, coalesce(ids, []) AS members
        FROM clans FULL JOIN (SELECT clan_id, list(player_id) AS ids FROM clan_members GROUP BY ALL) USING (clan_id)
        WHERE clan_id IS NOT NULL)"""

RUN_CALENDAR_AUDIT = f"""
    WITH known AS (
        SELECT date_int, date_readable, coalesce(p.n, 0) AS player_rows, coalesce(t.n, 0) AS tank_rows
        FROM date_reference
        FULL JOIN (SELECT collected_date AS date_int, count(*) AS n FROM players GROUP BY 1) p USING (date_int)
        FULL JOIN (SELECT collected_date AS date_int, count(*) AS n FROM player_tanks_stats GROUP BY 1) t
            USING (date_int)),
    usual AS (
        SELECT k.date_int, -quantile_disc(-e.player_rows, 0.5) AS players, -quantile_disc(-e.tank_rows, 0.5) AS tanks
        FROM known k JOIN known e ON k.date_int - e.date_int BETWEEN 1 AND 7 * 86400 GROUP BY 1 HAVING count(*) >= 4)
    SELECT {utc_date("date_int")} AS run_date, coalesce(player_rows, 0) AS player_rows,
        coalesce(tank_rows, 0) AS tank_rows,
        CASE WHEN known.tank_rows IS NULL THEN 'no_run' WHEN date_readable IS NULL THEN 'unregistered'
            WHEN player_rows < players / 2 OR tank_rows < tanks / 2 THEN 'incomplete'
            WHEN date_readable != run_date THEN 'wrong_date' ELSE 'ok' END AS status
    FROM (SELECT unnest(generate_series(min(date_int), max(date_int), 86400)) AS date_int FROM known)
    LEFT JOIN known USING (date_int) LEFT JOIN usual USING (date_int)"""

COLLECTION_LAG = f"""
    SELECT greatest({utc_date("collected_date")} - {utc_date("last_battle_time")}, 0) AS lag_days,
        count(*) AS snapshots, sum(battles)::BIGINT AS battles,
        sum(sum(battles)) OVER (ORDER BY lag_days) / sum(sum(battles)) OVER () AS share_known
    FROM {COUNTER_DELTAS} WHERE last_battle_time IS NOT NULL GROUP BY lag_days"""
