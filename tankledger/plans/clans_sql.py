"""DuckDB reference SQL for the queries in `clans`."""

from tankledger.plans.common_sql import (
    COUNTER_DELTAS,
    expand_template,
    player_deltas,
    rate,
)

_RESULT_COLUMNS = ["battles", "wins", "damage_dealt"]

CLAN_LEADERBOARD = f"""
    SELECT clan_id, tag, members, active_members, battles, wins, {rate("wins", "battles", 100)} AS winrate,
        {rate("damage_dealt", "battles")} AS avg_damage_dealt,
        if(battles >= 100, rank() OVER (PARTITION BY battles >= 100 ORDER BY wins / battles DESC), NULL) AS clan_rank
    FROM (
        SELECT clan_id, count(*) AS members, count(d.player_id) AS active_members,
            {expand_template("coalesce(sum(stat_all_#), 0)::BIGINT AS #", _RESULT_COLUMNS)}
        FROM clan_members m LEFT JOIN {player_deltas(30)} d ON d.player_id = m.player_id AND stat_all_battles > 0
        WHERE clan_id IS NOT NULL GROUP BY clan_id)
    LEFT JOIN clans USING (clan_id)"""

CLAN_MEMBERSHIP_HISTORY = """
    SELECT player_id, valid_from, lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from) AS valid_to,
        clan_id, snapshots
    FROM (
        SELECT player_id, clan_id, min(collected_date) AS valid_from, count(*) AS snapshots
        FROM (
            SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY collected_date)
                - row_number() OVER (PARTITION BY player_id, clan_id ORDER BY collected_date) AS spell
            FROM players)
        GROUP BY player_id, clan_id, spell)"""

CLAN_TRANSFERS = """
    SELECT from_clan_id, clan_id AS to_clan_id, count(*) AS moves, count(DISTINCT player_id) AS players_count,
        min(collected_date) AS first_date, max(collected_date) AS last_date
    FROM (
        SELECT *, lag(clan_id) OVER (PARTITION BY player_id ORDER BY collected_date) AS from_clan_id
        FROM players WHERE clan_id IS NOT NULL)
    WHERE from_clan_id != clan_id GROUP BY ALL"""

CLAN_TIER_ACTIVITY = f"""
    SELECT p.clan_id, tier, count(DISTINCT g.player_id) AS players_count, {expand_template("sum(#)::BIGINT AS #", _RESULT_COLUMNS)}
    FROM (SELECT * FROM {COUNTER_DELTAS} JOIN tanks USING (tank_id) WHERE last_battle_time IS NOT NULL AND tier IS NOT NULL) g
    ASOF JOIN players p ON p.player_id = g.player_id AND p.collected_date <= g.last_battle_time
    GROUP BY ALL HAVING count(p.clan_id) > 0"""

DISCOVERY_ROUNDS = """
    WITH RECURSIVE links AS (
        SELECT * FROM (
            SELECT clan_id, player_id FROM players UNION SELECT clan_id, player_id FROM clan_members
            UNION SELECT clan_id, unnest(members_ids) FROM clans UNION SELECT clan_id, NULL FROM clans)
        WHERE clan_id IS NOT NULL),
    sizes AS (SELECT clan_id, count(player_id) AS linked_players FROM links GROUP BY ALL),
    neighbours AS (SELECT DISTINCT a.clan_id, b.clan_id AS other FROM links a JOIN links b USING (player_id)),
    reached(clan_id, discovery_round) USING KEY (clan_id) AS (
        (SELECT clan_id, 0 FROM sizes ORDER BY linked_players DESC, clan_id LIMIT 1)
        UNION ALL
        SELECT DISTINCT other, discovery_round + 1 FROM reached JOIN neighbours USING (clan_id)
        WHERE other NOT IN (SELECT clan_id FROM recurring.reached))
    SELECT * FROM sizes LEFT JOIN reached USING (clan_id)"""

CLAN_FAMILIES = """
    WITH RECURSIVE links AS (SELECT DISTINCT clan_id, player_id FROM players WHERE clan_id IS NOT NULL),
    ties AS (
        SELECT a.clan_id, b.clan_id AS other FROM links a JOIN links b USING (player_id) GROUP BY ALL
        HAVING count(*) >= 2),
    relatives(origin, clan_id) AS (
        SELECT clan_id, clan_id FROM links UNION SELECT origin, other FROM relatives JOIN ties USING (clan_id)),
    families AS (SELECT clan_id, min(origin) AS family_id FROM relatives GROUP BY ALL)
    SELECT * FROM families JOIN (
        SELECT family_id, count(DISTINCT clan_id) AS family_clans, count(DISTINCT player_id) AS family_players
        FROM families JOIN links USING (clan_id) GROUP BY ALL
    ) USING (family_id)"""

_PAGERANK_ITERATION_CTES = ", ".join(f"""scores_{n} AS MATERIALIZED (
        SELECT clan_id, moves_in, moves_out, n, 0.15::DOUBLE / n + 0.85::DOUBLE * (
            coalesce(received, 0) + (SELECT coalesce(sum(prestige), 0) FROM scores_{n - 1} WHERE moves_out = 0) / n
        ) AS prestige
        FROM scores_0 LEFT JOIN (
            SELECT to_clan_id AS clan_id, sum(prestige * moves / moves_out) AS received
            FROM transfers JOIN scores_{n - 1} s ON s.clan_id = from_clan_id GROUP BY to_clan_id
        ) USING (clan_id))""" for n in range(1, 21))

CLAN_PRESTIGE = f"""
    WITH transfers AS MATERIALIZED ({CLAN_TRANSFERS}),
    scores_0 AS MATERIALIZED (
        SELECT clan_id,
            (SELECT coalesce(sum(moves), 0)::BIGINT FROM transfers WHERE to_clan_id = clan_id) AS moves_in,
            (SELECT coalesce(sum(moves), 0)::BIGINT FROM transfers WHERE from_clan_id = clan_id) AS moves_out,
            count(*) OVER () AS n, 1 / n AS prestige
        FROM (SELECT DISTINCT clan_id FROM players WHERE clan_id IS NOT NULL)),
    {_PAGERANK_ITERATION_CTES}
    SELECT clan_id, moves_in, moves_out, prestige FROM scores_20"""
